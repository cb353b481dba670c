"""Pack sequences into bins of several permitted lengths with as little cost as possible.

Pieces are placed in decreasing order, each into the open bin that it fills best.  If
none has room, a new bin opens.  Which permitted length new bins should start with
depends on the pieces, so every length is tried for a group of pieces; at the end of
a trial each bin shrinks to the shortest length that holds its contents, and the trial
of least total cost wins.  A bin costs its length plus its attention, which grows
with the square.

Sequences longer than the longest bin are cut into full pieces and a rest.  Groups
are made by hash and hold about ``GROUP_UNITS`` units each, so any number of sequences
is packed in parallel, and at most one bin per group stays half empty.

The contents can be packed along: then the pieces of a bin, in the order of their
offsets, make up the finished training sequence.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.session import stored

LENGTHS = (2048, 4096, 8192, 16384)
GROUP_UNITS = 1 << 21
# Length at which attention costs as much as everything else.
ATTENTION_LENGTH = 32768


def cost(length: int) -> float:
    """Relative cost of training on one bin."""
    return length * (1 + length / ATTENTION_LENGTH)


def best_fit(sizes: list[int], lengths: list[int], opening: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Place ``sizes`` (decreasing) in bins that open at ``opening`` or longer.

    Returns the (bin, offset) of each piece and the final length of each bin.
    """
    places, used, capacity = [], [], []
    free: list[int] = []
    bins: dict[int, list[int]] = {}
    for size in sizes:
        at = bisect_left(free, size)
        if at < len(free):
            room = free[at]
            chosen = bins[room].pop()
            if not bins[room]:
                del bins[room], free[at]
        else:
            chosen = len(used)
            used.append(0)
            capacity.append(lengths[bisect_left(lengths, max(size, opening))])
        places.append((chosen, used[chosen]))
        used[chosen] += size
        room = capacity[chosen] - used[chosen]
        if room:
            if room not in bins:
                bins[room] = []
                insort(free, room)
            bins[room].append(chosen)
    return places, [lengths[bisect_left(lengths, u)] for u in used]


def pack_pieces(sizes: list[int], lengths: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """The cheapest of the packings that start bins at each permitted length."""
    return min((best_fit(sizes, lengths, opening) for opening in lengths), key=lambda plan: sum(map(cost, plan[1])))


def pack_sequences(docs: DataFrame, length: Column, doc_id: str = "doc_id", lengths: tuple[int, ...] = LENGTHS,
                   group_units: int = GROUP_UNITS, content: Column | None = None) -> DataFrame:
    """One row per piece: (doc_id, start, length, bin_id, bin_length, bin_offset).

    ``start`` and ``length`` tell which part of the sequence the piece is, ``bin_id``,
    ``bin_length`` and ``bin_offset`` where it went.  Sequences of length 0 or null get
    one row of length 0 without a bin.  Rows that repeat an id are packed as often;
    null ids are kept.  With ``content``, binary values of these lengths, each row also
    has its piece of them.
    """
    lengths = tuple(sorted(lengths))
    longest = F.lit(lengths[-1]).cast("long")
    held = [] if content is None else [content.alias("content")]
    # The row numbers spread rows without an id; they are stored, as a repeated task might number rows differently.
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(length.cast("long"), F.lit(0)).alias("total"),
                               F.monotonically_increasing_id().alias("row"), *held), "sequences")
    units = sized.agg(F.sum("total")).first()[0] or 0
    groups = max(1, -(-units // group_units))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), longest)

    def piece(start: Column) -> Column:
        part = [F.substr("content", (start + 1).cast("int"), longest.cast("int")).alias("content")] if held else []
        return F.struct(start.alias("start"), F.least(F.col("total") - start, longest).alias("length"), *part)

    pieces = sized.select("doc_id", "row", F.inline(F.transform(starts, piece)))
    key = F.pmod(F.xxhash64("row", "start"), F.lit(groups))
    permitted = list(lengths)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        places, final = pack_pieces(group.length.tolist(), permitted)
        chosen = [b for b, _ in places]
        return group.assign(bin_id=[(key[0] << 32) + b for b in chosen], bin_length=[final[b] for b in chosen],
                            bin_offset=[o for _, o in places])[columns]

    kind = sized.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "bin_id", "bin_length", "bin_offset"] + ["content"] * len(held)
    packed = pieces.where("length > 0").groupBy(key.alias("group")).applyInPandas(
        pack, f"doc_id {kind}, start long, length long, bin_id long, bin_length int, bin_offset int" + ", content binary" * len(held))
    empty = pieces.where("length = 0").select("doc_id", "start", "length", F.lit(None).cast("long").alias("bin_id"),
                                              F.lit(None).cast("int").alias("bin_length"), F.lit(None).cast("int").alias("bin_offset"), *["content"] * len(held))
    return packed.union(empty)
