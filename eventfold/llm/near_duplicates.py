"""Group near-duplicate documents with MinHash bands, odd sketches and exact set checks.

A document is its set of distinct shingles: runs of lower-cased words, ``SHINGLE_WORDS``
long unless the caller asks for another length.  Documents link where the Jaccard
similarity of their sets is at least ``THRESHOLD``; groups are the connected components
of the links.  Shorter shingles link texts that share less of their wording.

1. Documents with equal sets form one class, so copies are handled once.
2. ``BANDS`` x ``ROWS`` MinHash samples give every class one bucket per band.  A pair
   at the threshold shares no bucket with a probability of about 1e-7.
3. The samples are also folded into an odd sketch: each sample flips one of
   ``SKETCH_BITS`` bits, and the number of bits in which two sketches differ tells
   how many samples differ.  It drops hopeless candidates cheaply.
4. The candidates left are confirmed on their full sets.

Large groups are never expanded into all pairs.  In one round per entry of
``ROUND_WIDTHS`` every class is compared with the most similar representative of
another group in its buckets, and links merge groups.  The first rounds join several
bands into one bucket, which only very similar classes share, so that long chains of
edited copies merge link by link.

A last pass finds the links left between groups.  It takes the classes that share a
band with another group and orders the shingles of each from rare to frequent.  Two
linked sets have their rarest common shingle near the front of both, so only classes
with such a shingle in common are compared, after one more round over these shingles.  A copy that was edited too much to link
starts with shingles of its own, and so meets no member of a large group.  No link
is lost by this filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.components import connected_components
from eventfold.llm.frames import IdFilter, add_columns, utf8
from eventfold.session import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
PERCENT = round(100 * THRESHOLD)
BANDS, ROWS = 40, 5
SKETCH_BITS = 1024
# Bands that make up one bucket in each round.
ROUND_WIDTHS = (4, 2, 1)
# Pairs whose sketches put them this far under the threshold are dropped: five standard errors.
SKETCH_MARGIN = 0.15
# Bytes kept of each shingle's hash when sets are compared.
HASH_BYTES = 5
# Counters that order shingles by frequency: 12 MB on the Spark driver, whatever the input.
# Shingles that share a counter are ordered less well, which costs comparisons but no links.
COUNTERS = 1 << 20

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1 << 31, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(1 << 62, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_BAND_OFFSETS = _rng.integers(0, 1 << 63, BANDS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``length`` words; a shorter text is one shingle."""
    words = np.array(list(map(xxhash.xxh3_64_intdigest, text.lower().split())), dtype=np.uint64)
    width = min(length, len(words))
    shingles = words[:len(words) - width + 1]
    for i in range(1, width):
        shingles = (shingles * _MIX ^ words[i:i + len(shingles)]) * _MIX
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` MinHash samples of a non-empty set."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        mixed = values[at:at + 2048, None] * _FACTORS
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        mixed += _OFFSETS
        np.minimum(low, mixed.min(axis=0), out=low)
    return low


def bands_and_sketch(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each band and the odd sketch as signed 64-bit integers."""
    wide = samples.astype(np.uint64)
    bands = (wide.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS
    bands = (bands ^ (bands >> np.uint64(31))) * _MIX
    slots = ((wide + np.arange(len(wide), dtype=np.uint64) * np.uint64(1 << 33)) * _MIX) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    bits = (np.bincount(slots.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return bands.view(np.int64), np.packbits(bits).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch) of (doc_id, text) rows."""
    def compute(batch: pa.RecordBatch) -> list:
        sizes, keys, bands, sketches = [], [], [], []
        for data in utf8(batch, "text"):
            shingles = shingle_hashes(data, shingle_words)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            made = bands_and_sketch(minhashes(shingles)) if len(shingles) else (None, None)
            bands.append(made[0])
            sketches.append(made[1])
        return [sizes, keys, bands, sketches]

    return add_columns(docs, "n_shingles long, set_key binary, bands array<long>, sketch array<long>", compute, drop=("text",))


def similarity_estimate(left: Column, right: Column) -> Column:
    """Jaccard similarity estimated from two odd sketches; equal parity everywhere means 1."""
    differing = sum(F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64))
    inside = F.greatest(1 - 2 * differing / SKETCH_BITS, F.lit(1e-9))
    return 1 + F.log(inside) * (SKETCH_BITS / 4 / (BANDS * ROWS))


def _may_link(sketch: Column, other: Column) -> Column:
    return similarity_estimate(sketch, other) >= THRESHOLD - SKETCH_MARGIN


def _shingle_sets(ids: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, shingles) of at least the documents in ``ids``; shingles are packed hashes in ascending order."""
    wanted = IdFilter(ids, "id")

    def pack(batch: pa.RecordBatch) -> list:
        may = wanted.may_contain(batch.column("id").to_numpy(zero_copy_only=False))
        texts = batch.column("text").filter(pa.array(may)).cast(pa.binary()).to_pylist()
        packed = iter([np.ascontiguousarray(shingle_hashes(t or b"", shingle_words).view(np.uint8).reshape(-1, 8)[:, -HASH_BYTES:]).tobytes()
                       for t in texts])
        return [[next(packed) if m else None for m in may]]

    sets = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    return stored(add_columns(sets, "shingles binary", pack, drop=("text",)).where("shingles is not null"), "shingle-sets")


def _unpack(packed: list[bytes]) -> np.ndarray:
    hashes = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(hashes, ((0, 0), (0, 8 - HASH_BYTES))).view(np.uint64)[:, 0]


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full shingle sets reach the threshold."""
    def check(batch: pa.RecordBatch) -> list:
        b, linked = batch.column("b").to_numpy(), []
        x, y = batch.column("x").to_pylist(), batch.column("y")
        # The join leaves the pairs of one b together: look up all their sets in its set at once.
        edges = np.r_[0, np.flatnonzero(b[1:] != b[:-1]) + 1, len(b)] if len(b) else np.zeros(1, dtype=int)
        for start, end in zip(edges, edges[1:]):
            for at in range(start, end, 1000):
                part = x[at:min(end, at + 1000)]
                one, many = _unpack([y[int(start)].as_py()]), _unpack(part)
                sizes = np.array([len(p) // HASH_BYTES for p in part])
                hits = one[np.minimum(np.searchsorted(one, many), len(one) - 1)] == many
                common = np.add.reduceat(hits, np.r_[0, np.cumsum(sizes)[:-1]], dtype=np.int64)
                linked += (100 * common >= PERCENT * (sizes + len(one) - common)).tolist()
        return [linked]

    both = (pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    return add_columns(both, "linked boolean", check, drop=("x", "y")).where("linked").select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document, compared by shingles of ``shingle_words`` words.

    ``component_id`` is the smallest id among the documents reachable over links, the
    document's own included.  Documents without words have no shingles and link with
    nothing.  ``doc_id`` must be an integer; rows that repeat an id are returned as
    often, and rows without one are left out.  Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = stored(signatures(docs, shingle_words), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_key")
                     .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
                     "document-classes")
    groups = _groups(classes, docs, shingle_words)
    named = stored(classes.select("set_key", "id").join(groups, "id", "left")
                   .select("set_key", F.coalesce("component", "id").alias("component_id")), "class-groups")
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _groups(classes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(id, component) of the classes that link with another class."""
    members = _shared_buckets(classes)
    sketches = classes.select("id", "sketch")
    links = groups = None

    def placed(rows: DataFrame) -> DataFrame:
        if groups is None:
            return rows.withColumn("component", F.col("id"))
        return rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def merge(candidates: DataFrame, sets: DataFrame | None = None, best: bool = True) -> None:
        """Add the links among the candidates, or with ``best`` among each class's most similar one."""
        nonlocal links, groups
        left = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
        right = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
        pairs = (candidates.join(left, "a").join(right, "b").where(_may_link(F.col("sketch_a"), F.col("sketch_b")))
                 .select("a", "b", similarity_estimate(F.col("sketch_a"), F.col("sketch_b")).alias("similarity")))
        if best:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("similarity", "b")).alias("b"))
        pairs = stored(pairs.select("a", "b"), "candidate-pairs")
        if sets is None:
            sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, shingle_words)
        found = stored(confirmed(pairs, sets), "links")
        links = found if links is None else links.union(found)
        groups = stored(connected_components(links), "groups")

    for round_, width in enumerate(ROUND_WIDTHS):
        merge(_star_pairs(placed(members.select("id", F.explode(f"width_{width}").alias("bucket"))), round_))
    border = _border_classes(placed(members.select("id", F.explode("width_1").alias("bucket"))))
    sets = _shingle_sets(border, docs, shingle_words)
    rare = _rare_shingles(sets.join(border, "id"))
    merge(_star_pairs(placed(rare), len(ROUND_WIDTHS)), sets)
    merge(_cross_pairs(placed(rare)), sets, best=False)
    return groups


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Each class's buckets for every round width, without most of those that hold a single class."""
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    shared = IdFilter(rows.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high"), "bucket")
    widths = sorted(set(ROUND_WIDTHS) | {1})

    def keep(batch: pa.RecordBatch) -> list:
        bands = np.array(batch.column("bands").to_pylist(), dtype=np.int64).reshape(-1, BANDS)
        may, columns = shared.may_contain(bands), []
        for width in widths:
            joined = bands.view(np.uint64).reshape(len(bands), -1, width)[:, :, 0].copy()
            for i in range(1, width):
                joined = joined * _MIX ^ bands.view(np.uint64)[:, i::width]
            kept = may.reshape(len(bands), -1, width).all(axis=2)
            columns.append([b[k] for b, k in zip(joined.view(np.int64), kept, strict=True)])
        return columns

    fields = ", ".join(f"width_{w} array<long>" for w in widths)
    return stored(add_columns(classes.select("id", "bands"), fields, keep, drop=("bands",)), "shared-buckets")


def _star_pairs(placed: DataFrame, round_: int) -> DataFrame:
    """Each class with a class of another group from each of its buckets.

    Of every bucket one class is drawn at random, and one of another group.
    """
    draw = F.xxhash64("id", "bucket", F.lit(round_))
    ends = stored(placed.groupBy("bucket").agg(
        F.min(F.struct(draw.alias("draw"), "component", "id")).alias("drawn"),
        F.min(F.struct("component", draw.alias("draw"), "id")).alias("low"),
        F.max(F.struct("component", draw.alias("draw"), "id")).alias("high")).where("low.component < high.component"), "bucket-ends")
    other = (F.when(F.col("component") != F.col("drawn.component"), F.col("drawn.id"))
             .when(F.col("component") != F.col("low.component"), F.col("low.id")).otherwise(F.col("high.id")))
    return placed.join(ends, "bucket").select(F.col("id").alias("a"), other.alias("b")).distinct()


def _border_classes(placed: DataFrame) -> DataFrame:
    """The ids of the classes that share a bucket with a class of another group."""
    mixed = stored(placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("bucket"), "mixed-buckets")
    return stored(placed.join(mixed, "bucket").select("id").distinct(), "border-classes")


def _counter(shingles: np.ndarray) -> np.ndarray:
    return ((shingles * _MIX) >> np.uint64(64 - int(math.log2(COUNTERS)))).astype(np.int64)


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """In how many sets the shingles of each counter occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("shingles").to_pylist():
                np.add.at(total, _counter(_unpack([packed])), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    rows = sets.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(id, size, place, bucket): the front of every set in order of frequency, one shingle to a row.

    A linked set has at least ``THRESHOLD`` of its shingles in common with the other, so
    the rarest common one is in the front returned here.
    """
    counts = sets.sparkSession.sparkContext.broadcast(_shingle_counts(sets))

    def front(batch: pa.RecordBatch) -> list:
        sizes, fronts = [], []
        for packed in batch.column("shingles").to_pylist():
            shingles = _unpack([packed])
            order = np.lexsort((shingles, counts.value[_counter(shingles)]))
            sizes.append(len(shingles))
            fronts.append(shingles[order[:len(shingles) * (100 - PERCENT) // 100 + 1]].view(np.int64))
        return [sizes, fronts]

    rows = add_columns(sets, "size long, front array<long>", front, drop=("shingles",))
    return stored(rows.select("id", "size", F.posexplode("front").alias("place", "bucket")), "rare-shingles")


def _cross_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of classes of different groups with a rare shingle in common that allows a link.

    If their rarest common shingle is at place i of set x and j of set y (from 0), they
    share at most min(|x| - i, |y| - j) shingles; a link needs T / (1 + T) * (|x| + |y|).
    """
    mixed = stored(placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("bucket"), "mixed-shingles")
    rows = stored(placed.join(mixed, "bucket"), "mixed-members")

    def side(name: str) -> DataFrame:
        return rows.select("bucket", F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("component", "size", "place")])

    def reachable(one: str, other: str) -> Column:
        return (100 + PERCENT) * F.col(f"place_{one}") <= 100 * F.col(f"size_{one}") - PERCENT * F.col(f"size_{other}")

    return (side("a").join(side("b"), "bucket").where(F.col("component_a") < F.col("component_b"))
            .where(reachable("a", "b") & reachable("b", "a")).select("a", "b").distinct())
