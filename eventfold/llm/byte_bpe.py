"""Encode texts as byte-level BPE token ids and decode them, with Spark's higher-order functions.

A text is split into words, and each word is encoded on its own.  A word starts as the
array of its bytes, and a fold merges neighbours: every step takes the pair of lowest
rank, the leftmost first, until no pair has a rank.  Ranks come from a literal map, and
a step looks up only the two pairs that its merge creates.  The array is held as a string
with one character per symbol, which Spark cuts and joins faster than arrays.

In words above ``LONG_WORD`` bytes a step merges all occurrences of its pair at once.  The
result is the same, since a merge only makes pairs of higher rank than its own.

Most of a corpus consists of a limited number of distinct words.  Frequent words of one
text in ``SAMPLE_STEP`` are encoded first, ``SLOTS`` at most, and looked up afterwards;
other words are folded where they stand.  Which words are looked up changes the running
time only.
"""

from __future__ import annotations

import base64
import random
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.token_counts import PRE_TOKENS

LONG_WORD = 400
SLOTS = 1 << 20
BLOCK_BITS = 10
COMMON_LENGTH = 40
SAMPLE_STEP = 8
# The character of id 0, and one that sorts after those of all ids and stands for no symbol.
FIRST, NONE = 256, "\uffff"
MAX_IDS = 0xD800 - FIRST


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a ``tiktoken`` rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if max(ranks.values()) >= MAX_IDS:
        raise ValueError(f"{path} has ids above {MAX_IDS - 1}")
    return ranks


def merges(ranks: dict[bytes, int]) -> dict[int, dict[int, int]]:
    """By left and right symbol, the id of the token that the pair merges into."""
    found: dict[int, dict[int, int]] = defaultdict(dict)
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found[ranks[parts[0]]][ranks[parts[1]]] = rank
    return found


def _literal(values: Iterable, kind: str = "string") -> Column:
    """An array that Spark folds into one literal; strings must not contain a carriage return."""
    return F.split(F.lit("\r".join(map(str, values))), "\r").cast(f"array<{kind}>")


class ByteBpe:
    """Column expressions that encode and decode under one rank file.

    A symbol is the character ``FIRST`` plus its id, so symbols sort by rank.
    """

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        found = merges(self.ranks)
        self._place_merges(found)
        of_byte = [found[self.ranks[bytes([b])]] for b in range(256)]
        self._byte_pairs = _literal(chr(FIRST + row[right]) if (right := self.ranks[bytes([b])]) in row else NONE for row in of_byte for b in range(256))
        self._bytes = "".join(chr(FIRST + self.ranks[bytes([b])]) for b in range(256))

    def _place_merges(self, found: dict[int, dict[int, int]]) -> None:
        """Lay the rows of the merge matrix over one another where their entries don't meet."""
        size, rng = max(self.ranks.values()) + 1, random.Random(0)
        spread, offsets, entries = 3 * size, [0] * size, {}
        for left, row in sorted(found.items(), key=lambda x: -len(x[1])):
            while any(offsets[left] + right in entries for right in row):
                offsets[left] = rng.randrange(spread)
            entries |= {offsets[left] + right: chr(FIRST + merged) + chr(FIRST + left) for right, merged in row.items()}
        # Both symbols of a pair are given as characters, which count from FIRST.
        self._offsets = _literal([0] * FIRST + [x - FIRST for x in offsets], "int")
        self._entries = _literal(entries.get(i, "") for i in range(spread + size))

    def _with_merges(self, body: Callable[[_Fold], Column]) -> Column:
        """``body`` of a fold whose literal map is stored in the plan only once."""
        return _bind(self._offsets, lambda offsets: _bind(self._entries, lambda entries: _bind(self._byte_pairs, lambda pairs: body(
            _Fold(offsets, entries, pairs)))))

    def _fold(self, word: Column, fold: _Fold) -> Column:
        """The ids of a word's tokens."""
        letters = F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")
        symbols = F.translate(letters, "".join(map(chr, range(256))), self._bytes)
        tokens = F.when(F.octet_length(word) <= LONG_WORD, fold.short(letters, symbols)).otherwise(fold.long(word, symbols))
        return F.transform(F.split(tokens, ""), lambda s: F.ascii(s) - FIRST)

    def _common_words(self, docs: DataFrame, text: str) -> DataFrame:
        """One row with a frequent word of each slot and its ids, by slot; blocks of slots are put together first."""
        some = docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_STEP)) == 0)
        words = (some.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                 .where(F.char_length("word") <= COMMON_LENGTH).select(_slot(F.col("word")).alias("slot"), "n", "word"))
        free = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).cast("long").alias("n"), F.lit("").alias("word"))
        held = words.union(free).groupBy("slot").agg(F.max(F.struct("n", "word"))["word"].alias("word"))
        entry = F.struct(F.col("slot"), F.col("word"), F.when(F.col("word") != "", self._with_merges(lambda fold: self._fold(F.col("word"), fold))).alias("ids"))
        blocks = (held.select(entry.alias("entry")).groupBy(F.shiftright("entry.slot", BLOCK_BITS).alias("block"))
                  .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
                  .select(F.struct("block", F.col("entries.word").alias("words"), F.col("entries.ids").alias("ids")).alias("block")))
        return (blocks.agg(F.sort_array(F.collect_list("block")).alias("blocks"))
                .select(F.struct(F.flatten("blocks.words").alias("words"), F.flatten("blocks.ids").alias("ids")).alias("common")))

    def encode(self, docs: DataFrame, text: str = "text", into: str = "ids") -> DataFrame:
        """Add the ids of each whole text's tokens; null and empty texts have none.

        Special tokens have no meaning here: their strings are ordinary text.  A column
        named ``into`` is replaced, all others are kept.
        """
        # The optimizer moves this column into the lookup, so that rows hold no copy of the table.
        common = "common" + "_" * max(map(len, docs.columns))

        def ids_of(words: Column, known: Column, fold: _Fold) -> Column:
            return F.flatten(F.transform(_words(F.coalesce(F.col(text), F.lit(""))), lambda w: F.when(F.get(words, _slot(w)) == w, F.get(known, _slot(w)))
                                         .otherwise(self._fold(w, fold))))

        ids = _bind(F.col(common), lambda t: _bind(t["words"], lambda words: _bind(t["ids"], lambda known: self._with_merges(
            lambda fold: ids_of(words, known, fold)))))
        return docs.withColumn(common, self._common_words(docs, text).scalar()).withColumn(into, ids).drop(common)

    def decode(self, ids: Column) -> Column:
        """The bytes of a sequence of ids: the pieces of its tokens, one after another."""
        pieces = {rank: token.hex() for token, rank in self.ranks.items()}
        return _joined(ids, [pieces.get(i, "") for i in range(max(pieces) + 1)])

    def packed(self, ids: Column) -> Column:
        """The ids as unsigned 32-bit integers, lowest byte first."""
        return _joined(ids, [i.to_bytes(4, "little").hex() for i in range(max(self.ranks.values()) + 1)])


class _Fold:
    """Merging of a word's symbols with a literal map of merges."""

    def __init__(self, offsets: Column, entries: Column, byte_pairs: Column):
        self._offsets, self._entries, self._byte_pairs = offsets, entries, byte_pairs

    def _merged(self, left: Column, right: Column) -> Column:
        """The symbol that a pair merges into, or NONE."""
        entry = F.get(self._entries, F.get(self._offsets, F.ascii(left)) + F.ascii(right))
        return F.when(entry.endswith(left), F.substring(entry, 1, 1)).otherwise(NONE)

    def short(self, letters: Column, symbols: Column) -> Column:
        """Merge one pair in a step.  The state has a NONE on both sides, and what each pair merges into, or nothing at the end.

        ``letters`` has one character per byte of the word, whose code is the byte.
        """
        def first(pair: Column) -> Column:
            return F.get(self._byte_pairs, F.shiftleft(F.ascii(pair), 8) + F.ascii(F.substring(pair, 2, 1)))

        def merge(state: Column, at: Column, made: Column) -> Column:
            row, merged = state["row"], state["merged"]
            before, after = F.substr(row, at - 1, F.lit(1)), F.substr(row, at + 2, F.lit(1))
            return F.struct(F.concat(F.left(row, at - 1), made, F.substr(row, at + 2)).alias("row"),
                            F.concat(F.left(merged, at - 2), self._merged(before, made), self._merged(made, after),
                                     F.substr(merged, at + 2)).alias("merged"))

        def step(state: Column, _: Column) -> Column:
            best = F.array_min(F.split(state["merged"], ""))
            finished = F.struct(state["row"].alias("row"), F.lit("").alias("merged"))
            after = _bind(best, lambda b: F.when(b == NONE, finished).otherwise(
                _bind(F.position(b, state["merged"]), lambda at: merge(state, at, b))))
            return F.when(state["merged"] == "", state).otherwise(after)

        start = F.struct(F.concat(F.lit(NONE), symbols, F.lit(NONE)).alias("row"),
                         F.concat(F.lit(NONE), F.array_join(F.transform(_pairs(letters), first), ""), F.lit(NONE)).alias("merged"))
        return F.aggregate(F.sequence(F.lit(2), F.char_length(letters)), start, step, lambda s: F.trim(s["row"], F.lit(NONE)))

    def long(self, word: Column, symbols: Column) -> Column:
        """Merge all occurrences of a pair in a step.  A finished state starts with NONE."""
        def step(state: Column, _: Column) -> Column:
            candidates = F.transform(F.array_distinct(_pairs(state)), lambda p: F.concat(self._merge_of(p), p))
            after = _bind(F.coalesce(F.array_min(candidates), F.lit(NONE)), lambda b: F.when(b.startswith(NONE), F.concat(F.lit(NONE), state))
                          .otherwise(F.replace(state, F.substring(b, 2, 2), F.substring(b, 1, 1))))
            return F.when(state.startswith(NONE), state).otherwise(after)

        return F.aggregate(F.sequence(F.lit(0), F.octet_length(word)), symbols, step, lambda s: F.trim(s, F.lit(NONE)))

    def _merge_of(self, pair: Column) -> Column:
        return self._merged(F.substring(pair, 1, 1), F.substring(pair, 2, 1))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PRE_TOKENS), F.lit(0))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed, or for a literal stored in the plan, only once."""
    return F.transform(F.array(value), body)[0]


def _pairs(row: Column) -> Column:
    """All neighbouring characters."""
    return F.regexp_extract_all(row, F.lit("(?s)(?=(..))"), F.lit(1))


def _slot(word: Column) -> Column:
    return F.hash(word).bitwiseAND(SLOTS - 1)


def _joined(ids: Column, pieces: list[str]) -> Column:
    """The binary pieces, given in hexadecimal, that the ids stand for, in one binary value."""
    held = _literal(pieces)
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(held, i)), ""))
