"""Find the near spellings of every frequent word of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such a change adds one letter to at most one letter group and takes one from at most one.
The words are therefore arranged in a trie by how many letters of each group they have,
group after group.  A search goes down the trie with a budget of one surplus and one
missing letter, and compares only the words in the leaves that it reaches.

The top levels of the trie are join keys: every word is filed under its own counts and
looks under all counts within the budget.  ``levels_for`` sets their number by the size
of the vocabulary.  Words filed under a crowded key are split into blocks of about
``BLOCK_WORDS``, which bounds a task's memory, and words that look there are spread over
several copies of each block, which bounds its time.  The lower levels are searched
inside the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.session import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT = 6, 5
# How many times as frequent as a word its form must be.
FORM_RATIO = 5
# One occurrence in this many loses a letter, which simulates slips of the pen.
SLIP_STEP = 199
# Letter groups of similar frequency; the last holds all other letters.
GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "ld", "uc", "mfpg")
BLOCK_WORDS = 200_000
COPY_WORDS = 5_000
TOP_WORDS = 20_000
SLICE_WORDS = 1_000
PLACE = pa.schema([("key", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("surplus", pa.int32()), ("missing", pa.int32())])
_GROUP = {letter: i for i, letters in enumerate(GROUPS) for letter in letters}


def frequent_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) of the words with at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences.

    Only A-Z are lower-cased.  An occurrence whose checksum with the document's id is
    divisible by ``SLIP_STEP`` counts as the word without one letter.  Null texts have
    no words; in rows without an id all words count as written.
    """
    runs = docs.select(F.col(doc_id).cast("string").alias("id"),
                       F.explode(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("run"))
    runs = runs.where(F.char_length("run") >= MIN_LENGTH).withColumn("h", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")))
    at = (F.col("h") % F.char_length("run")).cast("int")
    slip = F.concat(F.left("run", at), F.substr("run", at + 2))
    word = F.when(F.col("h") % SLIP_STEP == 0, slip).otherwise(F.col("run"))
    return (runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where((F.char_length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)))


def group_counts(word: str) -> list[int]:
    """How many letters of each group a word has."""
    counts = [0] * (len(GROUPS) + 1)
    for letter in word:
        counts[_GROUP.get(letter, len(GROUPS))] += 1
    return counts


def are_near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter lies between two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Trie:
    """Words by their counts in successive letter groups, from ``top`` on."""

    def __init__(self, top: int):
        self.top, self.root = top, {}

    def add(self, word: str, n: int) -> None:
        node, counts = self.root, group_counts(word)
        for count in counts[self.top:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append((word, n))

    def near(self, word: str, surplus: int, missing: int) -> Iterator[tuple[str, int]]:
        """The near words, by depth-first search within the budget that the top levels have left."""
        counts = group_counts(word)
        # One change leaves the first or the second half of a word as it is.
        half = (len(word) - 1) // 2
        start, end = word[:half], word[len(word) - half:]
        stack = [(self.root, self.top, surplus, missing)]
        while stack:
            node, level, more, less = stack.pop()
            if not more and not less:
                # Without a budget there is one way down.
                for count in counts[level:]:
                    node = node.get(count)
                    if node is None:
                        break
                level = len(counts)
            if level == len(counts):
                yield from (entry for entry in node or () if (entry[0].startswith(start) or entry[0].endswith(end)) and are_near(word, entry[0]))
                continue
            for step in range(-less, more + 1):
                child = node.get(counts[level] + step)
                if child is not None:
                    stack.append((child, level + 1, more - (step > 0), less - (step < 0)))


def levels_for(words: int) -> int:
    """Top levels so that, at about three usual counts in each, a key has some ``TOP_WORDS`` words."""
    return min(len(GROUPS), max(1, math.ceil(math.log(max(1, words) / TOP_WORDS, 3))))


def _reachable(levels: int) -> list[tuple[tuple[int, ...], int, int]]:
    """Changes of the top counts within the budget, and the surplus and missing letters left."""
    found = []
    for up in range(-1, levels):
        for down in range(-1, levels):
            if up != down or up == -1:
                found.append((tuple((i == up) - (i == down) for i in range(levels)), int(up == -1), int(down == -1)))
    return found


def near_spellings(words: DataFrame, levels: int | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each (word, n) row that has near words; words must be distinct.

    ``form`` is the most frequent near word, of equally frequent ones the first by code
    point.
    """
    levels = levels or levels_for(words.count())
    changes = _reachable(levels)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_WORDS):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_WORDS).columns), strict=True):
                    counts = group_counts(word)[:levels]
                    rows.append((",".join(map(str, counts)), word, n, None, None))
                    rows += [(",".join(str(c + d) for c, d in zip(counts, change)), word, n, more, less)
                             for change, more, less in changes if all(c + d >= 0 for c, d in zip(counts, change))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), PLACE.types)), schema=PLACE)

    placed = words.select("word", "n").mapInArrow(places, "key string, word string, n long, surplus int, missing int")
    filed, asked = placed.where("surplus is null"), placed.where("surplus is not null")
    keys = stored(filed.groupBy("key").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks"),
                                           F.ceil(F.count("*") / COPY_WORDS).cast("int").alias("copies")), "trie-keys")

    def one(parts: str) -> Column:
        return F.array(F.pmod(F.xxhash64("word"), F.col(parts)).cast("int"))

    def every(parts: str) -> Column:
        return F.sequence(F.lit(0), F.col(parts) - 1)

    filed = filed.join(keys, "key").withColumn("block", F.explode(one("blocks"))).withColumn("copy", F.explode(every("copies")))
    asked = asked.join(keys, "key").withColumn("block", F.explode(every("blocks"))).withColumn("copy", F.explode(one("copies")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trie = None, Trie(levels)
        for batch in batches:
            found: list[dict] = []
            for key, block, copy, word, n, surplus, missing in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held != (key, block, copy):
                    held, trie = (key, block, copy), Trie(levels)
                if surplus is None:
                    trie.add(word, n)
                    continue
                near = list(trie.near(word, surplus, missing))
                if near:
                    form, form_n = min(near, key=lambda x: (-x[1], x[0]))
                    found.append({"word": word, "n_near": len(near), "form": form, "form_n": form_n})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    # The words filed under a key come before those that look there.
    rows = filed.unionByName(asked).select("key", "block", "copy", "word", "n", "surplus", "missing")
    rows = rows.repartition("key", "block", "copy").sortWithinPartitions("key", "block", "copy", F.col("surplus").asc_nulls_first())
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return (rows.mapInArrow(search, "word string, n_near long, form string, form_n long").groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word.

    ``form`` is the most frequent near word if it is at least ``FORM_RATIO`` times as
    frequent as the word, else null.  ``root`` is reached by going from form to form; a
    word without a form is its own root.
    """
    words = stored(frequent_words(docs, doc_id, text), "frequent-words")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = stored(words.join(near_spellings(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(found: DataFrame) -> DataFrame:
    """(word, root) of the words with a form.  Counts grow ``FORM_RATIO``-fold from form to form, so chains are short."""
    top = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log(top, FORM_RATIO))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots
