"""Find passages of a benchmark inside documents with a Wu-Manber search over words.

A *window* is ``WINDOW`` consecutive words of an item; an item with fewer words,
but not none, is one window.  Words are runs of ASCII letters and digits and of
non-ASCII characters; A-Z are lower-cased.

The search treats words as letters.  A table of word pairs tells how far the
search may jump before a window can end; most positions are skipped.  Where no
jump is allowed, the windows that end in this pair and start with the word at the
other end are compared word by word.

Windows are spread by hash over blocks of bounded size, and each block is searched
in all documents in turn, so a benchmark of any size fits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.frames import add_columns, utf8
from eventfold.session import stored

WINDOW = 10
# Windows held by a task at once; about 1 kB each.
BLOCK_WINDOWS = 100_000

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class WindowIndex:
    """Shift tables and buckets for windows of equal length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str | None]]):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, length), length - end)
            self.buckets[window[-self.block:]][window[0]].append((list(window), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """Start position and items of each window that occurs in ``words``."""
        length, shift, most = self.length, self.shift, self.length - self.block + 1
        end = length
        while end <= len(words):
            pair = tuple(words[end - self.block:end])
            jump = shift.get(pair, most)
            if jump:
                end += jump
                continue
            start = end - length
            for window, items in self.buckets[pair].get(words[start], ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct (window, item) rows; the words of a window are joined by spaces."""
    def split(batch: pa.RecordBatch) -> list:
        made = []
        for data in utf8(batch, "text"):
            words = words_of(data)
            made.append(sorted({b" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))}) if words else [])
        return [made]

    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return (add_columns(items, "windows array<binary>", split, drop=("text",))
            .select("item", F.explode("windows").alias("window")).distinct())


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                           item_text: str = "text", window: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
                           keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to each document.

    ``hit_words`` holds the positions of the words inside any occurrence of a
    window, ``item_ids`` the items (as strings, distinct and sorted) whose windows
    occur.  Columns of these names in ``docs`` are replaced.  Null or wordless texts
    have no words and no hits; wordless items never match; items without an id mark
    words but are not listed; repeated items count once.
    """
    windows = stored(item_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    block_of = F.pmod(F.xxhash64("window", "item"), F.lit(blocks))
    frame = docs.withColumns({"n_words": F.lit(0).cast("long"), "hit_words": F.array().cast("array<int>"),
                              "item_ids": F.array().cast("array<string>")})
    for block in range(blocks):
        by_length: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for row in windows.where(block_of == block).collect():
            key = tuple(bytes(row.window).split(b" "))
            by_length[len(key)][key].append(row.item)
        tables = docs.sparkSession.sparkContext.broadcast({n: dict(w) for n, w in by_length.items()})
        last = block == blocks - 1
        frame = _search_block(frame, text, tables, () if keep_text or not last else (text,))
        if not last:
            frame = stored(frame, "benchmark-hits")
    return frame


def _search_block(frame: DataFrame, text: str, tables, drop: tuple[str, ...]) -> DataFrame:
    indexes: list[WindowIndex] = []

    def search(batch: pa.RecordBatch) -> list:
        if not indexes and tables.value:
            indexes.extend(WindowIndex(n, w) for n, w in sorted(tables.value.items()))
        counts, hits, items = [], [], []
        before = zip(batch.column("hit_words").to_pylist(), batch.column("item_ids").to_pylist(), strict=True)
        for data, (old_hits, old_items) in zip(utf8(batch, text), before, strict=True):
            words = words_of(data)
            hit, found = set(old_hits), set(old_items)
            for index in indexes:
                for start, owners in index.find(words):
                    hit.update(range(start, start + index.length))
                    found.update(owners)
            found.discard(None)
            counts.append(len(words))
            hits.append(sorted(hit))
            items.append(sorted(found))
        return [counts, hits, items]

    return add_columns(frame, "n_words long, hit_words array<int>, item_ids array<string>", search, drop)
