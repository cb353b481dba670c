"""Rank documents for many queries with NRA: sequential reads of impact-sorted postings.

A document's score is the sum of its impacts for the query's terms.  Every term has a
list of postings, highest impact first.  The lists of a query are read from the top, in
steps, and each document has a score interval: what was read of it so far, and that plus
the next impact of every list in which it has not appeared yet.  Reading goes on until
the ``k`` best documents are certain, no other can tie with them, and their intervals
have closed.

Documents are independent of each other, so the postings are searched in shards of about
``SHARD_POSTINGS``, each within one task.  A shard returns its ``k`` best documents per
query, and Spark merges them.  Queries are processed in blocks of ``BLOCK_TERMS`` terms.

With N documents that have terms, L terms in all of them, df documents with a term, and n
terms in a document, tf times the term, an impact is w * (10^9 tf div (1000 tf + 20 m)),
where w = floor(1000 ln((2 N + 2) / (2 df + 1))) and m = 50 + (50 n N) div L.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.llm.frames import add_columns, utf8
from eventfold.session import stored

TOP = 50
SHARD_POSTINGS = 4_000_000
BLOCK_TERMS = 200_000
# Postings read of each list in the first step; every further step reads four times as many.
FIRST_READ = 512
# Bytes between terms become spaces, A-Z become lower case.
_SPLIT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(_SPLIT).split(b" ")


def nra(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents by number, and their scores, highest first and ties by number.

    Each list has document numbers and their impacts, highest first.
    """
    low = np.zeros(documents, dtype=np.int64)
    seen = np.zeros((len(lists), documents), dtype=bool)
    at, step = 0, FIRST_READ
    while True:
        for i, (docs, impacts) in enumerate(lists):
            part = docs[at:at + step]
            low[part] += impacts[at:at + step]
            seen[i, part] = True
        at, step = at + step, 4 * step
        ahead = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], dtype=np.int64)
        high = low + ahead.sum()
        for i in np.flatnonzero(ahead):
            high[seen[i]] -= ahead[i]
        best = np.argpartition(-low, k)[:k] if documents > k else np.arange(documents)
        least = low[best].min() if len(best) == k else 0
        # Every document that may still reach the k-th score has to be resolved.
        if not ahead.any() or (high == low)[high >= max(least, 1)].all():
            rivals = np.flatnonzero((low >= least) & (low > 0))
            order = rivals[np.lexsort((rivals, -low[rivals]))][:k]
            return order, low[order]


class Shard:
    """Postings of some documents, gathered until there are enough for a search."""

    def __init__(self):
        self.ids, self.lengths, self.terms, self.counts = [], [], [], []
        self.size = 0

    def add(self, doc_id: int, length: int, terms: bytes, counts: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.terms.append(np.frombuffer(terms, dtype=np.int32))
        self.counts.append(np.frombuffer(counts, dtype=np.int32))
        self.size += len(self.terms[-1]) + 1

    def search(self, queries: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, length: int, k: int) -> list[tuple]:
        """(query, doc_id, score) rows."""
        order = np.argsort(np.array(self.ids), kind="stable")
        ids, sizes = np.array(self.ids)[order], np.array([len(self.terms[i]) for i in order])
        m = np.array([50 + 50 * self.lengths[i] * documents // length for i in order], dtype=np.int64)
        docs = np.repeat(np.arange(len(ids)), sizes)
        terms = np.concatenate([self.terms[i] for i in order])
        tf = np.concatenate([self.counts[i] for i in order]).astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * m[docs]))
        place = np.lexsort((-impacts, terms))
        docs, terms, impacts = docs[place], terms[place], impacts[place]
        starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        rows = []
        for query, wanted in queries:
            lists = [(docs[starts[t]:starts[t + 1]], impacts[starts[t]:starts[t + 1]]) for t in wanted if weights[t] > 0]
            lists = [x for x in lists if len(x[0])]
            if lists:
                found, scores = nra(lists, len(ids), k)
                rows += zip([query] * len(found), ids[found].tolist(), scores.tolist())
        return rows


def _blocks(items: Iterator[tuple], block_terms: int) -> Iterator[tuple[dict[bytes, int], list[tuple]]]:
    """Numbered terms, and queries as (item, term numbers), of about ``block_terms`` terms at a time."""
    numbers: dict[bytes, int] = {}
    queries: list[tuple] = []
    for item, text in items:
        queries.append((item, sorted({numbers.setdefault(t, len(numbers)) for t in terms_of(text.encode()) if t})))
        if len(numbers) >= block_terms:
            yield numbers, queries
            numbers, queries = {}, []
    if numbers:
        yield numbers, queries


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", k: int = TOP, block_terms: int = BLOCK_TERMS, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item with a score above 0.

    Equal scores rank by ``doc_id``.  Rows that share an item id form one query.  Rows
    without an id take no part, and texts that are null or have no terms find nothing.
    Documents that repeat an id are ranked one by one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    queries = (items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).where("item_id is not null")
               .groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text")).orderBy("item_id"))
    kind = queries.schema["item_id"].dataType.simpleString()
    result = docs.sparkSession.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for numbers, block in _blocks(queries.toLocalIterator(), block_terms):
        found = _search_block(docs, numbers, [terms for _, terms in block], k, shard_postings)
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {kind}")
        result = result.union(found.join(names, "query").select("item_id", "doc_id", "score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, numbers: dict[bytes, int], queries: list[list[int]], k: int, shard_postings: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each shard."""
    context = docs.sparkSession.sparkContext
    known = context.broadcast(numbers)

    def index(batch: pa.RecordBatch) -> list:
        lengths, terms, counts = [], [], []
        for data in utf8(batch, "text"):
            words = Counter(terms_of(data))
            words.pop(b"", None)
            found = {known.value[w]: n for w, n in words.items() if w in known.value}
            lengths.append(words.total())
            terms.append(np.fromiter(found, dtype=np.int32).tobytes())
            counts.append(np.fromiter(found.values(), dtype=np.int32).tobytes())
        return [lengths, terms, counts]

    postings = stored(add_columns(docs, "n_terms long, terms binary, counts binary", index, drop=("text",)).where("n_terms > 0"), "postings")
    documents, length = postings.agg(F.count("*"), F.sum("n_terms")).first()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, n in postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    shared = context.broadcast((list(enumerate(queries)), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()

        def best() -> pa.RecordBatch:
            rows = shard.search(*shared.value, documents, length, k)
            return pa.RecordBatch.from_arrays([pa.array(list(c), type=t) for c, t in zip(zip(*rows) if rows else ((), (), ()), kinds)],
                                              names=["query", "doc_id", "score"])

        kinds = (pa.int32(), pa.int64(), pa.int64())
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shard.add(*row)
                if shard.size >= shard_postings:
                    yield best()
                    shard = Shard()
        if shard.ids:
            yield best()

    return postings.select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, "query int, doc_id long, score long")
