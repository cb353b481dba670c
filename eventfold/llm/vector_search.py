"""Exact top-k search by inner product, with MaxScore bounds on integer vectors.

Each dimension is a term; its postings are the components of all vectors of a shard,
kept as one column.  The smallest and largest component bound what a term can add to
a query's score.  Terms are ordered by the width of that bound.  The last ones, which
together cannot lift a vector from the running threshold by themselves, are
non-essential: only essential postings are traversed for all vectors, and the others
are probed for the vectors that can still reach the k-th best score.  Results of all
shards are merged.

Queries are taken in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = 5
SCALE = 256
BLOCK_QUERIES = 8192
PROBE = 8


def integer_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, terms) with terms = floor(scale * component); unusable vectors are left out.

    Unusable are null vectors and ids, and vectors holding a null or non-finite component.
    """
    value = F.col(embedding)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & value.isNotNull() & ~bad).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("terms"))


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    made = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        made[i, :len(row)] = row[:width]
    return made


class Shard:
    """The postings of some vectors, one column per term."""

    def __init__(self, ids: np.ndarray, rows: list[list[int]]):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.columns = np.asfortranarray(_matrix(rows, max(map(len, rows)))[order])
        self.low, self.high = self.columns.min(axis=0), self.columns.max(axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (vector id, score), ties to smaller ids; the query's own id takes no part."""
        query = np.pad(query, (0, max(0, self.columns.shape[1] - len(query))))[:self.columns.shape[1]]
        most, least = np.maximum(query * self.low, query * self.high), np.minimum(query * self.low, query * self.high)
        terms = np.argsort(least - most, kind="stable")
        rest = np.r_[np.cumsum(most[terms][::-1])[::-1], 0.0]
        alive = np.flatnonzero(self.ids != query_id)
        if not len(alive):
            return []
        # Threshold: the k-th best full score among the vectors that lead on the first terms.
        done = min(PROBE, len(terms))
        scores = self.columns[:, terms[:done]] @ query[terms[:done]]
        scores = scores[alive]
        count = min(k, len(alive))
        leaders = alive[np.argpartition(-scores, count - 1)[:count]]
        threshold = (self.columns[leaders] @ query).min() if len(alive) >= k else -np.inf
        essential = max(done, int(np.argmax(rest <= max(threshold, 0.0))))
        scores = scores + self.columns[:, terms[done:essential]][alive] @ query[terms[done:essential]]
        for at in range(essential, len(terms) + PROBE, PROBE):
            keep = scores + rest[min(at, len(terms))] >= threshold
            alive, scores = alive[keep], scores[keep]
            part = terms[at:at + PROBE]
            if not len(part):
                break
            scores = scores + self.columns[np.ix_(alive, part)] @ query[part]
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return [(int(self.ids[alive[i]]), int(scores[i])) for i in best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, vec_id: str = "vec_id", embedding: str = "embedding",
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the highest integer inner product.

    ``queries`` has the columns of ``vectors``.  A vector is not compared with itself
    (the same id).  Missing trailing components count as 0.  Queries with fewer than k
    candidates get all of them.
    """
    data = integer_vectors(vectors, vec_id, embedding)
    asked = integer_vectors(queries, vec_id, embedding)
    blocks = max(1, -(-asked.count() // block_queries))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        held = data.sparkSession.sparkContext.broadcast([(r.vec_id, np.array(r.terms, dtype=float)) for r in rows])
        hits = data.mapInArrow(_searcher(held, k), "query_id long, vec_id long, score long")
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(held, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = Shard(batch.column("vec_id").to_numpy(), batch.column("terms").to_pylist())
            rows = [(q, v, s) for q, terms in held.value for v, s in shard.top(q, terms, k)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=pa.int64()) for i in range(3)],
                                             names=["query_id", "vec_id", "score"])
    return search
