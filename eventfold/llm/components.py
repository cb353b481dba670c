"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import stored

# Edges that one task turns into stars; about 100 bytes each.
TASK_EDGES = 500_000


def _contract(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node around it.

    ``edges`` has rows (a, b) with a < b.  With ``larger_only`` each node points its
    larger neighbours there, otherwise itself and its smaller ones.
    """
    if larger_only:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
    else:
        around = edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    # Stored, so that the join below reads two plain shuffles and a node with very many edges can be split.
    lowest = stored(around.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low")),
                    "component-lows")
    moved = around.join(lowest, "node")
    if larger_only:
        moved = moved.where("near > node").select(F.col("low").alias("a"), F.col("near").alias("b"))
    else:
        moved = moved.select(F.col("low").alias("a"), F.col("near").alias("b")).union(lowest.select("low", "node"))
    return stored(moved.where("a < b").distinct(), "component-edges")


def _forests(edges: DataFrame, tasks: int) -> DataFrame:
    """Replace the edges that each task holds by stars around the smallest node of each tree."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = parent[up]
                node = up
            return node

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
        stars = [(find(node), node) for node in list(parent) if find(node) != node]
        yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stars], type=pa.int64()) for i in (0, 1)], names=["a", "b"])

    return stored(edges.coalesce(tasks).mapInArrow(link, "a long, b long"), "component-forests")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Nodes are integers.  Edges are undirected; loops, repeats and nulls are ignored.
    Each task first shrinks up to ``TASK_EDGES`` edges to stars.  Edges that need more than
    one task are then contracted around every node, round by round, until they no longer
    change; the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "component-edges")
    before = None
    while True:
        size, mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if before == (size, mark):
            break
        before = (size, mark)
        tasks = max(1, -(-size // TASK_EDGES))
        edges = _forests(edges, tasks)
        if tasks == 1:
            break
        edges = _contract(_contract(edges, larger_only=True), larger_only=False)
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
