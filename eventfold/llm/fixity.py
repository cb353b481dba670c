"""Compare two replicas of a record archive with Merkle trees over offset ranges.

Each archive file is a row of records at ascending offsets.  A leaf hashes the records
of one range of ``RANGE_BYTES`` offsets, a node hashes ``FANOUT`` neighbouring nodes, and
the root hashes the whole file.  The audit compares roots, goes down only where hashes
differ, and reports the records that differ in the leaves it reaches.

A range holds at most as many records as it has bytes, and a node has at most
``FANOUT`` children, so no task gathers a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import stored

RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, n_bytes, hash) of each record of (file, offset, content).

    Null content hashes differently from empty content.  Records at the same place are
    hashed together, in order of their hashes.  Rows without a file or offset are left out.
    """
    content = F.col("content").cast("binary")
    one = F.coalesce(F.sha2(content, 256), F.lit("null"))
    return (records.where("file is not null and offset is not null")
            .select("file", F.col("offset").cast("long").alias("offset"), F.coalesce(F.octet_length(content), F.lit(0)).alias("n_bytes"),
                    one.alias("hash"))
            .groupBy("file", "offset").agg(F.sum("n_bytes").alias("n_bytes"), F.sort_array(F.collect_list("hash")).alias("hashes"))
            .select("file", "offset", "n_bytes", F.when(F.size("hashes") == 1, F.col("hashes")[0])
                    .otherwise(F.sha2(F.array_join("hashes", ","), 256)).alias("hash")))


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """Hash the ordered children of each parent; ``span`` is the number of places a parent covers."""
    children = F.sort_array(F.collect_list(F.struct("place", "hash")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["hash"])), ",")
    return nodes.groupBy("file", F.floor(F.col("place") / span).alias("parent")).agg(F.sha2(joined, 256).alias("hash")).select(
        "file", F.col("parent").alias("place"), "hash")


def merkle_levels(hashes: DataFrame, depth: int) -> list[DataFrame]:
    """Levels of the trees as (file, place, hash), leaves first; the last level holds the roots."""
    level = stored(_parents(hashes.select("file", F.col("offset").alias("place"), "hash"), RANGE_BYTES), "merkle-level")
    levels = [level]
    for _ in range(depth):
        level = stored(_parents(level, FANOUT), "merkle-level")
        levels.append(level)
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    one, two = left.withColumnRenamed("hash", "left_hash"), right.withColumnRenamed("hash", "right_hash")
    return one.join(two, keys, "full_outer").where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, status) of every record that differs: changed, missing or added in the replica.

    Both frames have (file, offset, content).  Equal replicas give no rows, and so do
    two empty ones; files may be in one replica only.
    """
    left, right = stored(record_hashes(original), "record-hashes"), stored(record_hashes(replica), "record-hashes")
    last = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    depth, places = 0, last // RANGE_BYTES + 1
    while places > 1:
        depth, places = depth + 1, -(-places // FANOUT)
    trees = list(zip(merkle_levels(left.drop("n_bytes"), depth), merkle_levels(right.drop("n_bytes"), depth), strict=True))
    suspects = _differing(*trees[-1], ["file", "place"]).select("file", "place")
    for one, two in reversed(trees[:-1]):
        suspects = stored(suspects.withColumnRenamed("place", "parent"), "merkle-suspects")
        below = [level.withColumn("parent", F.floor(F.col("place") / FANOUT)).join(suspects, ["file", "parent"], "left_semi").drop("parent")
                 for level in (one, two)]
        suspects = _differing(*below, ["file", "place"]).select("file", "place")
    suspects = stored(suspects, "merkle-suspects")
    records = [r.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "place"], "left_semi")
               .select("file", "offset", "hash") for r in (left, right)]
    status = (F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "added").otherwise("changed"))
    return _differing(*records, ["file", "offset"]).select("file", "offset", status.alias("status"))
