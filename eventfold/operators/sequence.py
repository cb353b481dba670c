"""Per-key ordering that stays balanced when one key holds a large share of rows.

A window partitioned by key alone sorts a hot key's whole history in one task.
Here each key's rows are cut into position buckets: ranks are computed inside
(key, bucket) groups, which hold at most ``bucket`` positions, and each group is
offset by the counts of the same key's earlier buckets, read from one summary row
per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION_BUCKET = 1 << 16


def rank_within_key(df: DataFrame, key: str, order: str = "position", bucket: int = POSITION_BUCKET) -> DataFrame:
    """Add ``seq`` (1-based rank by ``order`` within ``key``), ``previous_<order>`` and ``next_<order>``.

    ``order`` must be a unique integer column (a stream position).
    """
    b = F.floor(F.col(order) / F.lit(bucket)).cast("long")
    with_bucket = df.withColumn("_bucket", b)
    local = Window.partitionBy(key, "_bucket").orderBy(order)
    ranked = (with_bucket
              .withColumn("_local_seq", F.row_number().over(local))
              .withColumn("_local_prev", F.lag(order).over(local))
              .withColumn("_local_next", F.lead(order).over(local)))
    summary = with_bucket.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_bucket")
    offsets = (summary
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_carry", F.lag("_last").over(earlier))
               .withColumn("_following", F.lead("_first").over(earlier))
               .select(key, "_bucket", "_offset", "_carry", "_following"))
    joined = ranked.join(offsets, [key, "_bucket"], "inner")
    return (joined
            .withColumn("seq", (F.col("_local_seq") + F.col("_offset")).cast("long"))
            .withColumn(f"previous_{order}", F.coalesce(F.col("_local_prev"), F.col("_carry")))
            .withColumn(f"next_{order}", F.coalesce(F.col("_local_next"), F.col("_following")))
            .drop("_bucket", "_local_seq", "_local_prev", "_local_next", "_offset", "_carry", "_following"))


_COMBINE = {"max": F.greatest, "min": F.least, "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}


def earlier_in_key(df: DataFrame, keys: list[str], items: dict[str, tuple[str, str]], order: str = "position",
                   bucket: int = POSITION_BUCKET) -> DataFrame:
    """Add aggregates over the rows of the same key at lower ``order``.

    ``items`` maps each new column to ("max", "min" or "sum", column).  Rows at the same
    position don't see each other.  Without keys all rows form one sequence.  ``df`` is read
    twice, so store it first if it is costly to make.
    """
    rows = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*keys, "_bucket").agg(*[getattr(F, how)(column).alias(f"_{name}") for name, (how, column) in items.items()])
               .select(*keys, "_bucket", *[getattr(F, how)(f"_{name}").over(before).alias(f"_{name}") for name, (how, _) in items.items()]))
    local = rows.select("*", *[getattr(F, how)(column).over(inside).alias(name) for name, (how, column) in items.items()])
    both = local.join(carried, [*keys, "_bucket"])
    return both.select(*df.columns, *[_COMBINE[how](F.col(name), F.col(f"_{name}")).alias(name) for name, (how, _) in items.items()])
