"""Approximate summaries with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Ratio of the bounds of a delay bucket: quantiles of delays are at most 2% off.
DELAY_GROWTH = 1.02
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_posts(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event type, a HyperLogLog estimate of the distinct non-NULL post_ids it touches.

    Redelivered copies carry the same post_id, so they need no removal: the
    sketch is idempotent.
    """
    return valid.groupBy("type").agg(
        F.approx_count_distinct("post_id", rsd).cast("double").alias("distinct_posts"))


def heavy_hitter_tags(additions: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tags whose share of tag additions is at least ``min_share``, with the share.

    ``additions`` may hold redelivered copies; counting distinct (tag, position)
    pairs removes them.  The total is a scalar subquery, so no single partition
    ever holds all tags.
    """
    per_tag = (additions.select("tag_id", "position").distinct()
               .groupBy("tag_id").agg(F.count(F.lit(1)).alias("n")))
    total = per_tag.select(F.sum("n")).scalar()
    return (per_tag.select("tag_id", (F.col("n") / total).alias("share"))
            .where(F.col("share") >= F.lit(min_share)))


def landing_delay_quantiles(valid: DataFrame, percents: tuple[int, ...] = (50, 90, 99), growth: float = DELAY_GROWTH) -> DataFrame:
    """Per type, quantiles of seconds from created_at to the earliest landing, as columns ``p<percent>``.

    ``valid`` holds accepted events with ``landed_at``; each position counts once,
    at its earliest landing.  Delays are counted in buckets whose bounds grow by
    ``growth``, so every value is an occurring delay within that factor of the exact
    quantile, however many events there are.  Negative delays have buckets of their own.
    """
    timed = valid.where(F.col("created_at").isNotNull())
    once = timed.groupBy("position").agg(
        F.any_value("type").alias("type"), F.any_value("created_at").alias("created_at"),
        F.min("landed_at").alias("landed_at"))
    delays = once.select("type", (F.unix_micros("landed_at") - F.unix_micros("created_at")).alias("delay"))
    step = F.floor(F.log(F.abs("delay").cast("double")) / math.log(growth)) + 1
    bucket = F.when(F.col("delay") == 0, 0).otherwise(F.signum("delay") * step).cast("int")
    counts = delays.groupBy("type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.max("delay").alias("delay"))
    upto = Window.partitionBy("type").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("type", "delay", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy("type")).alias("all"))
    return running.groupBy("type").agg(*[
        (F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("delay"))) / 1_000_000).alias(f"p{p}") for p in percents])
