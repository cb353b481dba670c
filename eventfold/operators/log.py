"""Log hygiene: type allow-lists, redelivery, gaps, replay batches and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.sources.envelope import ENVELOPE_COLUMNS

# Positions per range bucket when scanning for gaps: each bucket is sorted inside
# one task, and only one summary row per bucket is ordered globally.
GAP_BUCKET = 1 << 20


def filter_event_types(events: DataFrame, types: tuple[str, ...] = C.KNOWN_TYPES) -> DataFrame:
    """Keep envelopes whose type is exactly one of ``types``; drop the rest silently."""
    return events.where(F.col("type").isin(list(types)))


def drop_redelivered(events: DataFrame) -> DataFrame:
    """One envelope per position, with the earliest ``landed_at`` of its copies.

    Copies of a position agree in every column but ``landed_at``.  The aggregate is
    computed partially before the shuffle, so copies landing in the same file
    collapse map-side.
    """
    return (events.groupBy("position")
            .agg(F.any_value("event_id").alias("event_id"), F.any_value("type").alias("type"),
                 F.any_value("data").alias("data"), F.min("landed_at").alias("landed_at"))
            .select(*ENVELOPE_COLUMNS))


def sized_micro_batches(events: DataFrame, n: int = 500) -> DataFrame:
    """Assign each distinct position to replay batch ``floor(position / n)``.

    ``batch_events`` counts the batch's distinct positions; the window is
    partitioned by batch, so no partition holds more than ``n`` rows.
    """
    positions = events.select("position").distinct()
    batch = F.floor(F.col("position") / F.lit(n)).cast("long")
    return (positions.withColumn("batch_id", batch)
            .withColumn("batch_events", F.count(F.lit(1)).over(Window.partitionBy("batch_id")))
            .select("position", "batch_id", "batch_events"))


def detect_position_gaps(events: DataFrame, start: int, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of positions in ``[start, max position]`` that no envelope carries.

    Positions are sorted within range buckets in parallel; the successor of each
    bucket's last position is the first position of the next non-empty bucket,
    found from one summary row per bucket.  A virtual position ``start - 1`` makes
    a missing ``start`` open the first gap.
    """
    spark = events.sparkSession
    present = events.where(F.col("position") >= start).select("position").distinct()
    present = present.unionByName(spark.range(1).select(F.lit(start - 1).cast("long").alias("position")))
    present = present.withColumn("bucket", F.floor(F.col("position") / F.lit(bucket)).cast("long"))
    in_bucket = Window.partitionBy("bucket").orderBy("position")
    with_next = present.withColumn("next", F.lead("position").over(in_bucket))
    summary = present.groupBy("bucket").agg(F.min("position").alias("first"))
    following = summary.withColumn(
        "next_first", F.lead("first").over(Window.orderBy("bucket"))).select("bucket", "next_first")
    linked = (with_next.join(following, "bucket", "left")
              .select("position", F.coalesce("next", "next_first").alias("next")))
    return (linked.where(F.col("next") > F.col("position") + 1)
            .select((F.col("position") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def gap_free_prefix(events: DataFrame, start: int) -> DataFrame:
    """Distinct envelopes from ``start`` up to the first missing position (exclusive).

    Empty when ``start`` itself is missing; everything from ``start`` when there
    is no gap.
    """
    first_gap = detect_position_gaps(events, start).select(F.min("gap_start")).scalar()
    pending = events.where(F.col("position") >= start)
    return drop_redelivered(pending.where(first_gap.isNull() | (F.col("position") < first_gap)))


def route_by_type(events: DataFrame, types: tuple[str, ...] = C.KNOWN_TYPES) -> DataFrame:
    """Distinct envelopes of known types as (type, position, event_id, data).

    Write with ``partitionBy("type")`` to store one folder per type; unknown types
    are dropped.
    """
    known = filter_event_types(events, types)
    return drop_redelivered(known).select("type", "position", "event_id", "data")
