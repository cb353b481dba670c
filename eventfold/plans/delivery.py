"""Strict order and retries over a log that arrives late, repeatedly and with gaps.

Rows that share a ``landed_at`` are one delivery.  Both plans derive what a consumer that
works delivery by delivery would do from the log itself, so there are no counters to lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.operators.log import detect_position_gaps
from eventfold.operators.sequence import earlier_in_key
from eventfold.session import stored

RETRIES = 5
APPLIED, PARKED, WAITING, NO_TARGET = "applied", "parked", "waiting", "no_target"


def release_times(events: DataFrame, start: int) -> DataFrame:
    """When each position from ``start`` on may be applied without skipping an earlier one.

    That is when the last of all positions up to it first landed; NULL beyond a position
    that never arrives.
    """
    landed = stored(events.where(F.col("position") >= start).groupBy("position")
                    .agg(F.any_value("type").alias("type"), F.min("landed_at").alias("landed_at")), "first-landings")
    gap = detect_position_gaps(landed, start).select(F.min("gap_start")).scalar()
    open_now = gap.isNull() | (F.col("position") < gap)
    timed = earlier_in_key(landed, [], {"before": ("max", "landed_at")})
    return timed.select("position", "type", "landed_at", F.when(open_now, F.greatest("landed_at", "before")).alias("released_at"))


def try_outcomes(events: DataFrame, parsed: DataFrame, posts: DataFrame, links: DataFrame, retries: int = RETRIES) -> DataFrame:
    """What becomes of each pending event that is tried in its first delivery and in following ones.

    ``parsed`` holds the pending events with ``reason`` and ``landed_at``.  An update succeeds
    once a row with its key and a lower position is stored or has been inserted.
    """
    deliveries = stored(events.select("landed_at").distinct().select(
        "landed_at", F.row_number().over(Window.orderBy("landed_at")).alias("delivery")), "deliveries")
    is_link = F.col("type").isin(list(C.TAG_TYPES))
    first = (parsed.groupBy("position").agg(F.min("landed_at").alias("landed_at"), *[F.any_value(c).alias(c) for c in ("type", "post_id", "tag_id", "reason")])
             .join(deliveries, "landed_at")
             .select("position", "type", "post_id", F.when(is_link, F.col("tag_id")).otherwise("").alias("second_key"), is_link.alias("link"), "reason", "delivery"))
    first = stored(first, "first-tries")
    inserts = F.col("type").isin([*C.POST_INSERT_TYPES, *C.LINK_INSERT_TYPES])
    valid = first.where("reason is null").withColumn("offered", F.when(inserts, F.col("delivery")))
    old = [rows.where(f"post_id is not null and {key} is not null").groupBy("post_id", F.expr(key).alias("second_key"))
           .agg(F.min("created_position").alias("position")).select("*", F.lit(link).alias("link"), F.lit(0).alias("offered"))
           for rows, key, link in ((posts, "''", False), (links, "tag_id", True))]
    rows = stored(valid.unionByName(old[0], True).unionByName(old[1], True), "targets-and-tries")
    seen = earlier_in_key(rows, ["link", "post_id", "second_key"], {"ready": ("min", "offered")}).where("type is not null")
    success = F.when(inserts, F.col("delivery")).when(F.col("ready").isNotNull(), F.greatest("delivery", "ready"))
    tried = (seen.select("position", "type", "reason", "delivery", success.alias("success"))
             .unionByName(first.where("reason is not null").select("position", "type", "reason", "delivery"), True))
    last = deliveries.select(F.max("delivery")).scalar()
    needed = F.col("success") - F.col("delivery")
    outcome = F.when(needed <= retries, APPLIED).when(F.col("delivery") + retries <= last, PARKED).otherwise(WAITING)
    made = F.when(needed <= retries, needed).otherwise(F.least(F.lit(retries), last - F.col("delivery")))
    settled = tried.select("position", "type", made.cast("int").alias("retries"), outcome.alias("outcome"),
                           F.when(outcome != APPLIED, F.coalesce("reason", F.lit(NO_TARGET))).alias("reason"),
                           F.when(outcome != WAITING, F.col("delivery") + made).alias("delivery"))
    return settled.join(deliveries, "delivery", "left").select(
        "position", "type", "retries", "outcome", "reason", F.col("landed_at").alias("settled_at"))
