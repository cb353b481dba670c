"""Reports on the landed log itself: volumes, unknown types, drift, landing order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import STRICT_QUOTES, decode_payload, is_json_object, utc_date
from eventfold.operators.projection import pending_events
from eventfold.operators.quality import reject_reason
from eventfold.operators.parse import parse_payloads


def _per_position(events: DataFrame, *extra) -> DataFrame:
    """(type, position, copies, extra...) with one row per position, aggregated map-side first."""
    return events.groupBy("type", "position").agg(F.count(F.lit(1)).alias("copies"), *extra)


def event_type_counts(events: DataFrame, after: int) -> DataFrame:
    """Per type value: deliveries, distinct events, rejected events and events still to apply.

    Only known types are parsed (unknown ones, such as view events, can dominate a
    stream and are counted from type and position alone, without reading
    payloads).  Parsing happens before the shuffle, so only (type, position,
    flag) move.
    """
    known = F.col("type").isin(list(C.KNOWN_TYPES))
    parsed = parse_payloads(events.where(known)).withColumn("_rejected", reject_reason().isNotNull())
    known_positions = _per_position(parsed, F.max("_rejected").alias("rejected"))
    other_positions = _per_position(events.where(~known | F.col("type").isNull()).select("type", "position"),
                                    F.lit(False).alias("rejected"))
    per_position = known_positions.unionByName(other_positions)
    return (per_position.groupBy("type").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("rejected"), 1)).alias("rejected"),
        F.count(F.when(F.col("position") > F.lit(after), 1)).alias("pending")))


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Types outside the catalogue (compared exactly), with volumes and position range."""
    unknown = events.where(~F.col("type").isin(list(C.KNOWN_TYPES)) | F.col("type").isNull())
    per_position = _per_position(unknown.select("type", "position"))
    return per_position.groupBy("type").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("events"),
        F.min("position").alias("first_position"), F.max("position").alias("last_position"))


def schema_drift_report(events: DataFrame) -> DataFrame:
    """Fields under ``data`` that a known type's schema does not declare, with event counts.

    Only readable payloads count: valid UTF-8 holding one JSON object with an
    object under ``data``.  Nested objects count once, under their own name.
    """
    declared = F.create_map(*[x for t, fields in C.EVENT_FIELDS.items()
                              for x in (F.lit(t), F.array(*[F.lit(f) for f in fields]))])
    known = events.where(F.col("type").isin(list(C.KNOWN_TYPES))).select("type", "position", "data")
    text = decode_payload("data")
    # Only a real object reads as a map; a string that holds JSON does not.
    keys = F.when(is_json_object(text), F.map_keys(F.from_json(text, "data map<string,string>", STRICT_QUOTES)["data"]))
    fields = (known.select("type", "position", F.explode(keys).alias("field"))
              .where(~F.array_contains(F.element_at(declared, F.col("type")), F.col("field"))))
    return (fields.distinct().groupBy("type", "field").agg(F.count(F.lit(1)).alias("events")))


def first_landings(events: DataFrame) -> DataFrame:
    """(position, type, first_landed_at): each position's earliest landing."""
    return events.groupBy("position").agg(F.any_value("type").alias("type"),
                                          F.min("landed_at").alias("first_landed_at"))


def _prior_max(per_file: DataFrame, value: str) -> DataFrame:
    """Highest ``value`` over all files landed strictly before each file.

    Files are ordered within the UTC day they landed; one summary row per day carries the
    maximum across days, so no task orders all files.
    """
    earlier = (Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("landed_day", utc_date("landed_at"))
    days = per_file.groupBy("landed_day").agg(F.max(value).alias("day_max"))
    days = days.select("landed_day", F.max("day_max").over(Window.orderBy("landed_day").rowsBetween(*earlier)).alias("before_day"))
    in_day = F.max(value).over(Window.partitionBy("landed_day").orderBy("landed_at").rowsBetween(*earlier))
    return (per_file.withColumn("in_day", in_day).join(days, "landed_day")
            .withColumn("prior_max", F.greatest("in_day", "before_day")).drop("landed_day", "in_day", "before_day"))


def micro_batch_stats(events: DataFrame) -> DataFrame:
    """Per landed file (rows sharing landed_at): volume, range, redeliveries, late events."""
    files = events.groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("position").alias("positions"),
        F.min("position").alias("min_position"), F.max("position").alias("max_position"))
    files = _prior_max(files, "max_position")
    firsts = first_landings(events).select("position", F.col("first_landed_at").alias("landed_at"))
    firsts = firsts.join(files.select("landed_at", "prior_max"), "landed_at")
    per_file_first = firsts.groupBy("landed_at").agg(
        F.count(F.lit(1)).alias("first_here"),
        F.count(F.when(F.col("position") < F.col("prior_max"), 1)).alias("late"))
    joined = files.join(per_file_first, "landed_at", "left")
    return joined.select(
        "landed_at", "rows", "positions", "min_position", "max_position",
        (F.col("rows") - F.coalesce("first_here", F.lit(0))).alias("redelivered"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Positions whose earliest landing came after a higher position had already landed."""
    firsts = first_landings(events)
    per_file = firsts.groupBy(F.col("first_landed_at").alias("landed_at")).agg(
        F.max("position").alias("max_first"))
    per_file = _prior_max(per_file, "max_first").select(
        F.col("landed_at").alias("first_landed_at"), F.col("prior_max").alias("max_earlier_position"))
    return (firsts.join(per_file, "first_landed_at")
            .where(F.col("position") < F.col("max_earlier_position"))
            .select("position", "type", F.col("first_landed_at").alias("landed_at"), "max_earlier_position"))


def validate_events(events: DataFrame) -> DataFrame:
    """One row per distinct known-type position: position, type and the first reason, or NULL."""
    parsed = pending_events(events, None)
    return parsed.select("position", "type", "reason").dropDuplicates(["position"])
