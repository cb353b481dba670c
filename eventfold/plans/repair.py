"""Repair rejected payloads whose defects are known, so that their events can be applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import STRICT_QUOTES, decode_payload, is_json_object
from eventfold.operators.projection import pending_events
from eventfold.plans.replay import dead_letters

LIST_OF_ONE = r"^[ \t\r\n]*\[([\s\S]*)\][ \t\r\n]*\z"


def repair_payloads(events: DataFrame) -> DataFrame:
    """Events with repaired ``data``; payloads without these defects keep their bytes.

    In this order: a list of exactly one object becomes that object; an object without a
    ``data`` field becomes the data object of a new one; a data object without ``post_id``
    takes it from ``postId``.  A payload that validation accepts has none of the defects.
    """
    columns = events.columns
    steps = events.withColumn("_text", decode_payload("data")).withColumn("_element", F.regexp_extract("_text", LIST_OF_ONE, 1))
    steps = steps.withColumn("_json", F.when(is_json_object("_element"), F.col("_element")).when(is_json_object("_text"), F.col("_text")))
    steps = steps.withColumn("_json", F.when(F.array_contains(F.json_object_keys("_json"), "data"), F.col("_json"))
                             .otherwise(F.concat(F.lit('{"data":'), "_json", F.lit("}"))))
    steps = steps.withColumn("_fields", F.get_json_object("_json", "$.data"))
    # Read through a struct, since the text of a string that holds JSON looks like an object.
    post_id = F.from_json("_json", "data struct<postId string>", STRICT_QUOTES)["data"]["postId"]
    steps = steps.withColumn("_post_id", F.when(~F.array_contains(F.json_object_keys("_fields"), "post_id"), post_id))
    named = F.to_json(F.struct(F.col("_post_id").alias("post_id")))
    steps = steps.withColumn("_json", F.when(F.col("_post_id").isNull(), F.col("_json")).otherwise(
        F.concat(F.lit('{"data":'), F.rtrim(named, F.lit("}")), F.lit(","), F.expr("substring(_fields, 2)"), F.lit("}"))))
    return steps.withColumn("data", F.coalesce(F.col("_json").cast("binary"), "data")).select(columns)


def parked_events(events: DataFrame, after: int, types: tuple[str, ...] = C.KNOWN_TYPES) -> DataFrame:
    """Rejected events above ``after`` with their original bytes and whether a repair recovers them."""
    parked = dead_letters(events, after, types).withColumnRenamed("reason", "parked_reason").withColumn("original", F.col("data"))
    checked = pending_events(repair_payloads(parked), after, types, keep=("event_id", "original", "parked_reason"))
    return checked.select("position", "event_id", "type", F.col("original").alias("data"), F.col("parked_reason").alias("reason"),
                          F.col("reason").isNull().alias("recovered"))
