"""Validation of parsed events and the quarantine of those that cannot be applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions import catalog as C

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
MISSING_VALUE = "missing_value"


def reject_reason(types: tuple[str, ...] = C.KNOWN_TYPES) -> Column:
    """First reason an event of a known type cannot be applied, else NULL.

    Works on the output of ``parse_payloads``.  Order: bytes not UTF-8; non-empty
    text that is not one JSON object; no post_id (or tag_id on tag events); the
    value an update would assign is NULL.  Inserts need only post_id.
    """
    typ = F.col("type")
    missing_key = F.col("post_id").isNull() | (typ.isin(list(C.TAG_TYPES)) & F.col("tag_id").isNull())
    missing_value = F.lit(False)
    for event_type, field in C.ASSIGNED_FIELD.items():
        if event_type in types:
            missing_value = missing_value | ((typ == event_type) & F.col(field).isNull())
    return (F.when(~F.col("_utf8"), F.lit(INVALID_UTF8))
             .when(F.col("_malformed"), F.lit(MALFORMED_JSON))
             .when(missing_key, F.lit(MISSING_KEY))
             .when(missing_value, F.lit(MISSING_VALUE)))


def with_reason(parsed: DataFrame, types: tuple[str, ...] = C.KNOWN_TYPES) -> DataFrame:
    """Add the ``reason`` column to parsed events."""
    return parsed.withColumn("reason", reject_reason(types))
