"""Parse event payloads into one wide typed record, and flatten per event type.

One ``from_json`` call per event reads every field the catalogue knows; fields a
type does not declare are masked to NULL.  Parsing is permissive: an unreadable
payload yields NULL fields, and validation (``operators.quality``) decides what
can be applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import (
    decode_payload, is_json_object, parse_event_time, payload_struct)

PARSED_COLUMNS = ["position", "type", *C.TEXT_FIELDS, *C.TIME_FIELDS]


def parse_payloads(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the parsed payload fields to envelopes (``position``, ``type``, ``data``).

    Output columns: ``keep`` columns, position, type, the text fields, created_at,
    publish_time, ``created_at_text`` (raw text of data.created_at), and the
    internal flags ``_utf8`` (payload decoded) and ``_malformed`` (non-empty text
    that is not one JSON object).
    """
    staged = events.select(*keep, "position", "type", decode_payload("data").alias("_text"))
    # Produce the parsed struct from a one-row generator: filters on fields read from
    # it (validation) cannot be pushed below a generator, so each payload is parsed
    # once instead of again inside every pushed-down predicate.
    parsed = F.struct(F.col("_text"), payload_struct("_text").alias("_json"), is_json_object("_text").alias("_object"))
    staged = staged.select(*keep, "position", "type", F.inline(F.array(parsed)))

    def field(name: str):
        value = F.col("_json.data").getField(name)
        return F.when(F.col("_object") & F.col("type").isin(list(C.types_with_field(name))), value)

    created_text = field("created_at")
    out = staged.select(
        *keep, "position", "type",
        *[field(f).alias(f) for f in C.TEXT_FIELDS],
        created_text.alias("created_at_text"),
        field("publish_time").alias("publish_time_text"),
        F.col("_text").isNotNull().alias("_utf8"),
        F.coalesce((F.col("_text") != "") & ~F.col("_object"), F.lit(False)).alias("_malformed"),
    )
    return (out
            .withColumn("created_at", parse_event_time("created_at_text"))
            .withColumn("publish_time", parse_event_time("publish_time_text"))
            .drop("publish_time_text"))


def parse_json_payload(events: DataFrame) -> DataFrame:
    """The wide parsed record for each event: position, type and every payload field."""
    return parse_payloads(events).select(*PARSED_COLUMNS)


# Flattened views per event type: (type, output columns as (name, parsed field)).
FLATTENERS: dict[str, list[tuple[str, str]]] = {
    C.POST_CREATED: [("post_id", "post_id"), ("status", "status"), ("account_id", "account_id"),
                     ("created_at", "created_at")],
    C.POST_SHARE_CREATED: [("post_id", "post_id"), ("account_id", "account_id"), ("status", "status"),
                           ("share_of", "share_of"), ("created_at", "created_at")],
    C.POST_DELETED: [("post_id", "post_id"), ("deleted_at", "created_at")],
    C.POST_DESCRIPTION_EDITED: [("post_id", "post_id"), ("description", "description"),
                                ("updated_at", "created_at")],
    C.POST_STATUS_CHANGED_TO_PUBLISH: [("post_id", "post_id"), ("status", "status")],
    C.POST_STATUS_CHANGED_TO_DRAFT: [("post_id", "post_id"), ("status", "status")],
    C.TAG_ASSOCIATED: [("post_id", "post_id"), ("tag_id", "tag_id")],
    C.TAG_DISSOCIATED: [("post_id", "post_id"), ("tag_id", "tag_id"), ("deleted_at", "created_at")],
    C.PUBLISH_TIME_EDITED: [("post_id", "post_id"), ("publish_at", "publish_time")],
}


def flatten_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Typed columns of one event type, valid or not: position plus its fields.

    The type filter runs before parsing, so only that type's payloads are parsed
    and the predicate reaches the scan.
    """
    parsed = parse_payloads(events.where(F.col("type") == event_type))
    return parsed.select("position", *[F.col(src).alias(name) for name, src in FLATTENERS[event_type]])
