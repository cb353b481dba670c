"""Column expressions for reading event payloads.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.functions.catalog import PAYLOAD_FIELDS

CORRUPT_FIELD = "_corrupt_record"
# A double-quoted JSON string.
QUOTED = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
STRICT_QUOTES = {"allowSingleQuotes": "false"}

# Every payload field is read as text: a number or object in a text field keeps
# its JSON text, and times are converted afterwards by the strict rule below.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("data", T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Accepted time text: date, 'T', time, optional fraction, then Z or a +HH:MM/-HH:MM offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# Fraction digits past microseconds are dropped, not rounded.
EXTRA_FRACTION = r"(\.\d{6})\d+"

# The stored-description rule: each ASCII apostrophe and backslash becomes a caret.
SANITIZED_CHARS = "'\\"
SANITIZED_REPLACEMENT = "^^"


def decode_payload(data: Column | str) -> Column:
    """Payload bytes as UTF-8 text, or NULL when any byte sequence is invalid.

    Decoding is exact: no replacement characters, trimming or normalisation.
    """
    data = F.col(data) if isinstance(data, str) else data
    return F.try_validate_utf8(data.cast("string"))


def payload_struct(text: Column | str) -> Column:
    """Parse payload text into ``struct<data: struct<fields...>, _corrupt_record>``.

    Absent fields and JSON nulls are NULL; names match exactly; extra fields are
    ignored.  Text that is not a JSON object of this shape sets ``_corrupt_record``
    and leaves every field NULL; empty text gives a NULL struct.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT_FIELD,
                                              "mode": "PERMISSIVE", **STRICT_QUOTES})


def is_json_object(text: Column | str) -> Column:
    """True when the text holds exactly one JSON object and nothing else.

    The JSON reader stops after the first value, so the text is also read as the first
    of two elements of an array: anything after the object changes their number.  It also
    accepts single-quoted names and strings; in such text an apostrophe is left when the
    double-quoted strings are taken out.
    """
    text = F.col(text) if isinstance(text, str) else text
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    single_quoted = F.contains(text, F.lit("'")) & F.contains(F.regexp_replace(text, QUOTED, ""), F.lit("'"))
    return F.coalesce(F.json_object_keys(text).isNotNull() & (elements == 2) & ~single_quoted, F.lit(False))


def parse_event_time(text: Column | str) -> Column:
    """Strictly parse ISO-8601 text with a zone into a UTC timestamp.

    ``2026-03-01T10:00:00.1234567+02:00`` gives ``2026-03-01 08:00:00.123456`` UTC.
    Text without a zone, impossible dates (month 13) and other values give NULL.
    The result does not depend on the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(text, EXTRA_FRACTION, "$1")
    return F.when(text.rlike(TIME_PATTERN), trimmed.try_cast(T.TimestampType()))


def sanitize_description(text: Column | str) -> Column:
    """Replace every ' and \\ with ^; length and all other characters stay."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(text, SANITIZED_CHARS, SANITIZED_REPLACEMENT)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)
