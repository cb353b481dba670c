"""The landed event log: envelope schema, batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.functions.payload import decode_payload

# One landed envelope: stream position, producer's event id, event name,
# raw payload bytes and the time the subscriber landed the row.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("position", T.LongType(), False),
    T.StructField("event_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed envelopes with the declared schema (no inference)."""
    return spark.read.schema(ENVELOPE_SCHEMA).format(fmt).load(path)


def event_batch_source(events: DataFrame, lo: int, hi: int) -> DataFrame:
    """Every envelope with ``lo <= position <= hi``, copies kept.

    The bounds are literals, so the predicate reaches the Parquet scan and row
    groups outside the range are skipped by their min/max statistics.  A range
    holding no position gives an empty frame with the same schema.
    """
    return events.where(F.col("position").between(F.lit(lo), F.lit(hi)))


def stream_events(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of landed envelope files as an unbounded stream.

    The schema is declared rather than inferred; files that land later are picked
    up by later micro-batches.  Progress is recorded by the sink's checkpoint.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def envelope_project(events: DataFrame) -> DataFrame:
    """Reduce envelopes to (position, data as UTF-8 text or NULL, type), copies kept."""
    return events.select("position", decode_payload("data").alias("data"), "type")

