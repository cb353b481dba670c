"""Streams of landed envelope files into Spark's Parquet sink: all rows, or the rejected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventfold.plans.replay import dead_letters
from eventfold.sources.envelope import stream_events


def copy_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_location: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream every landed row, unchanged and with the declared schema, into a Parquet folder.

    The file sink records committed batches in its own log, so each landed row
    appears exactly once even when a batch is retried; progress survives restarts
    through ``checkpoint_location``.
    """
    return _append(stream_events(spark, source_dir, max_files_per_trigger=max_files_per_trigger), sink_dir, checkpoint_location, trigger)


def quarantine_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_location: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every event that cannot be applied, with its reason and original bytes, to a Parquet folder.

    Spark's streaming state remembers the positions of rejected events, so each appears
    once however often and late it is delivered again.
    """
    rejects = dead_letters(stream_events(spark, source_dir, max_files_per_trigger=max_files_per_trigger))
    return _append(rejects, sink_dir, checkpoint_location, trigger)


def _append(stream: DataFrame, sink_dir: str, checkpoint_location: str, trigger: dict | None) -> StreamingQuery:
    return (stream.writeStream.format("parquet").option("path", sink_dir)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**(trigger or {"availableNow": True})).start())
