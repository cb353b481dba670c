"""The event history table: every position once, partitioned by event type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.log import drop_redelivered
from eventfold.sources.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA

# Positions per file run when landing history: bounds the rows one task writes.
HISTORY_RUN = 1 << 20
# Folder names cannot tell an empty type from a missing one, so ``type`` itself stays in the files.
TYPE_FOLDER = "type_folder"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history with the envelope schema; the folders only group it by type."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def history_exists(spark: SparkSession, path: str) -> bool:
    """True when a history table has been written at ``path``."""
    try:
        spark.read.schema(ENVELOPE_SCHEMA).parquet(path).limit(0).collect()
        return True
    except Exception as exc:  # a missing folder is reported as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def ingest_event_history(spark: SparkSession, events: DataFrame, path: str) -> int:
    """Append the positions of ``events`` that the history lacks; return how many were added.

    Copies within ``events`` collapse to the earliest landing.  The anti-join
    reads only the history slice inside the batch's position range, which
    Parquet min/max statistics prune.  Rerunning with the same rows adds nothing.
    """
    fresh, before = drop_redelivered(events), 0
    bounds = events.agg(F.min("position"), F.max("position")).first()
    if bounds[0] is None:
        return 0
    in_range = F.col("position").between(F.lit(bounds[0]), F.lit(bounds[1]))
    if history_exists(spark, path):
        seen = read_history(spark, path).select("position").where(in_range)
        before = seen.count()
        fresh = fresh.join(seen, "position", "left_anti")
    # One task per (type, position range): a dominant type is spread over many tasks, and
    # each file holds a sorted run of positions.
    run = F.floor(F.col("position") / F.lit(HISTORY_RUN)).cast("long")
    (fresh.withColumn(TYPE_FOLDER, F.col("type")).repartition("type", run).sortWithinPartitions("position")
     .write.mode("append").partitionBy(TYPE_FOLDER).parquet(path))
    return read_history(spark, path).where(in_range).count() - before
