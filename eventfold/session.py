"""Session helpers: a tuned SparkSession and per-run scratch folders.

Jobs that write tables put them in a fresh folder under the session's
checkpoint directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
which on a cluster names shared storage.  A job never deletes a folder it did not
create in the same run.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark remove the checkpoint files it wrote once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with UTC time, AQE and skew-join handling switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read and write all timestamps as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        root = tempfile.mkdtemp(prefix="eventfold-")
    if root:
        context.setCheckpointDir(root)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables."""
    ensure_checkpoint_dir(spark)
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (shared storage on a "
            "cluster) or call SparkContext.setCheckpointDir before running jobs.")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/eventfold/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    This cuts the lineage: a lost executor costs a reread of files, not a recomputation.
    A grouped frame read back this way joins as a plain shuffle, which adaptive
    execution can match with the split parts of a hot key.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
