"""Stored tables: schemas, readers, the checkpoint, appends and catalog entries.

Tables are plain Parquet folders.  Without a transactional table format, a table
is changed by writing a new folder (copy-on-write) or appending files; readers
always go through the declared schemas below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("created_position", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("share_of", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
    T.StructField("publish_at", T.TimestampType()),
    T.StructField("deleted_at", T.TimestampType()),
])

POST_TAG_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("tag_id", T.StringType()),
    T.StructField("created_position", T.LongType()),
    T.StructField("deleted_at", T.TimestampType()),
])

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("stream_name", T.StringType()),
    T.StructField("last_position", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]
POST_TAG_COLUMNS = [f.name for f in POST_TAG_SCHEMA.fields]

# Position before any event: with no checkpoint, every event is pending.
NO_POSITION = -1


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, POST_SCHEMA)


def read_post_tags(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, POST_TAG_SCHEMA)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Align a frame to ``schema`` by name: cast present columns, add typed NULLs."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def last_position(checkpoint: DataFrame, stream_name: str | None = None) -> int:
    """The last applied position stored in a checkpoint table.

    The checkpoint holds one row per stream and does not grow, so reading its one
    value on the driver is bounded.  Using it as a literal lets position filters
    reach the Parquet scan.
    """
    if stream_name is not None:
        checkpoint = checkpoint.where(F.col("stream_name") == stream_name)
    value = checkpoint.agg(F.max("last_position")).first()[0]
    return NO_POSITION if value is None else int(value)


def write_checkpoint(spark: SparkSession, path: str, stream_name: str, position: int) -> None:
    """Store a one-row checkpoint table at ``path`` (a folder this run owns)."""
    row = spark.range(1).select(
        F.lit(stream_name).alias("stream_name"),
        F.lit(position).cast("long").alias("last_position"),
        F.current_timestamp().alias("saved_at"))
    row.coalesce(1).write.mode("errorifexists").parquet(path)


def append_sink(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows carrying a subset of the table's columns, filling typed NULLs.

    Existing files are not rewritten; new files are added beside them.
    """
    conform(df, schema).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write a table to a new folder; fails rather than replace an existing one."""
    conform(df, schema).write.mode("errorifexists").parquet(path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Name a stored Parquet table in the catalog so SQL can query it.

    Idempotent: an existing entry is left as it is, and neither the data nor the
    files change.  Columns are spelled out, so an empty folder still reads with
    its schema.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def swap_table_location(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point a catalog table at a newly written folder, replacing it under the same name.

    Parquet folders cannot be updated in place safely, so a new state is written
    to a new folder and the name is re-pointed in one catalog operation; readers
    see either the old or the new state.  Old files are left for retention.
    """
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)
