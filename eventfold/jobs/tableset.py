"""The tables a job reads, located in one folder as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.session import ensure_checkpoint_dir, use_utc
from eventfold.sources.envelope import read_events
from eventfold.sources.tables import CHECKPOINT_SCHEMA, last_position, read_post_tags, read_posts, read_table

# The stream named in a checkpoint that continues none.
DEFAULT_STREAM = "posts"


class TableSet:
    """post_events, post_snapshot, post_tag_snapshot and projection_checkpoint in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("post_events"))

    @property
    def posts(self) -> DataFrame:
        return read_posts(self.spark, self.path("post_snapshot"))

    @property
    def links(self) -> DataFrame:
        return read_post_tags(self.spark, self.path("post_tag_snapshot"))

    @property
    def checkpoint(self) -> DataFrame:
        return read_table(self.spark, self.path("projection_checkpoint"), CHECKPOINT_SCHEMA)

    @cached_property
    def last_position(self) -> int:
        return last_position(self.checkpoint)

    @cached_property
    def stream_name(self) -> str:
        """The stream that the checkpoint belongs to."""
        row = self.checkpoint.orderBy(F.desc("last_position")).select("stream_name").first()
        return row.stream_name if row else DEFAULT_STREAM

    @cached_property
    def max_position(self) -> int:
        """Highest landed position (the checkpoint position when the log is empty)."""
        value = self.events.agg(F.max("position")).first()[0]
        return self.last_position if value is None else int(value)

    @property
    def midpoint(self) -> int:
        """A position halfway between the checkpoint and the newest event."""
        return self.last_position + (self.max_position - self.last_position) // 2
