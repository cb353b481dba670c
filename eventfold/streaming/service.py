"""The running service: SQL users find post and post_tag while new events are applied.

``post`` and ``post_tag`` are catalog views over the stored tables and the events applied
since.  They stay valid while events arrive, and starting the service again defines the
same views, so they are found after a restart even where the catalog forgets its entries.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventfold.sources.envelope import stream_events
from eventfold.sources.tables import CHECKPOINT_SCHEMA, POST_SCHEMA, POST_TAG_SCHEMA, append_sink, write_table
from eventfold.streaming.projection import EVENT_SCHEMA, EVENTS, StreamingProjection, post_tag_view, post_view

FLUSH_SECONDS = 30


class Service:
    """Apply what lands in ``log`` and keep post and post_tag in ``database`` current.

    ``folder`` holds all that the service remembers; start it again with the same folder to
    go on.  Both stored tables are copied there at the first start, so later changes to the
    originals don't mix with events that are applied already.
    """

    def __init__(self, spark: SparkSession, log: str, folder: str, posts: DataFrame, links: DataFrame, after: int,
                 stream_name: str, database: str = "default", seconds: float = FLUSH_SECONDS):
        self.spark, self.log, self.database, self.seconds, self.stream_name = spark, log, database, seconds, stream_name
        self.checkpoints = f"{folder}/checkpoints"
        tables, after = self._first_state(folder, posts, links, after)
        stored = [spark.read.schema(schema).parquet(path) for path, schema in tables]
        self.projection = StreamingProjection(spark, folder, *stored, after)
        self._stop, self._flushing, self._flushed_at = threading.Event(), threading.Lock(), 0.0
        self._query: StreamingQuery | None = None
        self._define([path for path, _ in tables])

    def _first_state(self, folder: str, posts: DataFrame, links: DataFrame, after: int) -> tuple[list[tuple[str, T.StructType]], int]:
        """Where the stored tables were copied at the first start, and the position that they reflect.

        The record is written after the copies, so a start that died between them is made anew.
        """
        schema, record = "tables string, after long", f"{folder}/start"
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(record)
        known = self.spark.read.schema(schema).parquet(record).first()
        at, after = known or (f"{folder}/tables-{uuid.uuid4().hex}", after)
        tables = [(f"{at}/post", POST_SCHEMA), (f"{at}/post_tag", POST_TAG_SCHEMA)]
        if known is None:
            for table, (path, columns) in zip((posts, links), tables):
                write_table(table, path, columns)
            self.spark.createDataFrame([(at, after)], schema).write.mode("append").parquet(record)
        return tables, after

    def _define(self, paths: list[str]) -> None:
        """Name the tables and views, each under the service's own names."""
        events = f"parquet.`{self.projection.path(EVENTS)}`"
        typed = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in T.StructType.fromDDL(EVENT_SCHEMA))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.applied_event AS SELECT {typed} FROM {events}")
        for name, sql, path in zip(("post", "post_tag"), (post_view, post_tag_view), paths):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {sql(f'parquet.`{path}`', f'{self.database}.applied_event')}")

    def flush(self) -> None:
        """Apply all waiting events and store how far the stream was applied."""
        with self._flushing:
            self._flushed_at = time.time()
            self.projection.drain(self.log)
            top = self.projection.events().where("not rejected").agg(F.max("position").alias("last_position")).where("last_position is not null")
            append_sink(top.select(F.lit(self.stream_name).alias("stream_name"), "last_position", F.current_timestamp().alias("saved_at")),
                        self.checkpoints, CHECKPOINT_SCHEMA)

    def start(self) -> Service:
        """Flush ``seconds`` after the first waiting event, over and over, in the background.

        A second stream notices new files without reading them.  Files that landed before
        the last flush were applied by it, so they start no new wait.
        """
        def arrived(batch: DataFrame, _: int) -> None:
            newest = batch.agg(F.max(F.unix_micros("landed"))).first()[0]
            if newest is None:
                return
            if newest / 1e6 >= self._flushed_at:
                self._stop.wait(self.seconds)
            self.flush()

        files = stream_events(self.spark, self.log).select(F.col("_metadata.file_modification_time").alias("landed"))
        # Without a lasting checkpoint it finds all files again after a restart, and flushes what a crash left waiting.
        self._query = files.writeStream.foreachBatch(arrived).start()
        return self

    def catch_up(self) -> None:
        """Wait until everything that has landed so far is applied."""
        self._query.processAllAvailable()

    def stop(self) -> None:
        """Finish the running flush, then end."""
        self._stop.set()
        with self._flushing:
            self._query.stop()
