"""Follow the event log with Structured Streaming and keep post and post_tag current.

Every micro-batch appends its parsed events to one Parquet table: the accepted ones, and
the rejected ones with their reason and original bytes.  The current tables are the stored
tables with all accepted events folded in, when they are read.

The fold takes the update with the highest position for each key, and one row for each
inserting position.  So a micro-batch that is written twice, an event that is delivered
again and one that lands late need no special treatment, and Spark's own stream checkpoint
is all the record of progress there is.  A micro-batch costs what it brings, and a reader
who asks for some posts reads only their events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventfold.functions import catalog as C
from eventfold.functions.payload import sanitize_description, utc_hour
from eventfold.operators.projection import accepted, fold_links, fold_posts, pending_events
from eventfold.plans import documents as D
from eventfold.sources.envelope import stream_events
from eventfold.sources.tables import POST_COLUMNS

EVENTS, ROW_CHANGES, DOCUMENT_CHANGES, HOURLY = "events", "row_changes", "document_changes", "hourly_counts"
# ``rejected`` is the table's partition column, so rejected events lie in a folder of their own.
EVENT_SCHEMA = ("position long, type string, post_id string, share_of string, status string, account_id string, tag_id string, "
                "description string, created_at timestamp, publish_time timestamp, event_id string, data binary, reason string, "
                "batch long, rejected boolean")
HOURLY_SCHEMA = "window_start timestamp, type string, events long, batch long"


class StreamingProjection:
    """A ``foreachBatch`` function that appends a micro-batch's events under ``folder``.

    ``posts`` and ``links`` are the stored tables, which reflect all events up to position
    ``after``.  ``publish`` lists functions of (projection, batch) to call after each append.
    """

    def __init__(self, spark: SparkSession, folder: str, posts: DataFrame, links: DataFrame, after: int,
                 publish: tuple[Callable[[StreamingProjection, int], None], ...] = ()):
        self.spark, self.folder, self.after, self.publish = spark, folder.rstrip("/"), after, publish
        self._posts, self._links = posts, links
        spark.createDataFrame([], EVENT_SCHEMA).write.mode("ignore").parquet(self.path(EVENTS))

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = pending_events(batch, self.after, keep=("event_id", "data"))
        rejected = F.col("reason").isNotNull()
        kept = [F.when(rejected, F.col(c)).alias(c) for c in ("event_id", "data")]
        plain = ("position", "type", "post_id", "share_of", "status", "account_id", "tag_id", "created_at", "publish_time", "reason")
        rows = parsed.select(*plain, sanitize_description(F.col("description")).alias("description"), *kept,
                             F.lit(batch_id).cast("long").alias("batch"), rejected.alias("rejected"))
        rows.write.mode("append").partitionBy("rejected").parquet(self.path(EVENTS))
        for publish in self.publish:
            publish(self, batch_id)

    def events(self) -> DataFrame:
        """Every appended event with its ``batch``."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path(EVENTS))

    def rejects(self) -> DataFrame:
        """The events that can't be applied, once for each position."""
        return self.events().where("rejected").select("position", "event_id", "type", "data", "reason").dropDuplicates(["position"])

    def tables(self, up_to: int | None = None, touched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """post and post_tag after micro-batch ``up_to`` (the last one if None), for the post_ids in ``touched`` (all if None)."""
        events = self.events().where("not rejected")
        if up_to is not None:
            events = events.where(F.col("batch") <= up_to)
        posts, links = self._posts, self._links
        if touched is not None:
            posts, links, events = (x.join(touched, "post_id", "left_semi") for x in (posts, links, events))
        return fold_posts(posts, events), fold_links(links, events)

    def around(self, batch: int) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
        """Both tables before and after a micro-batch, for the posts that it names."""
        touched = self.events().where(~F.col("rejected") & (F.col("batch") == batch)).select("post_id").distinct()
        return self.tables(batch - 1, touched), self.tables(batch, touched)

    def drain(self, log: str, max_files_per_trigger: int | None = None) -> None:
        """Apply everything that has landed in ``log`` since the last drain, also one before a restart."""
        self.start(log, {"availableNow": True}, max_files_per_trigger).awaitTermination()

    def start(self, log: str, trigger: dict, max_files_per_trigger: int | None = None) -> StreamingQuery:
        return (stream_events(self.spark, log, max_files_per_trigger=max_files_per_trigger).writeStream.foreachBatch(self)
                .option("checkpointLocation", self.path("checkpoint")).trigger(**trigger).start())


def _append(projection: StreamingProjection, changes: DataFrame, table: str, batch: int) -> None:
    changes.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(projection.path(table))


def publish_row_changes(projection: StreamingProjection, batch: int) -> None:
    """Append the changes that a micro-batch makes to rows of the post table."""
    (before, _), (after, _) = projection.around(batch)
    _append(projection, row_changes(before, after), ROW_CHANGES, batch)


def publish_document_changes(projection: StreamingProjection, batch: int) -> None:
    """Append the search documents that a micro-batch changes or removes."""
    before, after = projection.around(batch)
    _append(projection, D.document_changes(D.search_documents(*before), D.search_documents(*after)), DOCUMENT_CHANGES, batch)


def published(projection: StreamingProjection, table: str, key: list[str]) -> DataFrame:
    """The changes in ``table``, without the copies left by a micro-batch that ran twice."""
    return projection.spark.read.parquet(projection.path(table)).dropDuplicates(["batch", *key])


def current_documents(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """``documents`` brought up to date by published document changes."""
    fields = F.struct("action", *D.DOC_FIELDS, "tags")
    latest = changes.groupBy("post_id").agg(F.max_by(fields, "batch").alias("r")).select("post_id", "r.*")
    kept = documents.join(latest, "post_id", "left_anti")
    return kept.unionByName(latest.where(F.col("action") == D.UPSERT).drop("action")).select(*D.DOC_COLUMNS)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row-level changes between two versions of the post table, keyed by created_position."""
    old = before.select("created_position", F.struct(*POST_COLUMNS).alias("old"))
    new = after.select("created_position", F.struct(*POST_COLUMNS).alias("new"))
    joined = new.join(old, "created_position", "left").where(~F.col("old").eqNullSafe(F.col("new")))
    images = (F.when(F.col("old").isNull(), F.array(F.struct(F.col("new").alias("r"), F.lit("insert").alias("t"))))
              .otherwise(F.array(F.struct(F.col("old").alias("r"), F.lit("update_preimage").alias("t")),
                                 F.struct(F.col("new").alias("r"), F.lit("update_postimage").alias("t")))))
    return joined.select(F.explode(images).alias("c")).select("c.r.*", F.col("c.t").alias("_change_type"))


def count_hours(spark: SparkSession, log: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count accepted events by type and hour of their own time, and return the counts so far.

    Spark's streaming state remembers the positions that were counted.  Each micro-batch
    appends what it adds, so late events raise the counts of earlier hours.
    """
    valid = accepted(pending_events(stream_events(spark, log, max_files_per_trigger=max_files_per_trigger), None))
    fresh = valid.where(F.col("created_at").isNotNull()).select("position", "type", utc_hour("created_at").alias("window_start")).dropDuplicates(["position"])

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "type").agg(F.count(F.lit(1)).alias("events"))
        counts.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{folder}/{HOURLY}")

    spark.createDataFrame([], HOURLY_SCHEMA).write.mode("ignore").parquet(f"{folder}/{HOURLY}")
    (fresh.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(f"{folder}/{HOURLY}").dropDuplicates(["batch", "window_start", "type"])
    return counts.groupBy("window_start", "type").agg(F.sum("events").alias("events"))


def _view(base: str, events: str, columns: list[str], key: list[str], inserts: tuple[str, ...], groups: tuple[C.UpdateGroup, ...]) -> str:
    """SQL of a table with all appended events folded in."""
    def names(types: tuple[str, ...]) -> str:
        return ", ".join(f"'{t}'" for t in types)

    sources, keys = {g.column: g for g in groups}, ", ".join(key)
    latest = ", ".join(f"max(struct(position, {g.source} AS value)) FILTER (WHERE type IN ({names(g.types)})) AS {g.column}" for g in groups)
    # An inserted row has only what its own event carries.
    carried = {"created_position": "position", "description": "NULL", "publish_at": "NULL", "deleted_at": "NULL"}
    made = ", ".join(f"{carried.get(c, c)} AS {c}" for c in columns)
    shown = ", ".join(f"CASE WHEN u.{c}.position > r.created_position THEN u.{c}.value ELSE r.{c} END AS {c}" if c in sources else f"r.{c}" for c in columns)
    return f"""WITH latest AS (SELECT {keys}, {latest} FROM {events} WHERE NOT rejected GROUP BY {keys}),
rows AS (SELECT {", ".join(columns)} FROM {base}
  UNION ALL SELECT DISTINCT {made} FROM {events} WHERE NOT rejected AND type IN ({names(inserts)}))
SELECT {shown} FROM rows r LEFT JOIN latest u ON {" AND ".join(f"r.{k} = u.{k}" for k in key)}"""


def post_view(base: str, events: str) -> str:
    """SQL for the current post table over a stored one and the appended events."""
    return _view(base, events, POST_COLUMNS, ["post_id"], C.POST_INSERT_TYPES, C.POST_UPDATE_GROUPS)


def post_tag_view(base: str, events: str) -> str:
    """SQL for the current post_tag table."""
    return _view(base, events, ["post_id", "tag_id", "created_position", "deleted_at"], ["post_id", "tag_id"], C.LINK_INSERT_TYPES, C.LINK_UPDATE_GROUPS)
