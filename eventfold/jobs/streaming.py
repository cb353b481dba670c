"""Follow the landed log as a stream and keep the tables current.

Every job reads ``post_events`` in ``tables_dir`` where it lies, as one file or a folder
that grows, drains what has landed, and returns the table it keeps.  State and stream
checkpoint go to a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import signal
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventfold.jobs.sql_fragments import PARSED_EVENTS_CTE, post_table_cte, post_tag_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.plans.documents import search_documents
from eventfold.session import scratch_dir
from eventfold.sources.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from eventfold.sources.tables import POST_COLUMNS
from eventfold.streaming import projection as SP
from eventfold.streaming.service import FLUSH_SECONDS, Service
from eventfold.streaming.source import copy_stream, quarantine_stream

REJECT_SCHEMA = "position long, event_id string, type string, data binary, reason string"

EVENT_STREAM_SOURCE_SQL = "SELECT position, event_id, type, data, landed_at FROM post_events"

HOURLY_EVENT_COUNTS_SQL = f"""WITH {PARSED_EVENTS_CTE}
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start, type, count(*) AS events
FROM validated WHERE reason IS NULL AND created_at IS NOT NULL GROUP BY 1, 2"""


# Every post with the number of its active tag links.
POSTS_WITH_LINKS = """SELECT p.*, coalesce(l.n, 0) AS active_links FROM {post} p
LEFT JOIN (SELECT post_id, count(*) AS n FROM {post_tag} WHERE deleted_at IS NULL GROUP BY post_id) l ON p.post_id = l.post_id"""

RUN_SERVICE_SQL = (f"WITH {PARSED_EVENTS_CTE},{post_table_cte()},{post_tag_table_cte()}\n"
                   + POSTS_WITH_LINKS.format(post="post_table", post_tag="post_tag_table"))


def _log(tables_dir: str) -> str:
    """The log as a stream source; a pattern, since a plain path must be a folder."""
    return f"{tables_dir.rstrip('/')}/post_events*"


def _follow(spark: SparkSession, tables_dir: str, name: str, *publish) -> SP.StreamingProjection:
    t = TableSet(spark, tables_dir)
    projection = SP.StreamingProjection(spark, scratch_dir(spark, name), t.posts, t.links, t.last_position, publish)
    projection.drain(_log(tables_dir))
    return projection


def _service(spark: SparkSession, tables_dir: str, folder: str, database: str, seconds: float) -> Service:
    t = TableSet(spark, tables_dir)
    return Service(spark, _log(tables_dir), folder, t.posts, t.links, t.last_position, t.stream_name, database, seconds)


def serve(spark: SparkSession, folder: str, state: str, database: str = "default", seconds: float = FLUSH_SECONDS) -> None:
    """Run the service on the tables in ``folder`` until the process is told to end."""
    ended = threading.Event()
    for number in (signal.SIGTERM, signal.SIGINT):
        signal.signal(number, lambda *_: ended.set())
    service = _service(spark, folder, state, database, seconds).start()
    while not ended.wait(1):
        pass
    service.stop()


def run_service(spark: SparkSession, tables_dir: str, seconds: float = 1) -> DataFrame:
    """Run the service until all landed events are applied, and read both tables by name.

    Returns every post with the number of its active tag links.
    """
    database = f"posts_{uuid.uuid4().hex}"
    service = _service(spark, tables_dir, scratch_dir(spark, "run_service"), database, seconds).start()
    try:
        service.catch_up()
    finally:
        service.stop()
    return spark.sql(POSTS_WITH_LINKS.format(post=f"{database}.post", post_tag=f"{database}.post_tag"))


def streaming_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep post and post_tag current from the stored checkpoint on; returns post."""
    return _follow(spark, tables_dir, "streaming_projection").tables()[0]


def timed_micro_batches(spark: SparkSession, tables_dir: str, seconds: float = 2) -> DataFrame:
    """Flush waiting events ``seconds`` after the first one arrives; nothing runs while nothing waits.  Returns post."""
    return run_service(spark, tables_dir, seconds).select(*POST_COLUMNS)


def streaming_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected events as they land, once per position."""
    TableSet(spark, tables_dir)
    root = scratch_dir(spark, "streaming_dead_letters")
    quarantine_stream(spark, _log(tables_dir), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/sink")


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accepted events per type and hour of their own time, late ones included."""
    TableSet(spark, tables_dir)
    return SP.count_hours(spark, _log(tables_dir), scratch_dir(spark, "hourly_event_counts"))


def streaming_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one search document per live post current from the changes that each micro-batch publishes."""
    t = TableSet(spark, tables_dir)
    projection = _follow(spark, tables_dir, "streaming_search_documents", SP.publish_document_changes)
    return SP.current_documents(search_documents(t.posts, t.links), SP.published(projection, SP.DOCUMENT_CHANGES, ["post_id"]))


def streaming_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the post table's row changes per micro-batch."""
    projection = _follow(spark, tables_dir, "streaming_change_feed", SP.publish_row_changes)
    return SP.published(projection, SP.ROW_CHANGES, ["created_position", "_change_type"])


def event_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass every landed row through a stream unchanged."""
    root = scratch_dir(spark, "event_stream_source")
    copy_stream(spark, _log(tables_dir), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/sink").select(*ENVELOPE_COLUMNS)
