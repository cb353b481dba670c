"""Micro-batch projection: any cut into batches, redelivery, late events and a retried
batch give the batch replay."""

import tempfile
import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventfold.operators.projection import project_post_tags, project_posts
from eventfold.streaming import projection as SP
from eventfold.streaming.service import Service
from eventfold.streaming.source import quarantine_stream
from tests.logs import empty_links, empty_posts, events_df
from tests.test_golden import POST_COLS, TAG_COLS, rows


def test_rejects_once_per_position(spark):
    bad = [(0, "post_created", b"{bad"), (1, "post_deleted", b'{"data": {"post_id": "p1"}}')]
    events = events_df(spark, bad)
    state = tempfile.mkdtemp(prefix="eventfold-stream-test-")
    processor = SP.StreamingProjection(spark, state, empty_posts(spark), empty_links(spark), -1)
    processor(events, 0)
    processor(events, 1)
    got = sorted((r.position, r.reason) for r in processor.rejects().collect())
    assert got == [(0, "malformed_json"), (1, "missing_value")]


def test_quarantine_holds_a_reject_once_across_batches_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="eventfold-stream-test-")
    # Payloads made up to be rejected, but for the last one.
    events = events_df(spark, [(0, "post_created", b"{bad"), (1, "post_deleted", b'{"data": {"post_id": "p1"}}'), (2, "post_viewed", b"{bad"),
                               (3, "post_created", dict(post_id="p1"))])

    def drain():
        quarantine_stream(spark, f"{root}/log", f"{root}/sink", f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
        return sorted((r.position, r.reason, bytes(r.data)) for r in spark.read.parquet(f"{root}/sink").collect())

    events.where("position = 0").coalesce(1).write.parquet(f"{root}/log")
    events.where("position = 0").coalesce(1).write.mode("append").parquet(f"{root}/log")
    assert drain() == [(0, "malformed_json", b"{bad")]
    events.coalesce(1).write.mode("append").parquet(f"{root}/log")
    assert drain() == [(0, "malformed_json", b"{bad"), (1, "missing_value", b'{"data": {"post_id": "p1"}}')]


def test_a_restart_repeats_a_batch_that_died(spark):
    events, root = events_df(spark), tempfile.mkdtemp(prefix="eventfold-stream-test-")
    log, state = f"{root}/log", f"{root}/state"

    def follow(*publish):
        processor = SP.StreamingProjection(spark, state, empty_posts(spark), empty_links(spark), -1, publish)
        processor.drain(log, max_files_per_trigger=1)
        return processor

    events.where("position < 9").write.parquet(log)
    follow()
    events.where("position >= 9").write.mode("append").parquet(log)
    with pytest.raises(StreamingQueryException):
        # Fails after the batch's events are written, before Spark records the batch.
        follow(lambda *_: 1 / 0)
    posts, links = follow().tables()
    assert rows(posts, POST_COLS) == rows(project_posts(empty_posts(spark), events, -1), POST_COLS)
    assert rows(links, TAG_COLS) == rows(project_post_tags(empty_links(spark), events, -1), TAG_COLS)


def test_hours_count_late_events_once(spark):
    events, root = events_df(spark), tempfile.mkdtemp(prefix="eventfold-stream-test-")
    events.where("position >= 5").write.parquet(f"{root}/log")
    first = SP.count_hours(spark, f"{root}/log", f"{root}/state")
    assert sum(r.events for r in first.collect()) == 13
    events.where("position < 7").write.mode("append").parquet(f"{root}/log")
    counts = {r.type: r.events for r in SP.count_hours(spark, f"{root}/log", f"{root}/state").collect()}
    assert sum(counts.values()) == 18 and counts["post_created"] == 3 and counts["post_description_edited"] == 4


def test_service_keeps_tables_current_by_name(spark):
    root, events = tempfile.mkdtemp(prefix="eventfold-service-test-"), events_df(spark)
    log, database = f"{root}/log", f"service_{uuid.uuid4().hex}"
    # Two payloads made up to be rejected.
    bad = events_df(spark, [(30, "post_created", b"{bad"), (31, "post_deleted", b"\xff")])

    def service(seconds=0.0):
        return Service(spark, log, f"{root}/state", empty_posts(spark), empty_links(spark), -1, "posts", database, seconds)

    def equal_replay(landed):
        assert rows(spark.table(f"{database}.post"), POST_COLS) == rows(project_posts(empty_posts(spark), landed, -1), POST_COLS)
        assert rows(spark.table(f"{database}.post_tag"), TAG_COLS) == rows(project_post_tags(empty_links(spark), landed, -1), TAG_COLS)

    first = events.where("position % 3 > 0")
    first.coalesce(1).write.parquet(log)
    running = service(seconds=3).start()
    began = time.time()
    running.catch_up()
    assert time.time() - began >= 3
    equal_replay(first)
    events.where("position < 8").unionByName(bad).coalesce(1).write.mode("append").parquet(log)
    running.catch_up()
    equal_replay(first.unionByName(events.where("position < 8")))
    running.stop()
    events.where("position >= 8").coalesce(1).write.mode("append").parquet(log)
    again = service().start()
    again.catch_up()
    again.stop()
    equal_replay(events)
    assert sorted((r.position, r.reason) for r in again.projection.rejects().collect()) == [(30, "malformed_json"), (31, "invalid_utf8")]
    batches = again.projection.events().select("batch").distinct().count()
    still = service().start()
    still.catch_up()
    still.stop()
    equal_replay(events)
    assert still.projection.events().select("batch").distinct().count() == batches == 3
    assert spark.read.parquet(still.checkpoints).where("stream_name = 'posts'").agg(F.max("last_position")).first()[0] == 18
