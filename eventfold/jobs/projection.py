"""Replay jobs: the current post and post_tag tables from snapshot plus pending events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.functions import catalog as C
from eventfold.jobs.sql_fragments import (
    PARSED_EVENTS_CTE, POST_SELECT, SEVEN_TYPES_SQL, post_table_cte, post_tag_table_cte)
from eventfold.jobs.tableset import TableSet
from eventfold.operators.projection import BATCH_ORDER
from eventfold.plans.repair import parked_events, repair_payloads
from eventfold.plans.replay import ALL_OUTPUTS, CHECKPOINT, POST, POST_TAG, REJECTS, replay
from eventfold.session import scratch_dir, stored
from eventfold.sources.tables import read_post_tags, read_posts


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every pending event (nine types, log order) and return the stored post table.

    Also writes post_tag, the quarantine of rejected events and a new checkpoint.
    """
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "project_posts"),
                   stream_name=t.stream_name)
    return read_posts(spark, paths[POST])


def project_post_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply pending tag additions and removals and return the stored post_tag table."""
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "project_post_tags"),
                   outputs=(POST_TAG,))
    return read_post_tags(spark, paths[POST_TAG])


def project_seven_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay that ignores draft and publish-time events entirely (neither applied nor validated)."""
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "project_seven_types"),
                   types=C.SEVEN_TYPES, outputs=(POST, POST_TAG, REJECTS))
    return read_posts(spark, paths[POST])


def project_batch_order(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """Seven-type replay where each batch of ``batch_size`` positions applies inserts first."""
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "project_batch_order"),
                   types=C.SEVEN_TYPES, order=BATCH_ORDER, batch_size=batch_size, outputs=(POST, POST_TAG))
    return read_posts(spark, paths[POST])


def resume_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart from stored tables and checkpoint: apply only later events, store a new checkpoint."""
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "resume_from_checkpoint"),
                   outputs=ALL_OUTPUTS, stream_name=t.stream_name)
    return read_posts(spark, paths[POST])


def replay_parked_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rejected events with known payload defects and apply them at their own positions.

    Also writes post_tag, a checkpoint, the outcome of every parked event, and a
    quarantine of those that no repair recovers, with their original bytes.
    """
    t = TableSet(spark, tables_dir)
    folder = scratch_dir(spark, "replay_parked_events")
    parked = stored(parked_events(t.events, t.last_position), "parked-events")
    parked.select("position", "event_id", "type", "reason", "recovered").write.parquet(f"{folder}/outcomes")
    parked.where("not recovered").drop("recovered").write.parquet(f"{folder}/{REJECTS}")
    paths = replay(repair_payloads(t.events), t.posts, t.links, t.last_position, folder,
                   outputs=(POST, POST_TAG, CHECKPOINT), stream_name=t.stream_name)
    return read_posts(spark, paths[POST])


PROJECT_POSTS_SQL = f"WITH {PARSED_EVENTS_CTE},{post_table_cte()}\n{POST_SELECT}"

PROJECT_POST_TAGS_SQL = (f"WITH {PARSED_EVENTS_CTE},{post_tag_table_cte()}\n"
                         "SELECT post_id, tag_id, created_position, deleted_at FROM post_tag_table")

PROJECT_SEVEN_TYPES_SQL = f"WITH {PARSED_EVENTS_CTE},{post_table_cte(SEVEN_TYPES_SQL)}\n{POST_SELECT}"

PROJECT_BATCH_ORDER_SQL = (
    f"WITH {PARSED_EVENTS_CTE},"
    f"{post_table_cte(SEVEN_TYPES_SQL, 'floor(u.{col}_pos / 500) >= floor(r.created_position / 500)')}\n"
    f"{POST_SELECT}")
