"""Jobs for the single mutations: inserts, updates per column group, links, sinks, catalog."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from eventfold.functions import catalog as C
from eventfold.jobs.sql_fragments import PARSED_EVENTS_CTE, post_table_cte, post_tag_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.operators import projection as P
from eventfold.plans.replay import POST, POST_TAG, replay
from eventfold.session import scratch_dir
from eventfold.sources.tables import (
    POST_SCHEMA, POST_TAG_SCHEMA, append_sink as append, read_post_tags, read_posts, register_table as register,
    swap_table_location, write_table)


def _stored_copy(spark: SparkSession, df: DataFrame, name: str, schema) -> str:
    """Copy a snapshot into a folder this run owns, to act as the stored table."""
    path = f"{scratch_dir(spark, name)}/table"
    write_table(df, path, schema)
    return path


def _append_inserts(spark: SparkSession, tables_dir: str, types: tuple[str, ...], name: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    path = _stored_copy(spark, t.posts, name, POST_SCHEMA)
    append(P.insert_only(t.posts, t.events, t.last_position, types, POST_SCHEMA), path, POST_SCHEMA)
    return read_posts(spark, path)


def insert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one row per pending post_created to a copy of the stored post table."""
    return _append_inserts(spark, tables_dir, (C.POST_CREATED,), "insert_posts")


def insert_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one row per pending post_share_created; the shared post is not checked."""
    return _append_inserts(spark, tables_dir, (C.POST_SHARE_CREATED,), "insert_shares")


def _update(types: tuple[str, ...], name: str, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = TableSet(spark, tables_dir)
        return P.update_only(t.posts, t.events, t.last_position, types)
    job.__name__ = name
    job.__doc__ = doc
    return job


soft_delete_posts = _update((C.POST_DELETED,), "soft_delete_posts",
                            "Stored posts with deleted_at set by their latest pending delete.")
edit_descriptions = _update((C.POST_DESCRIPTION_EDITED,), "edit_descriptions",
                            "Stored posts with the sanitised text of their latest pending edit.")
publish_posts = _update((C.POST_STATUS_CHANGED_TO_PUBLISH,), "publish_posts",
                        "Stored posts with status from their latest pending publish event.")
draft_posts = _update((C.POST_STATUS_CHANGED_TO_PUBLISH, C.POST_STATUS_CHANGED_TO_DRAFT), "draft_posts",
                      "Stored posts with status from their latest publish or draft event.")
edit_publish_time = _update((C.PUBLISH_TIME_EDITED,), "edit_publish_time",
                            "Stored posts with publish_at from their latest publish-time edit.")


def keyed_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold every pending update into the stored post table in one pass; no rows are added.

    The stored table is named in the catalog; the new state is written to a new
    folder and the name is re-pointed to it.
    """
    t = TableSet(spark, tables_dir)
    stored = _stored_copy(spark, t.posts, "keyed_update", POST_SCHEMA)
    name = "post_" + hashlib.sha1(stored.encode()).hexdigest()[:12]
    current = register(spark, name, stored, POST_SCHEMA)
    updated = P.update_only(current, t.events, t.last_position, C.POST_UPDATE_TYPES)
    new_path = f"{stored}-v2"
    write_table(updated, new_path, POST_SCHEMA)
    return swap_table_location(spark, name, new_path)


def associate_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one link per pending tag addition to a copy of the stored post_tag table."""
    t = TableSet(spark, tables_dir)
    path = _stored_copy(spark, t.links, "associate_tags", POST_TAG_SCHEMA)
    append(P.insert_only(t.links, t.events, t.last_position, C.LINK_INSERT_TYPES, POST_TAG_SCHEMA),
           path, POST_TAG_SCHEMA)
    return read_post_tags(spark, path)


def dissociate_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links with deleted_at set from the latest pending removal of their pair."""
    t = TableSet(spark, tables_dir)
    return P.project_post_tags(t.links, t.events, t.last_position, (C.TAG_DISSOCIATED,))


def union_post_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending new posts and shares as one insert set aligned by column name."""
    t = TableSet(spark, tables_dir)
    return P.union_post_inserts(P.accepted(P.pending_events(t.events, t.last_position, C.POST_INSERT_TYPES)))


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the pending inserts, which lack three columns, to a copy of the post table."""
    t = TableSet(spark, tables_dir)
    path = _stored_copy(spark, t.posts, "append_sink", POST_SCHEMA)
    inserts = P.union_post_inserts(P.accepted(P.pending_events(t.events, t.last_position, C.POST_INSERT_TYPES)))
    append(inserts, path, POST_SCHEMA)
    return read_posts(spark, path)


def register_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the projected tables, name them post and post_tag, and read post by name.

    The names belong to the session's current database.  Running again after new events
    points them at the newly projected tables.
    """
    t = TableSet(spark, tables_dir)
    paths = replay(t.events, t.posts, t.links, t.last_position, scratch_dir(spark, "register_table"),
                   outputs=(POST, POST_TAG))
    for name, schema in ((POST, POST_SCHEMA), (POST_TAG, POST_TAG_SCHEMA)):
        register(spark, name, paths[name], schema)
        swap_table_location(spark, name, paths[name])
    return spark.table(POST)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's latest pending description edit (raw text and edit time)."""
    t = TableSet(spark, tables_dir)
    return P.latest_per_key(t.events, t.last_position)


def max_position_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest pending description-edit position per post."""
    t = TableSet(spark, tables_dir)
    return P.max_position_per_key(t.events, t.last_position)


_P = f"WITH {PARSED_EVENTS_CTE}"
_SNAPSHOT_COLS = ("post_id, created_position, account_id, status, share_of, created_at, description, "
                  "publish_at, deleted_at")


def _insert_sql(event_type: str) -> str:
    return f"""{_P}
SELECT {_SNAPSHOT_COLS} FROM post_snapshot
UNION ALL
SELECT post_id, position, account_id, status, share_of, created_at, NULL, NULL, NULL
FROM pending WHERE type = '{event_type}'"""


INSERT_POSTS_SQL = _insert_sql(C.POST_CREATED)
INSERT_SHARES_SQL = _insert_sql(C.POST_SHARE_CREATED)


def _update_sql(types: str) -> str:
    cte = post_table_cte(types).replace(
        "  UNION ALL\n  SELECT post_id, position, account_id, status, share_of, created_at, NULL, NULL, NULL\n"
        f"  FROM pending WHERE type IN ('post_created', 'post_share_created') AND type IN ({types})\n", "")
    return f"{_P},{cte}\nSELECT {_SNAPSHOT_COLS} FROM post_table"


SOFT_DELETE_POSTS_SQL = _update_sql("'post_deleted'")
EDIT_DESCRIPTIONS_SQL = _update_sql("'post_description_edited'")
PUBLISH_POSTS_SQL = _update_sql("'post_status_changed_to_publish'")
DRAFT_POSTS_SQL = _update_sql("'post_status_changed_to_publish', 'post_status_changed_to_draft'")
EDIT_PUBLISH_TIME_SQL = _update_sql("'publish_time_edited'")
KEYED_UPDATE_SQL = _update_sql("'post_description_edited', 'post_status_changed_to_publish', "
                               "'post_status_changed_to_draft', 'publish_time_edited', 'post_deleted'")

ASSOCIATE_TAGS_SQL = f"""{_P}
SELECT post_id, tag_id, created_position, deleted_at FROM post_tag_snapshot
UNION ALL
SELECT post_id, tag_id, position, NULL FROM pending WHERE type = 'tag_associated'"""

DISSOCIATE_TAGS_SQL = (f"{_P},{post_tag_table_cte(chr(39) + 'tag_dissociated' + chr(39))}\n"
                       "SELECT post_id, tag_id, created_position, deleted_at FROM post_tag_table")

UNION_POST_INSERTS_SQL = f"""{_P}
SELECT post_id, position AS created_position, account_id, status, share_of, created_at
FROM pending WHERE type IN ('post_created', 'post_share_created')"""

APPEND_SINK_SQL = f"""{_P}
SELECT {_SNAPSHOT_COLS} FROM post_snapshot
UNION ALL
SELECT post_id, position, account_id, status, share_of, created_at, NULL, NULL, NULL
FROM pending WHERE type IN ('post_created', 'post_share_created')"""

REGISTER_TABLE_SQL = f"{_P},{post_table_cte()}\nSELECT {_SNAPSHOT_COLS} FROM post_table"

LATEST_PER_KEY_SQL = f"""{_P}
SELECT post_id, max(position) AS position, arg_max_null(description, position) AS description,
       arg_max_null(created_at, position) AS updated_at
FROM pending WHERE type = 'post_description_edited' GROUP BY post_id"""

MAX_POSITION_PER_KEY_SQL = f"""{_P}
SELECT post_id, max(position) AS max_position FROM pending WHERE type = 'post_description_edited' GROUP BY post_id"""
