"""Jobs for history, search documents and reports over the projected tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfold.jobs.sql_fragments import PARSED_EVENTS_CTE, post_table_cte, post_tag_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.operators import projection as P
from eventfold.plans import documents as D
from eventfold.plans import history as H
from eventfold.plans import reports as R
from eventfold.session import scratch_dir
from eventfold.sources.tables import POST_SCHEMA, read_posts, write_table


def _posts(t: TableSet) -> DataFrame:
    return P.project_posts(t.posts, t.events, t.last_position)


def _links(t: TableSet) -> DataFrame:
    return P.project_post_tags(t.links, t.events, t.last_position)


def _valid(t: TableSet) -> DataFrame:
    """Accepted pending events, parsed once and checkpointed for jobs that fold them more than once.

    The checkpoint writes the parsed columns to the session's checkpoint
    directory, so every branch reads them instead of parsing the log again.
    """
    parsed = P.accepted(P.pending_events(t.events, t.last_position))
    return parsed.drop("_utf8", "_malformed", "created_at_text", "reason").checkpoint()


def _pending_once(valid: DataFrame) -> DataFrame:
    """Accepted pending events, one row per position, without payload text."""
    return valid.select("position", "type", "post_id", "tag_id").dropDuplicates(["position"])


def account_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: rows, live posts, live published posts and shares in the current post table."""
    return R.account_post_counts(_posts(TableSet(spark, tables_dir)))


def repeated_creates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_ids created more than once, with their first and last created_position."""
    return R.repeated_creates(_posts(TableSet(spark, tables_dir)))


def dangling_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares whose shared post has no row in the current post table."""
    return R.dangling_shares(_posts(TableSet(spark, tables_dir)))


def orphan_tag_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active links whose post has no row in the current post table."""
    t = TableSet(spark, tables_dir)
    valid = _valid(t)
    return R.orphan_tag_links(P.fold_posts(t.posts, valid), P.fold_links(t.links, valid))


def tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: all links, active links and posts carrying it actively."""
    return R.tag_popularity(_links(TableSet(spark, tables_dir)))


def publish_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC date: live posts scheduled to publish and their distinct authors."""
    return R.publish_calendar(_posts(TableSet(spark, tables_dir)))


def top_active_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k posts named by the most pending events (the hot keys)."""
    t = TableSet(spark, tables_dir)
    return R.top_active_posts(_pending_once(P.accepted(P.pending_events(t.events, t.last_position))), k)


def post_change_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending event with its rank among its post's events and the previous position."""
    t = TableSet(spark, tables_dir)
    return R.post_change_timeline(_pending_once(P.accepted(P.pending_events(t.events, t.last_position))))


def updates_after_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending edits, status changes and reschedules aimed at already deleted posts."""
    t = TableSet(spark, tables_dir)
    return R.updates_after_delete(_pending_once(P.accepted(P.pending_events(t.events, t.last_position))), t.posts)


def update_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each pending update: superseded, applied, before_create or no_target."""
    t = TableSet(spark, tables_dir)
    valid = _valid(t)
    return R.update_outcomes(_pending_once(valid), P.fold_posts(t.posts, valid), P.fold_links(t.links, valid))


def account_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending events per author, UTC day and type, for spotting bursts behind hot accounts."""
    t = TableSet(spark, tables_dir)
    valid = _valid(t)
    once = valid.select("position", "type", "post_id", "created_at").dropDuplicates(["position"])
    return R.account_activity_daily(once, P.fold_posts(t.posts, valid))


def validate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the stored post table before resuming, one row per row and problem."""
    return R.validate_snapshot(TableSet(spark, tables_dir).posts)


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat document per live post with its active tags, ready for a search index."""
    t = TableSet(spark, tables_dir)
    valid = _valid(t)
    return D.search_documents(P.fold_posts(t.posts, valid), P.fold_links(t.links, valid))


def time_travel(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The post table right after ``position`` (default: halfway through the pending log)."""
    t = TableSet(spark, tables_dir)
    p = t.midpoint if position is None else position
    return H.time_travel(t.posts, t.events, t.last_position, p)


def post_history_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every post row since the checkpoint, for audits of what held when."""
    t = TableSet(spark, tables_dir)
    return H.row_versions(t.posts, t.events, t.last_position)


def change_feed(spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Net post-table changes between ``lo`` (default: midpoint) and ``hi`` (default: newest)."""
    t = TableSet(spark, tables_dir)
    lo = t.midpoint if lo is None else lo
    hi = t.max_position if hi is None else hi
    return H.change_feed(t.posts, t.events, t.last_position, lo, hi)


def incremental_etl(spark: SparkSession, tables_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Store a replica at ``lo``, bring it to ``hi`` from the change feed alone, read it back."""
    t = TableSet(spark, tables_dir)
    lo = t.midpoint if lo is None else lo
    hi = t.max_position if hi is None else hi
    root = scratch_dir(spark, "incremental_etl")
    write_table(H.time_travel(t.posts, t.events, t.last_position, lo), f"{root}/replica-{lo}", POST_SCHEMA)
    changes = H.change_feed(t.posts, t.events, t.last_position, lo, hi)
    replica = read_posts(spark, f"{root}/replica-{lo}")
    write_table(H.apply_changes(replica, changes), f"{root}/replica-{hi}", POST_SCHEMA)
    return read_posts(spark, f"{root}/replica-{hi}")


def search_document_changes(spark: SparkSession, tables_dir: str, lo: int | None = None,
                            hi: int | None = None) -> DataFrame:
    """Index upserts and deletes between the documents at ``lo`` and at ``hi``."""
    t = TableSet(spark, tables_dir)
    lo = t.midpoint if lo is None else lo
    hi = t.max_position if hi is None else hi
    valid = _valid(t)

    def docs_at(p: int) -> DataFrame:
        upto = valid.where(valid["position"] <= p)
        return D.search_documents(P.fold_posts(t.posts, upto), P.fold_links(t.links, upto))

    return D.document_changes(docs_at(lo), docs_at(hi))


_BASE = f"WITH {PARSED_EVENTS_CTE},{post_table_cte()},{post_tag_table_cte()}"
_POST_COLS = "post_id, created_position, account_id, status, share_of, created_at, description, publish_at, deleted_at"
_MID = "(SELECT last_position + (hi - last_position) // 2 FROM ckpt, (SELECT max(position) AS hi FROM post_events))"
_HI = "(SELECT max(position) FROM post_events)"

ACCOUNT_POST_COUNTS_SQL = f"""{_BASE}
SELECT account_id, count(*) AS posts, count(*) FILTER (WHERE deleted_at IS NULL) AS live,
       count(*) FILTER (WHERE deleted_at IS NULL AND status = 'publish') AS published,
       count(share_of) AS shares
FROM post_table WHERE account_id IS NOT NULL GROUP BY account_id"""

REPEATED_CREATES_SQL = f"""{_BASE}
SELECT post_id, count(*) AS rows, min(created_position) AS first_created_position,
       max(created_position) AS last_created_position
FROM post_table WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) >= 2"""

DANGLING_SHARES_SQL = f"""{_BASE}
SELECT created_position, post_id, share_of FROM post_table p
WHERE share_of IS NOT NULL AND NOT EXISTS (SELECT 1 FROM post_table q WHERE q.post_id = p.share_of)"""

ORPHAN_TAG_LINKS_SQL = f"""{_BASE}
SELECT created_position, post_id, tag_id FROM post_tag_table l
WHERE deleted_at IS NULL AND (post_id IS NULL OR NOT EXISTS (SELECT 1 FROM post_table p WHERE p.post_id = l.post_id))"""

TAG_POPULARITY_SQL = f"""{_BASE}
SELECT tag_id, count(*) AS links, count(*) FILTER (WHERE deleted_at IS NULL) AS active_links,
       count(DISTINCT post_id) FILTER (WHERE deleted_at IS NULL) AS active_posts
FROM post_tag_table WHERE tag_id IS NOT NULL GROUP BY tag_id"""

PUBLISH_CALENDAR_SQL = f"""{_BASE}
SELECT CAST(publish_at AT TIME ZONE 'UTC' AS DATE) AS publish_date, count(*) AS posts,
       count(DISTINCT account_id) AS accounts
FROM post_table WHERE deleted_at IS NULL AND publish_at IS NOT NULL GROUP BY 1"""

_PENDING_ONCE = "pending_once AS (SELECT DISTINCT ON (position) position, type, post_id, tag_id FROM pending)"

TOP_ACTIVE_POSTS_SQL = f"""WITH {PARSED_EVENTS_CTE}, {_PENDING_ONCE}
SELECT CAST(row_number() OVER (ORDER BY events DESC, post_id) AS INTEGER) AS rank, post_id, events FROM (
  SELECT post_id, count(*) AS events FROM pending_once WHERE post_id IS NOT NULL GROUP BY post_id
) ORDER BY events DESC, post_id LIMIT 10"""

POST_CHANGE_TIMELINE_SQL = f"""WITH {PARSED_EVENTS_CTE}, {_PENDING_ONCE}
SELECT post_id, position, type, row_number() OVER w AS seq, lag(position) OVER w AS previous_position
FROM pending_once WHERE post_id IS NOT NULL
WINDOW w AS (PARTITION BY post_id ORDER BY position)"""

UPDATES_AFTER_DELETE_SQL = f"""WITH {PARSED_EVENTS_CTE}, {_PENDING_ONCE}
SELECT position, type, post_id FROM pending_once u
WHERE type IN ('post_description_edited', 'post_status_changed_to_publish', 'post_status_changed_to_draft',
               'publish_time_edited')
  AND (EXISTS (SELECT 1 FROM post_snapshot s WHERE s.post_id = u.post_id AND s.deleted_at IS NOT NULL)
       OR EXISTS (SELECT 1 FROM pending_once d WHERE d.type = 'post_deleted' AND d.post_id = u.post_id
                  AND d.position < u.position))"""

UPDATE_OUTCOMES_SQL = f"""{_BASE}, {_PENDING_ONCE},
updates AS (
  SELECT position, type, post_id, CASE WHEN type = 'tag_dissociated' THEN tag_id END AS tag_id,
    CASE WHEN type IN ('post_status_changed_to_publish', 'post_status_changed_to_draft') THEN 'status'
         ELSE type END AS grp
  FROM pending_once
  WHERE type IN ('post_description_edited', 'post_status_changed_to_publish', 'post_status_changed_to_draft',
                 'publish_time_edited', 'post_deleted', 'tag_dissociated')
)
SELECT position, type, post_id, tag_id,
  CASE
    WHEN EXISTS (SELECT 1 FROM updates o WHERE o.grp = u.grp AND o.post_id = u.post_id
                 AND o.tag_id IS NOT DISTINCT FROM u.tag_id AND o.position > u.position) THEN 'superseded'
    WHEN u.type <> 'tag_dissociated' AND EXISTS (SELECT 1 FROM post_table p WHERE p.post_id = u.post_id
                 AND p.created_position < u.position) THEN 'applied'
    WHEN u.type = 'tag_dissociated' AND EXISTS (SELECT 1 FROM post_tag_table l WHERE l.post_id = u.post_id
                 AND l.tag_id = u.tag_id AND l.created_position < u.position) THEN 'applied'
    WHEN u.type <> 'tag_dissociated' AND EXISTS (SELECT 1 FROM post_table p WHERE p.post_id = u.post_id)
      THEN 'before_create'
    WHEN u.type = 'tag_dissociated' AND EXISTS (SELECT 1 FROM post_tag_table l WHERE l.post_id = u.post_id
                 AND l.tag_id = u.tag_id) THEN 'before_create'
    ELSE 'no_target'
  END AS outcome
FROM updates u"""

ACCOUNT_ACTIVITY_DAILY_SQL = f"""{_BASE},
authors AS (
  SELECT DISTINCT ON (post_id) post_id, account_id FROM post_table
  WHERE post_id IS NOT NULL ORDER BY post_id, created_position DESC
),
once AS (SELECT DISTINCT ON (position) position, type, post_id, created_at FROM pending)
SELECT a.account_id, CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS activity_date, o.type, count(*) AS events
FROM once o JOIN authors a USING (post_id)
WHERE a.account_id IS NOT NULL AND o.created_at IS NOT NULL
GROUP BY 1, 2, 3"""

VALIDATE_SNAPSHOT_SQL = """
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY post_id) AS n FROM post_snapshot
)
SELECT created_position, problem FROM (
  SELECT created_position, 'null_post_id' AS problem FROM counted WHERE post_id IS NULL
  UNION ALL SELECT created_position, 'repeated_post_id' FROM counted WHERE post_id IS NOT NULL AND n >= 2
  UNION ALL SELECT created_position, 'unknown_status' FROM counted
    WHERE status IS NULL OR status NOT IN ('draft', 'publish')
  UNION ALL SELECT created_position, 'null_account_id' FROM counted WHERE account_id IS NULL
  UNION ALL SELECT created_position, 'null_created_at' FROM counted WHERE created_at IS NULL
)"""

_DOCS = """
{name}_latest AS (
  SELECT DISTINCT ON (post_id) * FROM {posts} WHERE post_id IS NOT NULL ORDER BY post_id, created_position DESC
),
{name}_tags AS (
  SELECT post_id, list_sort(list(DISTINCT tag_id)) AS tags FROM {links}
  WHERE deleted_at IS NULL AND tag_id IS NOT NULL GROUP BY post_id
),
{name} AS (
  SELECT l.post_id, account_id, status, share_of, created_at, description, publish_at,
         coalesce(t.tags, []::VARCHAR[]) AS tags
  FROM {name}_latest l LEFT JOIN {name}_tags t USING (post_id) WHERE l.deleted_at IS NULL
)"""

SEARCH_DOCUMENTS_SQL = (f"{_BASE},{_DOCS.format(name='docs', posts='post_table', links='post_tag_table')}\n"
                        "SELECT * FROM docs")

TIME_TRAVEL_SQL = (f"WITH {PARSED_EVENTS_CTE}, cut AS (SELECT * FROM pending WHERE position <= {_MID}),"
                   f"{post_table_cte(src='cut')}\nSELECT {_POST_COLS} FROM post_table")

_TWO_STATES = (f"WITH {PARSED_EVENTS_CTE}, at_lo AS (SELECT * FROM pending WHERE position <= {_MID}),"
               f" at_hi AS (SELECT * FROM pending WHERE position <= {_HI}),"
               f"{post_table_cte(src='at_lo', name='lo_t')},{post_table_cte(src='at_hi', name='hi_t')}")

CHANGE_FEED_SQL = f"""{_TWO_STATES}
SELECT {_POST_COLS}, 'insert' AS _change_type FROM hi_t
WHERE created_position NOT IN (SELECT created_position FROM lo_t)
UNION ALL
SELECT l.*, 'update_preimage' FROM (SELECT {_POST_COLS} FROM lo_t) l JOIN hi_t h USING (created_position)
WHERE (l.post_id, l.account_id, l.status, l.share_of, l.created_at, l.description, l.publish_at, l.deleted_at)
  IS DISTINCT FROM (h.post_id, h.account_id, h.status, h.share_of, h.created_at, h.description, h.publish_at, h.deleted_at)
UNION ALL
SELECT h.*, 'update_postimage' FROM (SELECT {_POST_COLS} FROM hi_t) h JOIN lo_t l USING (created_position)
WHERE (l.post_id, l.account_id, l.status, l.share_of, l.created_at, l.description, l.publish_at, l.deleted_at)
  IS DISTINCT FROM (h.post_id, h.account_id, h.status, h.share_of, h.created_at, h.description, h.publish_at, h.deleted_at)"""

INCREMENTAL_ETL_SQL = f"{_TWO_STATES}\nSELECT {_POST_COLS} FROM hi_t"

SEARCH_DOCUMENT_CHANGES_SQL = (
    f"{_TWO_STATES},"
    f"{post_tag_table_cte(src='at_lo', name='lo_l')},{post_tag_table_cte(src='at_hi', name='hi_l')},"
    f"{_DOCS.format(name='d_lo', posts='lo_t', links='lo_l')},{_DOCS.format(name='d_hi', posts='hi_t', links='hi_l')}"
    """
SELECT CASE WHEN h.post_id IS NULL THEN 'delete' ELSE 'upsert' END AS action,
       coalesce(h.post_id, l.post_id) AS post_id, h.account_id, h.status, h.share_of, h.created_at,
       h.description, h.publish_at, h.tags
FROM d_lo l FULL OUTER JOIN d_hi h ON l.post_id = h.post_id
WHERE (l.account_id, l.status, l.share_of, l.created_at, l.description, l.publish_at, l.tags, l.post_id)
  IS DISTINCT FROM (h.account_id, h.status, h.share_of, h.created_at, h.description, h.publish_at, h.tags, h.post_id)""")
