"""Jobs that audit the event log and shrink it for storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.jobs.reports import UPDATE_OUTCOMES_SQL, update_outcomes
from eventfold.jobs.sql_fragments import PARSED_EVENTS_CTE, post_table_cte, post_tag_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.operators import projection as P
from eventfold.plans import audits as A
from eventfold.session import scratch_dir
from eventfold.sources.envelope import read_events


def link_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and tag: additions, removals and whether the link is active, to spot flapping tags."""
    t = TableSet(spark, tables_dir)
    valid = P.accepted(P.pending_events(t.events, t.last_position, C.TAG_TYPES))
    return A.link_churn(t.links, valid, P.fold_links(t.links, valid))


def status_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending publish and draft changes that reverse a post's previous status."""
    t = TableSet(spark, tables_dir)
    types = (*C.POST_INSERT_TYPES, *A.STATUS_TYPES)
    return A.status_flips(t.posts, P.accepted(P.pending_events(t.events, t.last_position, types)))


def rejects_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected events per reason and producing app, over the whole log."""
    return A.rejects_by_producer(P.pending_events(TableSet(spark, tables_dir).events, None, keep=("data",)))


def trending_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the tags whose additions rise most above their own previous week."""
    t = TableSet(spark, tables_dir)
    return A.trending_tags(P.accepted(P.pending_events(t.events, t.last_position, (C.TAG_ASSOCIATED,))), k)


def compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log without events that no longer matter, in the form of post_events, and read it back."""
    t = TableSet(spark, tables_dir)
    path = f"{scratch_dir(spark, 'compact_log')}/post_events.parquet"
    pending = P.accepted(P.pending_events(t.events, t.last_position))
    kept = A.compact_log(t.events.where(F.col("position") > t.last_position), pending, update_outcomes(spark, tables_dir))
    kept.write.parquet(path)
    return read_events(spark, path)


def edited_after_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares whose original post got another description since, so that people spread text they never saw."""
    t = TableSet(spark, tables_dir)
    types = (*C.POST_INSERT_TYPES, C.POST_DESCRIPTION_EDITED)
    return A.edited_after_share(t.posts, P.accepted(P.pending_events(t.events, t.last_position, types)))


LINK_CHURN_SQL = f"""WITH {PARSED_EVENTS_CTE},{post_tag_table_cte()},
removals AS (
  SELECT post_id, tag_id, count(DISTINCT position) AS n FROM pending WHERE type = 'tag_dissociated' GROUP BY ALL
  UNION ALL
  SELECT post_id, tag_id, count(DISTINCT deleted_at) FROM post_tag_snapshot GROUP BY ALL
),
removed AS (SELECT post_id, tag_id, sum(n) AS n FROM removals GROUP BY ALL),
added AS (SELECT post_id, tag_id, count(*) AS n, bool_or(deleted_at IS NULL) AS active FROM post_tag_table GROUP BY ALL)
SELECT post_id, tag_id, coalesce(a.n, 0) AS additions, CAST(coalesce(r.n, 0) AS BIGINT) AS removals,
       coalesce(active, false) AS active
FROM added a FULL JOIN removed r USING (post_id, tag_id) WHERE post_id IS NOT NULL AND tag_id IS NOT NULL"""

# States the rule literally: the newest row before the event, then the newest status change between the two.
STATUS_FLIPS_SQL = f"""WITH {PARSED_EVENTS_CTE},
created AS (
  SELECT post_id, created_position, status FROM post_snapshot
  UNION ALL SELECT post_id, position, status FROM pending WHERE type IN ('post_created', 'post_share_created')
),
changes AS (SELECT position, post_id, status FROM pending WHERE type LIKE 'post_status_changed_to_%'),
targets AS (
  SELECT c.position, c.post_id, c.status, max(r.created_position) AS created_position,
         arg_max_null(r.status, r.created_position) AS created_status
  FROM changes c JOIN created r ON r.post_id = c.post_id AND r.created_position < c.position GROUP BY ALL
),
states AS (
  SELECT t.position, t.post_id, t.status,
         CASE WHEN count(o.position) > 0 THEN arg_max(o.status, o.position) ELSE t.created_status END AS previous_status
  FROM targets t LEFT JOIN changes o
    ON o.post_id = t.post_id AND o.position < t.position AND o.position > t.created_position
  GROUP BY t.position, t.post_id, t.status, t.created_status
)
SELECT position, post_id, previous_status, status, row_number() OVER (PARTITION BY post_id ORDER BY position) AS flip
FROM states WHERE (previous_status, status) IN (('draft', 'publish'), ('publish', 'draft'))"""

REJECTS_BY_PRODUCER_SQL = f"""WITH {PARSED_EVENTS_CTE}
SELECT reason, CASE WHEN utf8 AND NOT malformed THEN json_extract_string(nullif(try(decode(data)), ''), '$.data.client') END AS client,
       count(*) AS events
FROM validated WHERE reason IS NOT NULL GROUP BY ALL"""

TRENDING_TAGS_SQL = f"""WITH {PARSED_EVENTS_CTE},
daily AS (
  SELECT tag_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS additions
  FROM pending WHERE type = 'tag_associated' AND created_at IS NOT NULL GROUP BY ALL
),
weeks AS (
  SELECT d.day, d.tag_id, d.additions, CAST(coalesce(sum(b.additions), 0) AS BIGINT) AS before
  FROM daily d LEFT JOIN daily b ON b.tag_id = d.tag_id AND b.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * additions - before DESC, tag_id) AS rank, tag_id, additions,
       before / 7 AS baseline, additions - before / 7 AS rise
FROM weeks QUALIFY rank <= 10"""

COMPACT_LOG_SQL = f"""WITH outcomes AS ({UPDATE_OUTCOMES_SQL}),
kept AS (
  SELECT position FROM outcomes WHERE outcome = 'applied'
  UNION
  SELECT position FROM (WITH {PARSED_EVENTS_CTE} SELECT position, type FROM pending)
  WHERE type IN ('post_created', 'post_share_created', 'tag_associated')
)
SELECT position, any_value(event_id) AS event_id, any_value(type) AS type, any_value(data) AS data, min(landed_at) AS landed_at
FROM post_events WHERE position IN (SELECT position FROM kept) GROUP BY position"""

EDITED_AFTER_SHARE_SQL = f"""WITH {PARSED_EVENTS_CTE},{post_table_cte()},
edits AS (SELECT position, post_id, translate(description, '''\\', '^^') AS description FROM pending WHERE type = 'post_description_edited'),
shared AS (
  SELECT s.position, s.post_id, s.account_id, s.share_of, max(r.created_position) AS created_position
  FROM pending s JOIN post_table_rows r ON r.post_id = s.share_of AND r.created_position < s.position
  WHERE s.type = 'post_share_created' GROUP BY ALL
),
compared AS (
  SELECT s.*, p.description AS description_now, r.description AS stored_description,
    (SELECT max(position) FROM edits e WHERE e.post_id = s.share_of AND e.position < s.position AND e.position > s.created_position) AS edit,
    (SELECT count(*) FROM edits e WHERE e.post_id = s.share_of AND e.position > s.position) AS edits
  FROM shared s JOIN post_table p USING (created_position) JOIN post_table_rows r USING (created_position)
)
SELECT * FROM (
  SELECT c.position, c.post_id, c.account_id, c.share_of,
    CASE WHEN edit IS NULL THEN stored_description ELSE e.description END AS description_then, description_now, edits
  FROM compared c LEFT JOIN edits e ON e.position = c.edit
) WHERE description_then IS DISTINCT FROM description_now"""
