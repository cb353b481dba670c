"""Jobs that keep the tables right when the log is late, incomplete or faulty, and that keep past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.jobs.sql_fragments import KNOWN_TYPES_SQL, PARSED_EVENTS_CTE, post_table_cte, post_tag_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.operators import projection as P
from eventfold.operators.log import gap_free_prefix
from eventfold.plans import delivery, undo
from eventfold.plans.replay import POST, POST_TAG, REJECTS, replay
from eventfold.plans.saved_states import SavedStates
from eventfold.session import scratch_dir, stored
from eventfold.sources.tables import POST_SCHEMA, POST_TAG_SCHEMA, write_checkpoint, write_table


def saved_states(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Save both tables at ``n`` even steps through the pending log, and report how they grew.

    Also writes a checkpoint at the newest position.  ``SavedStates.at`` reads any position since.
    """
    t = TableSet(spark, tables_dir)
    newest = max(t.max_position, t.last_position)
    positions = sorted({t.last_position + i * (newest - t.last_position) // n for i in range(n + 1)})
    folder = scratch_dir(spark, "saved_states")
    valid = stored(P.accepted(P.pending_events(t.events, t.last_position)), "pending-events")
    states = SavedStates.save(folder, t.posts, t.links, valid, positions)
    write_checkpoint(spark, f"{folder}/checkpoint", t.stream_name, newest)
    return states.sizes()


def release_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold back events past a gap in positions, and tell when each one could be applied.

    Also writes both tables with the released events applied.
    """
    t = TableSet(spark, tables_dir)
    start = t.last_position + 1
    replay(gap_free_prefix(t.events, start), t.posts, t.links, t.last_position, scratch_dir(spark, "release_in_order"), outputs=(POST, POST_TAG))
    return delivery.release_times(t.events, start)


def retry_then_park(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retry events that can't be applied yet in the next five deliveries, then park them.

    Also writes the parked events, each once, with their original bytes.
    """
    t = TableSet(spark, tables_dir)
    events = t.events.where(F.col("position") > t.last_position)
    outcomes = stored(delivery.try_outcomes(t.events, P.pending_events(events, None, keep=("landed_at",)), t.posts, t.links), "try-outcomes")
    parked = outcomes.where(F.col("outcome") == delivery.PARKED).select("position", "reason")
    (events.join(parked, "position").select("position", "event_id", "type", "data", "reason").dropDuplicates(["position"])
     .write.parquet(f"{scratch_dir(spark, 'retry_then_park')}/{REJECTS}"))
    return outcomes


def undo_app_release(spark: SparkSession, tables_dir: str, client: str | None = None, client_version: str | None = None) -> DataFrame:
    """Take back all pending events of one app version, by default the busiest, and list the rows that change.

    Also writes the corrected tables, and the events taken back with their original bytes.
    """
    t = TableSet(spark, tables_dir)
    valid = stored(undo.with_release(P.accepted(P.pending_events(t.events, t.last_position, keep=("event_id", "data")))), "sent-events")
    release = undo.busiest_release(valid) if client is None or client_version is None else (client, client_version)
    taken, folder = undo.sent_by(release), scratch_dir(spark, "undo_app_release")
    kept = valid.where(~taken)
    write_table(P.fold_posts(t.posts, kept), f"{folder}/{POST}", POST_SCHEMA)
    write_table(P.fold_links(t.links, kept), f"{folder}/{POST_TAG}", POST_TAG_SCHEMA)
    valid.where(taken).select("position", "event_id", "type", "data").dropDuplicates(["position"]).write.parquet(f"{folder}/undone")
    return undo.corrections(P.fold_posts(t.posts, valid), spark.read.schema(POST_SCHEMA).parquet(f"{folder}/{POST}"))


SAVED_STATES_SQL = f"""WITH {PARSED_EVENTS_CTE},{post_table_cte()},{post_tag_table_cte()},
cuts AS (
  SELECT DISTINCT c + i * (m - c) // 10 AS cut
  FROM (SELECT last_position AS c, greatest(last_position, (SELECT max(position) FROM post_events)) AS m FROM ckpt), range(11) t(i)
),
deletes AS (SELECT post_id, position FROM pending WHERE type = 'post_deleted'),
statuses AS (SELECT post_id, position, status FROM pending WHERE type LIKE 'post_status_changed_to_%'),
last_status AS (
  SELECT cut, post_id, max(position) AS position, arg_max(status, position) AS status FROM cuts JOIN statuses ON position <= cut GROUP BY ALL
),
last_delete AS (SELECT cut, post_id, max(position) AS position FROM cuts JOIN deletes ON position <= cut GROUP BY ALL),
last_removal AS (
  SELECT cut, post_id, tag_id, max(p.position) AS position FROM cuts JOIN pending p ON p.position <= cut WHERE type = 'tag_dissociated' GROUP BY ALL
),
post_states AS (
  SELECT cut, r.deleted_at IS NULL AND NOT coalesce(d.position > r.created_position, false) AS live,
    CASE WHEN s.position > r.created_position THEN s.status ELSE r.status END AS status
  FROM cuts JOIN post_table_rows r ON r.created_position <= greatest(cut, (SELECT last_position FROM ckpt))
  LEFT JOIN last_delete d USING (cut, post_id) LEFT JOIN last_status s USING (cut, post_id)
),
link_states AS (
  SELECT cut, r.deleted_at IS NULL AND NOT coalesce(d.position > r.created_position, false) AS active
  FROM cuts JOIN post_tag_table_rows r ON r.created_position <= cut LEFT JOIN last_removal d USING (cut, post_id, tag_id)
)
SELECT cut AS position, posts, live_posts, published_posts, links, active_links FROM
  (SELECT cut, count(*) AS posts, count(*) FILTER (WHERE live) AS live_posts,
          count(*) FILTER (WHERE live AND status = 'publish') AS published_posts FROM post_states GROUP BY cut)
  JOIN (SELECT cut, count(*) AS links, count(*) FILTER (WHERE active) AS active_links FROM link_states GROUP BY cut) USING (cut)"""

RELEASE_IN_ORDER_SQL = """WITH first AS (
  SELECT position, any_value(type) AS type, min(landed_at) AS landed_at FROM post_events
  WHERE position > (SELECT max(last_position) FROM projection_checkpoint) GROUP BY position
)
SELECT position, type, landed_at, CASE WHEN position - (SELECT max(last_position) FROM projection_checkpoint) = row_number() OVER w
  THEN max(landed_at) OVER w END AS released_at
FROM first WINDOW w AS (ORDER BY position)"""

RETRY_THEN_PARK_SQL = f"""WITH {PARSED_EVENTS_CTE},
batches AS (SELECT landed_at, row_number() OVER (ORDER BY landed_at) AS batch FROM (SELECT DISTINCT landed_at FROM post_events)),
landed AS (SELECT position, min(batch) AS batch FROM post_events JOIN batches USING (landed_at) GROUP BY position),
tried AS (
  SELECT v.*, batch, type LIKE 'tag_%' AS link, CASE WHEN type LIKE 'tag_%' THEN tag_id ELSE '' END AS k, type IN ('post_created', 'post_share_created', 'tag_associated') AS inserts
  FROM validated v JOIN landed USING (position) WHERE position > (SELECT last_position FROM ckpt) AND type IN ({KNOWN_TYPES_SQL})
),
targets AS (
  SELECT false AS link, post_id, '' AS k, created_position, 0 AS batch FROM post_snapshot
  UNION ALL SELECT true, post_id, tag_id, created_position, 0 FROM post_tag_snapshot
  UNION ALL SELECT link, post_id, k, position, batch FROM tried WHERE inserts AND reason IS NULL
),
ready AS (
  SELECT u.position, min(t.batch) AS batch FROM tried u JOIN targets t ON t.link = u.link AND t.post_id = u.post_id AND t.k = u.k AND t.created_position < u.position GROUP BY ALL
),
needed AS (
  SELECT t.position, type, reason, t.batch, (SELECT max(batch) FROM batches) AS last,
    CASE WHEN reason IS NOT NULL THEN NULL WHEN inserts THEN 0 ELSE greatest(r.batch - t.batch, 0 * r.batch) END AS retries
  FROM tried t LEFT JOIN ready r USING (position)
),
settled AS (
  SELECT position, type, reason, batch, CASE WHEN retries <= 5 THEN retries ELSE least(5, last - batch) END AS retries,
    CASE WHEN retries <= 5 THEN 'applied' WHEN batch + 5 <= last THEN 'parked' ELSE 'waiting' END AS outcome FROM needed
)
SELECT position, type, CAST(retries AS INTEGER) AS retries, outcome, CASE WHEN outcome <> 'applied' THEN coalesce(reason, 'no_target') END AS reason,
  CASE WHEN outcome <> 'waiting' THEN landed_at END AS settled_at
FROM settled s JOIN batches b ON b.batch = s.batch + s.retries"""

UNDO_APP_RELEASE_SQL = f"""WITH {PARSED_EVENTS_CTE},{post_table_cte()},
sent AS (SELECT *, json_extract_string(nullif(try(decode(data)), ''), '$.data.client') AS client,
                json_extract_string(nullif(try(decode(data)), ''), '$.data.client_version') AS client_version FROM pending),
faulty AS (
  SELECT client, client_version FROM sent WHERE client IS NOT NULL AND client_version IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, client, client_version LIMIT 1
),
kept AS (SELECT * FROM sent WHERE position NOT IN (SELECT position FROM sent JOIN faulty USING (client, client_version))),
{post_table_cte(src="kept", name="corrected")}
SELECT p.created_position, CASE WHEN c.created_position IS NULL THEN 'remove' ELSE 'revert' END AS action,
  c.post_id, c.account_id, c.status, c.share_of, c.created_at, c.description, c.publish_at, c.deleted_at
FROM post_table p LEFT JOIN corrected c USING (created_position)
WHERE c.created_position IS NULL OR (p.status, p.description, p.publish_at, p.deleted_at) IS DISTINCT FROM (c.status, c.description, c.publish_at, c.deleted_at)"""
