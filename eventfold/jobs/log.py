"""Jobs over the landed log: decoding, parsing, validation, redelivery, gaps, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import decode_payload as decode
from eventfold.functions.payload import sanitize_description as sanitize
from eventfold.jobs.sql_fragments import KNOWN_TYPES_SQL, PARSED_EVENTS_CTE
from eventfold.jobs.tableset import TableSet
from eventfold.operators import log as L
from eventfold.operators.parse import flatten_event_type, parse_json_payload as parse_wide, parse_payloads
from eventfold.plans import intake
from eventfold.plans.history_table import HISTORY_RUN, ingest_event_history as ingest, read_history
from eventfold.plans.replay import dead_letters
from eventfold.session import scratch_dir
from eventfold.sources.envelope import envelope_project as project_envelope
from eventfold.sources.envelope import event_batch_source as batch_source


def _known_once(t: TableSet) -> DataFrame:
    """Distinct positions of known types as (position, type, data)."""
    known = L.filter_event_types(t.events).select("position", "type", "data")
    return known.dropDuplicates(["position"])


def event_batch_source(spark: SparkSession, tables_dir: str, lo: int | None = None,
                       hi: int | None = None) -> DataFrame:
    """Envelopes with lo <= position <= hi; by default the whole run after the checkpoint."""
    t = TableSet(spark, tables_dir)
    if lo is None:
        lo = t.last_position + 1
    if hi is None:
        top = t.events.agg(F.max("position")).first()[0]
        hi = lo - 1 if top is None else int(top)
    return batch_source(t.events, lo, hi)


def envelope_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(position, payload as UTF-8 text or NULL, type) for every landed row."""
    return project_envelope(TableSet(spark, tables_dir).events)


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct position: the payload as UTF-8 text (NULL if invalid) and a validity flag."""
    events = TableSet(spark, tables_dir).events.select("position", "data").dropDuplicates(["position"])
    text = decode("data")
    return events.select("position", text.alias("text"), text.isNotNull().alias("valid_utf8"))


def parse_json_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide typed record of every distinct known-type position."""
    return parse_wide(_known_once(TableSet(spark, tables_dir)))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw created_at text and the UTC instant it denotes, per distinct known-type position."""
    parsed = parse_payloads(_known_once(TableSet(spark, tables_dir)))
    return parsed.select("position", "created_at_text", "created_at")


def _flatten(event_type: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = TableSet(spark, tables_dir)
        once = L.filter_event_types(t.events, (event_type,)).select("position", "type", "data")
        return flatten_event_type(once.dropDuplicates(["position"]), event_type)
    job.__name__ = f"parse_{event_type}"
    job.__doc__ = f"Typed columns of every distinct {event_type} position, valid or not."
    return job


parse_post_created = _flatten(C.POST_CREATED)
parse_post_share = _flatten(C.POST_SHARE_CREATED)
parse_post_deleted = _flatten(C.POST_DELETED)
parse_description_edited = _flatten(C.POST_DESCRIPTION_EDITED)
parse_status_publish = _flatten(C.POST_STATUS_CHANGED_TO_PUBLISH)
parse_status_draft = _flatten(C.POST_STATUS_CHANGED_TO_DRAFT)
parse_tag_associated = _flatten(C.TAG_ASSOCIATED)
parse_tag_dissociated = _flatten(C.TAG_DISSOCIATED)
parse_publish_time = _flatten(C.PUBLISH_TIME_EDITED)


def sanitize_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and stored (sanitised) form of every non-NULL description edit."""
    t = TableSet(spark, tables_dir)
    once = L.filter_event_types(t.events, (C.POST_DESCRIPTION_EDITED,)).select("position", "type", "data")
    parsed = parse_payloads(once.dropDuplicates(["position"])).where(F.col("description").isNotNull())
    return parsed.select("position", "description", sanitize("description").alias("sanitized"))


def filter_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose type is exactly one of the nine known names, copies kept."""
    return L.filter_event_types(TableSet(spark, tables_dir).events)


def drop_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per position with its earliest landing."""
    return L.drop_redelivered(TableSet(spark, tables_dir).events)


def detect_position_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of positions after the checkpoint that never arrived."""
    t = TableSet(spark, tables_dir)
    return L.detect_position_gaps(t.events, t.last_position + 1)


def gap_free_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events after the checkpoint that can be applied without crossing a gap."""
    t = TableSet(spark, tables_dir)
    return L.gap_free_prefix(t.events, t.last_position + 1)


def sized_micro_batches(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Replay batch of each distinct position, with the batch's size."""
    return L.sized_micro_batches(TableSet(spark, tables_dir).events, n)


def route_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one folder per known type and read the routed relations back."""
    t = TableSet(spark, tables_dir)
    out = scratch_dir(spark, "route_by_type")
    run = F.floor(F.col("position") / F.lit(HISTORY_RUN)).cast("long")
    (L.route_by_type(t.events).repartition("type", run).sortWithinPartitions("position")
     .write.partitionBy("type").parquet(out))
    return (spark.read.schema("position long, event_id string, data binary, type string").parquet(out)
            .select("type", "position", "event_id", "data"))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct known-type position: the first reason it cannot be applied, or NULL."""
    return intake.validate_events(TableSet(spark, tables_dir).events)


def dead_letter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every rejected event, with bytes and reason, to a quarantine table; read it back."""
    t = TableSet(spark, tables_dir)
    out = scratch_dir(spark, "dead_letter_events")
    dead_letters(t.events).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def ingest_event_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the log into a type-partitioned history and read it back (once per position)."""
    t = TableSet(spark, tables_dir)
    out = scratch_dir(spark, "ingest_event_history")
    ingest(spark, t.events, out)
    return read_history(spark, out)


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types outside the catalogue, with deliveries, distinct events and position range."""
    return intake.unknown_event_types(TableSet(spark, tables_dir).events)


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: deliveries, distinct events, rejects and events still to apply."""
    t = TableSet(spark, tables_dir)
    return intake.event_type_counts(t.events, t.last_position)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields a known type's schema does not declare, with how many events carry them."""
    return intake.schema_drift_report(TableSet(spark, tables_dir).events)


def micro_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, positions, range, redelivered rows and late events."""
    return intake.micro_batch_stats(TableSet(spark, tables_dir).events)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions whose first landing came after a higher position had already landed."""
    return intake.late_arrivals(TableSet(spark, tables_dir).events)


_P = f"WITH {PARSED_EVENTS_CTE}\n"
_START = "(SELECT last_position + 1 FROM ckpt)"

ENVELOPE_PROJECT_SQL = "SELECT position, try(decode(data)) AS data, type FROM post_events"

EVENT_BATCH_SOURCE_SQL = (
    "SELECT * FROM post_events WHERE position BETWEEN "
    "(SELECT max(last_position) + 1 FROM projection_checkpoint) AND (SELECT max(position) FROM post_events)")

DECODE_PAYLOAD_SQL = """
SELECT position, try(decode(data)) AS text, try(decode(data)) IS NOT NULL AS valid_utf8
FROM (SELECT DISTINCT ON (position) position, data FROM post_events)"""

PARSE_JSON_PAYLOAD_SQL = _P + ("SELECT position, type, id, post_id, share_of, status, account_id, tag_id, "
                               "description, created_at, publish_time FROM parsed")

PARSE_EVENT_TIME_SQL = _P + "SELECT position, created_at_text, created_at FROM parsed"

VALIDATE_EVENTS_SQL = _P + "SELECT position, type, reason FROM validated"

DEAD_LETTER_EVENTS_SQL = _P + "SELECT position, event_id, type, data, reason FROM validated WHERE reason IS NOT NULL"

SANITIZE_DESCRIPTION_SQL = _P + ("SELECT position, description, translate(description, '''\\', '^^') AS sanitized "
                                 "FROM parsed WHERE type = 'post_description_edited' AND description IS NOT NULL")


def _flatten_sql(event_type: str, columns: str) -> str:
    return _P + f"SELECT position, {columns} FROM parsed WHERE type = '{event_type}'"


PARSE_POST_CREATED_SQL = _flatten_sql(C.POST_CREATED, "post_id, status, account_id, created_at")
PARSE_POST_SHARE_SQL = _flatten_sql(C.POST_SHARE_CREATED, "post_id, account_id, status, share_of, created_at")
PARSE_POST_DELETED_SQL = _flatten_sql(C.POST_DELETED, "post_id, created_at AS deleted_at")
PARSE_DESCRIPTION_EDITED_SQL = _flatten_sql(C.POST_DESCRIPTION_EDITED,
                                            "post_id, description, created_at AS updated_at")
PARSE_STATUS_PUBLISH_SQL = _flatten_sql(C.POST_STATUS_CHANGED_TO_PUBLISH, "post_id, status")
PARSE_STATUS_DRAFT_SQL = _flatten_sql(C.POST_STATUS_CHANGED_TO_DRAFT, "post_id, status")
PARSE_TAG_ASSOCIATED_SQL = _flatten_sql(C.TAG_ASSOCIATED, "post_id, tag_id")
PARSE_TAG_DISSOCIATED_SQL = _flatten_sql(C.TAG_DISSOCIATED, "post_id, tag_id, created_at AS deleted_at")
PARSE_PUBLISH_TIME_SQL = _flatten_sql(C.PUBLISH_TIME_EDITED, "post_id, publish_time AS publish_at")

FILTER_EVENT_TYPES_SQL = f"SELECT * FROM post_events WHERE type IN ({KNOWN_TYPES_SQL})"

DROP_REDELIVERED_SQL = """
SELECT position, any_value(event_id) AS event_id, any_value(type) AS type, any_value(data) AS data,
       min(landed_at) AS landed_at
FROM post_events GROUP BY position"""

INGEST_EVENT_HISTORY_SQL = DROP_REDELIVERED_SQL

ROUTE_BY_TYPE_SQL = _P + "SELECT type, position, event_id, data FROM known"

GAPS_CTE = f"""
present AS (
  SELECT DISTINCT position FROM post_events WHERE position >= {_START}
  UNION SELECT {_START} - 1
),
successors AS (SELECT position, lead(position) OVER (ORDER BY position) AS nxt FROM present),
gaps AS (
  SELECT position + 1 AS gap_start, nxt - 1 AS gap_end, nxt - position - 1 AS missing
  FROM successors WHERE nxt > position + 1
)"""

DETECT_POSITION_GAPS_SQL = f"WITH ckpt AS (SELECT max(last_position) AS last_position FROM projection_checkpoint),{GAPS_CTE}\nSELECT * FROM gaps"

GAP_FREE_PREFIX_SQL = f"""WITH ckpt AS (SELECT max(last_position) AS last_position FROM projection_checkpoint),{GAPS_CTE},
once AS ({DROP_REDELIVERED_SQL})
SELECT * FROM once
WHERE position >= {_START} AND position < coalesce((SELECT min(gap_start) FROM gaps), 9223372036854775807)"""

SIZED_MICRO_BATCHES_SQL = """
SELECT position, position // 500 AS batch_id, count(*) OVER (PARTITION BY position // 500) AS batch_events
FROM (SELECT DISTINCT position FROM post_events)"""

UNKNOWN_EVENT_TYPES_SQL = f"""
SELECT type, count(*) AS deliveries, count(DISTINCT position) AS events,
       min(position) AS first_position, max(position) AS last_position
FROM post_events WHERE type NOT IN ({KNOWN_TYPES_SQL}) GROUP BY type"""

EVENT_TYPE_COUNTS_SQL = _P + """,
per_type AS (
  SELECT type, count(*) AS deliveries, count(DISTINCT position) AS events,
         count(DISTINCT position) FILTER (WHERE position > (SELECT last_position FROM ckpt)) AS pending
  FROM post_events GROUP BY type
),
rejects AS (SELECT type, count(*) AS rejected FROM validated WHERE reason IS NOT NULL GROUP BY type)
SELECT type, deliveries, events, coalesce(rejected, 0) AS rejected, pending
FROM per_type LEFT JOIN rejects USING (type)""".replace(_P + ",", _P.rstrip("\n") + ",")

_DECLARED_SQL = ", ".join(f"('{t}', '{f}')" for t, fields in C.EVENT_FIELDS.items() for f in fields)

SCHEMA_DRIFT_REPORT_SQL = f"""WITH {PARSED_EVENTS_CTE},
declared(type, field) AS (VALUES {_DECLARED_SQL}),
keyed AS (
  SELECT type, position, unnest(json_keys(json_extract(obj, '$.data'))) AS field
  FROM objects WHERE obj IS NOT NULL AND json_type(obj, '$.data') = 'OBJECT'
)
SELECT type, field, count(DISTINCT position) AS events
FROM keyed WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.type = keyed.type AND d.field = keyed.field)
GROUP BY type, field"""

_FIRSTS_SQL = """
firsts AS (SELECT position, any_value(type) AS type, min(landed_at) AS first_at FROM post_events GROUP BY position)"""

MICRO_BATCH_STATS_SQL = f"""WITH {_FIRSTS_SQL},
files AS (
  SELECT landed_at, count(*) AS rows, count(DISTINCT position) AS positions,
         min(position) AS min_position, max(position) AS max_position
  FROM post_events GROUP BY landed_at
),
prior AS (
  SELECT *, max(max_position) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM files
),
first_here AS (
  SELECT f.first_at AS landed_at, count(*) AS n,
         count(*) FILTER (WHERE f.position < p.prior_max) AS late
  FROM firsts f JOIN prior p ON p.landed_at = f.first_at GROUP BY f.first_at
)
SELECT p.landed_at, rows, positions, min_position, max_position, rows - coalesce(n, 0) AS redelivered,
       coalesce(late, 0) AS late
FROM prior p LEFT JOIN first_here h USING (landed_at)"""

LATE_ARRIVALS_SQL = f"""WITH {_FIRSTS_SQL}
SELECT position, type, first_at AS landed_at,
       (SELECT max(position) FROM firsts o WHERE o.first_at < f.first_at) AS max_earlier_position
FROM firsts f
WHERE EXISTS (SELECT 1 FROM firsts o WHERE o.position > f.position AND o.first_at < f.first_at)"""
