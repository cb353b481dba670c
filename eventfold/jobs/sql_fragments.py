"""DuckDB SQL that restates, independently of Spark, how events are read.

Jobs compose these common table expressions into SQL restatements that tests run
over the same Parquet tables (registered as views under their names) and compare
with the Spark results.
"""

KNOWN_TYPES_SQL = ("'post_created', 'post_share_created', 'post_description_edited', 'post_deleted', "
                   "'tag_associated', 'tag_dissociated', 'post_status_changed_to_publish', "
                   "'post_status_changed_to_draft', 'publish_time_edited'")

SEVEN_TYPES_SQL = ("'post_created', 'post_share_created', 'post_description_edited', 'post_deleted', "
                   "'tag_associated', 'tag_dissociated', 'post_status_changed_to_publish'")

TIME_REGEX_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$'"


def _time(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {TIME_REGEX_SQL}) THEN "
            f"try_cast(regexp_replace({expr}, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END")


def _field(name: str, types: str) -> str:
    return f"CASE WHEN type IN ({types}) THEN json_extract_string(obj, '$.data.{name}') END"


# Every distinct position of a known type with its wide parsed record and reason.
PARSED_EVENTS_CTE = f"""
known AS (
  SELECT DISTINCT ON (position) position, event_id, type, data
  FROM post_events WHERE type IN ({KNOWN_TYPES_SQL})
),
decoded AS (
  SELECT *, try(decode(data)) AS txt FROM known
),
objects AS (
  SELECT *,
    CASE WHEN is_object THEN txt END AS obj,
    txt IS NOT NULL AND txt <> '' AND NOT is_object AS malformed
  FROM (SELECT *, CASE WHEN txt IS NULL OR txt = '' OR NOT json_valid(txt) THEN false
                       ELSE json_type(txt) = 'OBJECT' END AS is_object FROM decoded)
),
fields AS (
  SELECT position, event_id, type, data, txt IS NOT NULL AS utf8, malformed,
    {_field('id', "'post_description_edited', 'post_deleted', 'tag_associated', 'tag_dissociated', 'post_status_changed_to_publish', 'post_status_changed_to_draft', 'publish_time_edited'")} AS id,
    {_field('post_id', KNOWN_TYPES_SQL)} AS post_id,
    {_field('share_of', "'post_share_created'")} AS share_of,
    {_field('status', "'post_created', 'post_share_created', 'post_status_changed_to_publish', 'post_status_changed_to_draft'")} AS status,
    {_field('account_id', "'post_created', 'post_share_created'")} AS account_id,
    {_field('tag_id', "'tag_associated', 'tag_dissociated'")} AS tag_id,
    {_field('description', "'post_description_edited'")} AS description,
    {_field('created_at', KNOWN_TYPES_SQL)} AS created_at_text,
    {_field('publish_time', "'publish_time_edited'")} AS publish_time_text
  FROM objects
),
parsed AS (
  SELECT * EXCLUDE (publish_time_text),
    {_time('created_at_text')} AS created_at,
    {_time('publish_time_text')} AS publish_time
  FROM fields
),
validated AS (
  SELECT *,
    CASE
      WHEN NOT utf8 THEN 'invalid_utf8'
      WHEN malformed THEN 'malformed_json'
      WHEN post_id IS NULL OR (type IN ('tag_associated', 'tag_dissociated') AND tag_id IS NULL) THEN 'missing_key'
      WHEN (type = 'post_description_edited' AND description IS NULL)
        OR (type IN ('post_status_changed_to_publish', 'post_status_changed_to_draft') AND status IS NULL)
        OR (type = 'publish_time_edited' AND publish_time IS NULL)
        OR (type IN ('post_deleted', 'tag_dissociated') AND created_at IS NULL) THEN 'missing_value'
    END AS reason
  FROM parsed
),
ckpt AS (
  SELECT max(last_position) AS last_position FROM projection_checkpoint
),
pending AS (
  SELECT v.* FROM validated v, ckpt WHERE v.position > ckpt.last_position AND v.reason IS NULL
)"""


def post_table_cte(types: str = KNOWN_TYPES_SQL, applies: str = "u.{col}_pos > r.created_position",
                   src: str = "pending", name: str = "post_table") -> str:
    """CTEs ending in ``name``: the projected post table for ``types`` from events in ``src``."""
    def latest(col: str, event_types: str, value: str) -> str:
        return (f"{name}_{col} AS (SELECT post_id, arg_max_null({value}, position) AS val, "
                f"max(position) AS pos FROM {src} WHERE type IN ({event_types}) AND type IN ({types}) "
                f"GROUP BY post_id)")

    def pick(col: str) -> str:
        cond = applies.format(col=col).replace(f"u.{col}_pos", f"{name}_{col}.pos")
        return f"CASE WHEN {cond} THEN {name}_{col}.val ELSE r.{col} END AS {col}"

    joins = "\n".join(f"  LEFT JOIN {name}_{c} ON {name}_{c}.post_id = r.post_id"
                      for c in ("description", "status", "publish_at", "deleted_at"))
    return f"""
{name}_rows AS (
  SELECT post_id, created_position, account_id, status, share_of, created_at, description, publish_at, deleted_at
  FROM post_snapshot
  UNION ALL
  SELECT post_id, position, account_id, status, share_of, created_at, NULL, NULL, NULL
  FROM {src} WHERE type IN ('post_created', 'post_share_created') AND type IN ({types})
),
{latest('description', "'post_description_edited'", "translate(description, '''\\', '^^')")},
{latest('status', "'post_status_changed_to_publish', 'post_status_changed_to_draft'", "status")},
{latest('publish_at', "'publish_time_edited'", "publish_time")},
{latest('deleted_at', "'post_deleted'", "created_at")},
{name} AS (
  SELECT r.post_id, r.created_position, r.account_id, r.share_of, r.created_at,
    {pick('description')}, {pick('status')}, {pick('publish_at')}, {pick('deleted_at')}
  FROM {name}_rows r
{joins}
)"""


def post_tag_table_cte(types: str = KNOWN_TYPES_SQL, applies: str = "d.pos > r.created_position",
                       src: str = "pending", name: str = "post_tag_table") -> str:
    """CTEs ending in ``name``: the projected link table from events in ``src``."""
    return f"""
{name}_rows AS (
  SELECT post_id, tag_id, created_position, deleted_at FROM post_tag_snapshot
  UNION ALL
  SELECT post_id, tag_id, position, NULL FROM {src} WHERE type = 'tag_associated' AND type IN ({types})
),
{name}_removals AS (
  SELECT post_id, tag_id, arg_max_null(created_at, position) AS val, max(position) AS pos
  FROM {src} WHERE type = 'tag_dissociated' AND type IN ({types}) GROUP BY post_id, tag_id
),
{name} AS (
  SELECT r.post_id, r.tag_id, r.created_position,
    CASE WHEN {applies} THEN d.val ELSE r.deleted_at END AS deleted_at
  FROM {name}_rows r LEFT JOIN {name}_removals d ON r.post_id = d.post_id AND r.tag_id = d.tag_id
)"""


POST_SELECT = ("SELECT post_id, created_position, account_id, status, share_of, created_at, description, "
               "publish_at, deleted_at FROM post_table")
