"""The projection fold: pending events applied to the post and post_tag tables.

Rule (for each stored or inserted row and each mutable column): take the pending
update of that column's group with the same key and the highest position.  If it
*applies* the column takes its value, otherwise the row keeps what it has.  Only
the latest update matters: if it does not apply, no earlier one would.

* ``order="log"``: it applies when its position is above the row's
  ``created_position`` -- the result of applying events one at a time in log order.
* ``order="batch"``: events are cut into replay batches ``floor(position / n)``
  and each batch applies its inserts before its updates, so it applies when its
  batch is at least the batch of the row's ``created_position``.

Plan shape: updates are reduced to one row per key with a partial (map-side)
aggregate, so a hot key costs one row per map task in the shuffle; the reduced
updates are then left-joined to the rows.  Max-by-position is commutative,
associative and idempotent, so redelivered copies, late arrivals and any cut
into micro-batches give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import sanitize_description
from eventfold.operators.parse import parse_payloads
from eventfold.operators.quality import with_reason
from eventfold.sources.tables import POST_COLUMNS, POST_SCHEMA, POST_TAG_COLUMNS, POST_TAG_SCHEMA, conform

LOG_ORDER = "log"
BATCH_ORDER = "batch"
DEFAULT_BATCH_SIZE = 500


def pending_events(events: DataFrame, after: int | None, types: tuple[str, ...] = C.KNOWN_TYPES,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events of ``types`` above position ``after`` (all when None), with ``reason``.

    Both predicates are literals on envelope columns, so they reach the Parquet
    scan.  Redelivered copies are *not* removed here: update folds are idempotent,
    and inserts are deduplicated by position where rows are made.
    """
    scoped = events.where(F.col("type").isin(list(types)))
    if after is not None:
        scoped = scoped.where(F.col("position") > F.lit(after))
    return with_reason(parse_payloads(scoped, keep=keep), types)


def accepted(parsed: DataFrame) -> DataFrame:
    """Events validation accepts."""
    return parsed.where(F.col("reason").isNull())


def _update_value(group: C.UpdateGroup) -> Column:
    value = F.col(group.source)
    return sanitize_description(value) if group.sanitize else value


def latest_updates(events: DataFrame, groups: tuple[C.UpdateGroup, ...], keys: list[str]) -> DataFrame:
    """One row per key: for each group, the (position, value) of its latest update.

    Output columns: keys, then ``<column>_position`` and ``<column>_value`` per group.
    Rows whose key has a NULL part never match a row, so they are left out.
    """
    types = [t for g in groups for t in g.types]
    scoped = events.where(F.col("type").isin(types))
    for key in keys:
        scoped = scoped.where(F.col(key).isNotNull())
    aggs = [F.max(F.when(F.col("type").isin(list(g.types)),
                         F.struct(F.col("position").alias("p"), _update_value(g).alias("v")))).alias(g.column)
            for g in groups]
    reduced = scoped.groupBy(*keys).agg(*aggs)
    return reduced.select(*keys, *[c for g in groups for c in (
        F.col(f"{g.column}.p").alias(f"{g.column}_position"), F.col(f"{g.column}.v").alias(f"{g.column}_value"))])


def _applies(update_position: Column, created_position: Column, order: str, batch_size: int) -> Column:
    if order == LOG_ORDER:
        return update_position > created_position
    if order == BATCH_ORDER:
        n = F.lit(batch_size)
        return F.floor(update_position / n) >= F.floor(created_position / n)
    raise ValueError(f"order must be '{LOG_ORDER}' or '{BATCH_ORDER}', not {order!r}")


def apply_updates(rows: DataFrame, latest: DataFrame, groups: tuple[C.UpdateGroup, ...], keys: list[str],
                  columns: list[str], order: str = LOG_ORDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Left-join reduced updates to rows and set each column whose latest update applies.

    A broadcast would leave each task all rows that one earlier task read, so both sides are
    dealt out by key.
    """
    joined = rows.join(latest.hint("merge"), keys, "left")
    by_column = {g.column: g for g in groups}
    out = []
    for name in columns:
        g = by_column.get(name)
        if g is None:
            out.append(F.col(name))
            continue
        pos = F.col(f"{name}_position")
        applies = _applies(pos, F.col("created_position"), order, batch_size)
        out.append(F.when(pos.isNotNull() & applies, F.col(f"{name}_value")).otherwise(F.col(name)).alias(name))
    return joined.select(*out)


def insert_rows(events: DataFrame, types: tuple[str, ...], schema, unique: bool = False) -> DataFrame:
    """One table row per insert event of ``types``, redelivered copies removed.

    Copies of a position are identical, so ``dropDuplicates`` keeps any one;
    ``created_position`` is the event's position.  ``unique`` says the events are
    already one per position, which skips that shuffle.
    """
    inserts = events.where(F.col("type").isin(list(types))).withColumnRenamed("position", "created_position")
    fields = [f.name for f in schema.fields]
    inserts = inserts.select(*[c for c in inserts.columns if c in fields])
    return conform(inserts if unique else inserts.dropDuplicates(["created_position"]), schema)


def union_post_inserts(events: DataFrame) -> DataFrame:
    """New posts and shares as one insert set aligned by column name."""
    cols = ["post_id", "created_position", "account_id", "status", "share_of", "created_at"]
    return insert_rows(events, C.POST_INSERT_TYPES, POST_SCHEMA).select(*cols)


def fold_posts(posts: DataFrame, valid: DataFrame, types: tuple[str, ...] = C.KNOWN_TYPES,
               order: str = LOG_ORDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Stored rows plus inserted rows, with accepted parsed events folded in."""
    groups = C.restrict_groups(C.POST_UPDATE_GROUPS, types)
    valid = valid.where(F.col("type").isin(list(types)))
    rows = conform(posts, POST_SCHEMA).unionByName(insert_rows(valid, C.POST_INSERT_TYPES, POST_SCHEMA))
    if not groups:
        return rows
    latest = latest_updates(valid, groups, ["post_id"])
    return apply_updates(rows, latest, groups, ["post_id"], POST_COLUMNS, order, batch_size)


def fold_links(links: DataFrame, valid: DataFrame, types: tuple[str, ...] = C.KNOWN_TYPES,
               order: str = LOG_ORDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Stored links plus one per tag addition, with accepted removals folded in."""
    tag_types = tuple(t for t in types if t in C.TAG_TYPES)
    groups = C.restrict_groups(C.LINK_UPDATE_GROUPS, tag_types)
    valid = valid.where(F.col("type").isin(list(tag_types)))
    rows = conform(links, POST_TAG_SCHEMA).unionByName(insert_rows(valid, C.LINK_INSERT_TYPES, POST_TAG_SCHEMA))
    if not groups:
        return rows
    latest = latest_updates(valid, groups, ["post_id", "tag_id"])
    return apply_updates(rows, latest, groups, ["post_id", "tag_id"], POST_TAG_COLUMNS, order, batch_size)


def project_posts(posts: DataFrame, events: DataFrame, after: int, types: tuple[str, ...] = C.KNOWN_TYPES,
                  order: str = LOG_ORDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Current post table: stored rows plus inserted rows, with pending updates folded in.

    ``events`` are raw envelopes; only accepted events of ``types`` above ``after``
    take part.  Rows are never removed; a repeated create adds another row.
    """
    return fold_posts(posts, accepted(pending_events(events, after, types)), types, order, batch_size)


def project_post_tags(links: DataFrame, events: DataFrame, after: int, types: tuple[str, ...] = C.KNOWN_TYPES,
                      order: str = LOG_ORDER, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Current link table: stored links plus one per tag addition, removals folded in.

    A removal sets ``deleted_at`` on every row of its (post_id, tag_id) it applies
    to; rows with a NULL part in the key never match; removals never drop rows.
    """
    tag_types = tuple(t for t in types if t in C.TAG_TYPES)
    return fold_links(links, accepted(pending_events(events, after, tag_types)), types, order, batch_size)


def update_only(posts: DataFrame, events: DataFrame, after: int, types: tuple[str, ...]) -> DataFrame:
    """Stored rows with the pending updates of ``types`` folded in; nothing is inserted.

    Stored rows precede every pending event, so the latest update of each group
    always applies to every row with its key, deleted or not.
    """
    valid = accepted(pending_events(events, after, types))
    groups = C.restrict_groups(C.POST_UPDATE_GROUPS, types)
    latest = latest_updates(valid, groups, ["post_id"])
    return apply_updates(conform(posts, POST_SCHEMA), latest, groups, ["post_id"], POST_COLUMNS)


def insert_only(table: DataFrame, events: DataFrame, after: int, types: tuple[str, ...], schema) -> DataFrame:
    """The new rows that insert events of ``types`` above ``after`` add to a table."""
    valid = accepted(pending_events(events, after, types))
    return insert_rows(valid, types, schema)


def latest_per_key(events: DataFrame, after: int, event_type: str = C.POST_DESCRIPTION_EDITED) -> DataFrame:
    """Each post's latest pending event of one type: post_id, position, description, updated_at.

    A top-1-per-key computed as a grouped max over (position, payload), which
    aggregates partially before the shuffle instead of sorting a hot key's whole
    history in one task.
    """
    valid = accepted(pending_events(events, after, (event_type,)))
    best = (valid.where(F.col("post_id").isNotNull()).groupBy("post_id")
            .agg(F.max(F.struct("position", "description", F.col("created_at").alias("updated_at"))).alias("m")))
    return best.select("post_id", "m.position", "m.description", "m.updated_at")


def max_position_per_key(events: DataFrame, after: int, event_type: str = C.POST_DESCRIPTION_EDITED) -> DataFrame:
    """Highest pending position of one event type per post (a hash aggregate on longs)."""
    valid = accepted(pending_events(events, after, (event_type,)))
    return (valid.where(F.col("post_id").isNotNull()).groupBy("post_id")
            .agg(F.max("position").alias("max_position")))
