"""Reports over the projected tables and the pending events.

Grouped aggregates reduce a hot post, account or tag map-side before any shuffle.
Where single events or rows join a one-row-per-key summary, the summary is stored
first, so that adaptive execution can split a hot key on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import utc_date
from eventfold.operators.sequence import rank_within_key
from eventfold.session import stored

DRAFT = "draft"
PUBLISH = "publish"


def account_post_counts(posts: DataFrame) -> DataFrame:
    """Per non-NULL author: rows, live rows, live published rows and shares."""
    live = F.col("deleted_at").isNull()
    return (posts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(live, 1)).alias("live"),
        F.count(F.when(live & (F.col("status") == PUBLISH), 1)).alias("published"),
        F.count(F.when(F.col("share_of").isNotNull(), 1)).alias("shares")))


def repeated_creates(posts: DataFrame) -> DataFrame:
    """post_ids with two or more rows, with their first and last created_position."""
    return (posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_position").alias("first_created_position"),
        F.max("created_position").alias("last_created_position"))
        .where(F.col("rows") >= 2))


def _post_ids(posts: DataFrame) -> DataFrame:
    return stored(posts.where(F.col("post_id").isNotNull()).select("post_id").distinct(), "post-ids")


def dangling_shares(posts: DataFrame) -> DataFrame:
    """Shares whose shared post_id has no row (deleted posts count as existing)."""
    shares = posts.where(F.col("share_of").isNotNull()).select("created_position", "post_id", "share_of")
    targets = _post_ids(posts).withColumnRenamed("post_id", "share_of")
    return shares.join(targets, "share_of", "left_anti").select("created_position", "post_id", "share_of")


def orphan_tag_links(posts: DataFrame, links: DataFrame) -> DataFrame:
    """Active links whose post_id is NULL or has no post row."""
    active = links.where(F.col("deleted_at").isNull()).select("created_position", "post_id", "tag_id")
    return active.join(_post_ids(posts), "post_id", "left_anti").select("created_position", "post_id", "tag_id")


def tag_popularity(links: DataFrame) -> DataFrame:
    """Per non-NULL tag: all links, active links and distinct posts carrying it actively."""
    active = F.col("deleted_at").isNull()
    per_pair = (links.where(F.col("tag_id").isNotNull()).groupBy("tag_id", "post_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(active, 1)).alias("n_active")))
    return per_pair.groupBy("tag_id").agg(
        F.sum("n").alias("links"), F.sum("n_active").alias("active_links"),
        F.count(F.when((F.col("n_active") > 0) & F.col("post_id").isNotNull(), 1)).alias("active_posts"))


def publish_calendar(posts: DataFrame) -> DataFrame:
    """Per UTC date of publish_at: live scheduled posts and their distinct authors."""
    scheduled = posts.where(F.col("deleted_at").isNull() & F.col("publish_at").isNotNull())
    day = scheduled.select(utc_date("publish_at").alias("publish_date"), "account_id")
    per_account = day.groupBy("publish_date", "account_id").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("publish_date").agg(
        F.sum("n").alias("posts"), F.count("account_id").alias("accounts"))


def top_active_posts(pending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` post_ids named by the most pending events; ties by post_id code point.

    ``pending`` holds one row per position.  Counting aggregates map-side; the
    top-k keeps ``k`` rows per partition before the final merge.
    """
    counts = (pending.where(F.col("post_id").isNotNull()).groupBy("post_id")
              .agg(F.count(F.lit(1)).alias("events")))
    top = counts.orderBy(F.desc("events"), F.asc("post_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("events"), F.asc("post_id"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "post_id", "events")


def post_change_timeline(pending: DataFrame) -> DataFrame:
    """Each pending event with its rank among its post's events and the previous position."""
    keyed = pending.where(F.col("post_id").isNotNull()).select("post_id", "position", "type")
    return rank_within_key(keyed, "post_id").select("post_id", "position", "type", "seq", "previous_position")


UPDATE_AFTER_DELETE_TYPES = (C.POST_DESCRIPTION_EDITED, C.POST_STATUS_CHANGED_TO_PUBLISH,
                             C.POST_STATUS_CHANGED_TO_DRAFT, C.PUBLISH_TIME_EDITED)


def updates_after_delete(pending: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Pending edits, status changes and reschedules aimed at an already deleted post.

    A post counts as deleted if a stored row has deleted_at set, or a pending
    delete comes at a lower position.
    """
    deleted = (snapshot.where(F.col("deleted_at").isNotNull() & F.col("post_id").isNotNull())
               .select("post_id", F.lit(None).cast("long").alias("deleted_position")).distinct())
    pending_deletes = (pending.where(F.col("type") == C.POST_DELETED).groupBy("post_id")
                       .agg(F.min("position").alias("deleted_position")))
    first_delete = (deleted.unionByName(pending_deletes).groupBy("post_id")
                    .agg(F.min(F.coalesce("deleted_position", F.lit(-1).cast("long"))).alias("first_delete")))
    updates = pending.where(F.col("type").isin(list(UPDATE_AFTER_DELETE_TYPES))).select("position", "type", "post_id")
    return (updates.join(stored(first_delete, "first-deletes"), "post_id")
            .where(F.col("position") > F.col("first_delete"))
            .select("position", "type", "post_id"))


SUPERSEDED = "superseded"
APPLIED = "applied"
BEFORE_CREATE = "before_create"
NO_TARGET = "no_target"


def update_outcomes(pending: DataFrame, posts: DataFrame, links: DataFrame) -> DataFrame:
    """What became of each pending update: superseded, applied, before_create or no_target.

    Superseded: a later update of the same group and key exists.  Otherwise
    applied when a row with the key was created earlier, before_create when rows
    with the key exist but all later, no_target when none exists.
    """
    group = None
    for g in C.POST_UPDATE_GROUPS + C.LINK_UPDATE_GROUPS:
        label = ("link_" if g in C.LINK_UPDATE_GROUPS else "") + g.column
        cond = F.col("type").isin(list(g.types))
        group = F.when(cond, F.lit(label)) if group is None else group.when(cond, F.lit(label))
    is_link = F.col("type") == C.TAG_DISSOCIATED
    updates = (pending.where(F.col("type").isin(list(C.POST_UPDATE_TYPES) + [C.TAG_DISSOCIATED]))
               .select("position", "type", "post_id",
                       F.when(is_link, F.col("tag_id")).alias("tag_id"),
                       group.alias("_group"),
                       F.when(is_link, F.col("tag_id")).otherwise(F.lit("")).alias("_k2"),
                       F.when(is_link, F.lit("link")).otherwise(F.lit("post")).alias("_target")))
    latest = updates.groupBy("_group", "post_id", "_k2").agg(F.max("position").alias("_latest"))
    post_first = (posts.where(F.col("post_id").isNotNull()).groupBy("post_id")
                  .agg(F.min("created_position").alias("_first"))
                  .select(F.lit("post").alias("_target"), "post_id", F.lit("").alias("_k2"), "_first"))
    link_first = (links.where(F.col("post_id").isNotNull() & F.col("tag_id").isNotNull())
                  .groupBy("post_id", "tag_id").agg(F.min("created_position").alias("_first"))
                  .select(F.lit("link").alias("_target"), "post_id", F.col("tag_id").alias("_k2"), "_first"))
    targets = post_first.unionByName(link_first)
    joined = (updates.join(stored(latest, "latest-updates"), ["_group", "post_id", "_k2"])
              .join(stored(targets, "update-targets"), ["_target", "post_id", "_k2"], "left"))
    outcome = (F.when(F.col("position") < F.col("_latest"), F.lit(SUPERSEDED))
               .when(F.col("_first") < F.col("position"), F.lit(APPLIED))
               .when(F.col("_first").isNotNull(), F.lit(BEFORE_CREATE))
               .otherwise(F.lit(NO_TARGET)))
    return joined.select("position", "type", "post_id", "tag_id", outcome.alias("outcome"))


KNOWN_STATUSES = (DRAFT, PUBLISH)


def validate_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per stored post row and problem found before resuming."""
    counts = (snapshot.where(F.col("post_id").isNotNull()).groupBy("post_id")
              .agg(F.count(F.lit(1)).alias("_rows")))
    rows = snapshot.join(counts, "post_id", "left")
    problems = F.array(
        F.when(F.col("post_id").isNull(), F.lit("null_post_id")),
        F.when(F.col("_rows") >= 2, F.lit("repeated_post_id")),
        F.when(F.col("status").isNull() | ~F.col("status").isin(list(KNOWN_STATUSES)), F.lit("unknown_status")),
        F.when(F.col("account_id").isNull(), F.lit("null_account_id")),
        F.when(F.col("created_at").isNull(), F.lit("null_created_at")))
    return (rows.select("created_position", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")))


def account_activity_daily(pending: DataFrame, posts: DataFrame) -> DataFrame:
    """Per author, UTC day of the event's created_at and event type: pending events on their posts.

    A post's author is the account of its row with the highest created_position;
    events on posts without a row or author, or without a readable time, are left
    out.  ``pending`` holds one row per position.
    """
    latest = (posts.where(F.col("post_id").isNotNull()).groupBy("post_id")
              .agg(F.max(F.struct("created_position", "account_id")).alias("r"))
              .select("post_id", F.col("r.account_id").alias("account_id"))
              .where(F.col("account_id").isNotNull()))
    dated = (pending.where(F.col("created_at").isNotNull())
             .select("post_id", "type", utc_date("created_at").alias("activity_date")))
    per_post = dated.groupBy("post_id", "activity_date", "type").agg(F.count(F.lit(1)).alias("n"))
    return (per_post.join(latest, "post_id").groupBy("account_id", "activity_date", "type")
            .agg(F.sum("n").alias("events")))
