"""Audits of the event log: flapping links and statuses, rejects by producer, rising tags, log compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.functions.payload import STRICT_QUOTES, decode_payload, sanitize_description, utc_date
from eventfold.operators.sequence import earlier_in_key
from eventfold.session import stored
from eventfold.operators.log import drop_redelivered
from eventfold.operators.sequence import rank_within_key

STATUS_TYPES = (C.POST_STATUS_CHANGED_TO_PUBLISH, C.POST_STATUS_CHANGED_TO_DRAFT)
BASELINE_DAYS = 7


def link_churn(snapshot: DataFrame, valid: DataFrame, links: DataFrame) -> DataFrame:
    """How often each post-tag link was added and removed, and whether it is active now.

    A removal before the snapshot left the same ``deleted_at`` on all rows it hit, so
    distinct times count removals there.
    """
    pair = ["post_id", "tag_id"]
    no, yes, off = F.lit(0), F.lit(1), F.lit(False)
    added = links.select(*pair, yes.alias("added"), no.alias("removed"), F.col("deleted_at").isNull().alias("live"))
    earlier = snapshot.where("deleted_at is not null").select(*pair, "deleted_at").distinct()
    pending = valid.where(F.col("type") == C.TAG_DISSOCIATED).select(*pair, "position").distinct()
    rows = added
    for removals in (earlier, pending):
        rows = rows.unionByName(removals.select(*pair, no.alias("added"), yes.alias("removed"), off.alias("live")))
    return rows.dropna(subset=pair).groupBy(*pair).agg(
        F.sum("added").alias("additions"), F.sum("removed").alias("removals"), F.max("live").alias("active"))


def status_flips(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """Pending status changes that turn a draft into a published post or back, numbered per post.

    A post's status is what the last create or status change before an event gave it, so
    each event is compared with its predecessor among those.
    """
    stored = snapshot.select(F.col("created_position").alias("position"), "post_id", "status", F.lit(True).alias("creates"))
    changes = valid.where(F.col("type").isin([*C.POST_INSERT_TYPES, *STATUS_TYPES])).select(
        "position", "post_id", "status", F.col("type").isin(list(C.POST_INSERT_TYPES)).alias("creates"))
    writes = stored.unionByName(changes).where("post_id is not null").dropDuplicates(["position"])
    created = writes.where("creates").groupBy("post_id").agg(F.min("position").alias("first"))
    writes = writes.join(created, "post_id").where("position >= first").drop("first")
    previous = writes.select(F.col("position").alias("previous_position"), F.col("status").alias("previous_status"))
    flips = (rank_within_key(writes, "post_id").where("not creates").drop("seq").join(previous, "previous_position")
             .where("(previous_status = 'draft' and status = 'publish') or (previous_status = 'publish' and status = 'draft')")
             .select("position", "post_id", "previous_status", "status"))
    return rank_within_key(flips, "post_id").select(
        "position", "post_id", "previous_status", "status", F.col("seq").alias("flip"))


def rejects_by_producer(parsed: DataFrame) -> DataFrame:
    """Rejected positions per reason and producing app (``client`` in the payload).

    ``parsed`` holds parsed events with their ``data`` bytes.
    """
    rejected = parsed.where("reason is not null").dropDuplicates(["position"])
    payload = F.from_json(decode_payload("data"), "data struct<client: string>", STRICT_QUOTES)
    client = F.when(F.col("_utf8") & ~F.col("_malformed"), payload["data"]["client"])
    return rejected.select("reason", client.alias("client")).groupBy("reason", "client").agg(F.count("*").alias("events"))


def trending_tags(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each day whose additions rise most above their mean of the seven days before."""
    added = valid.where((F.col("type") == C.TAG_ASSOCIATED) & F.col("created_at").isNotNull())
    daily = (added.select("position", "tag_id", utc_date("created_at").alias("day")).dropDuplicates(["position"])
             .groupBy("tag_id", "day").agg(F.count("*").alias("additions")))
    week = Window.partitionBy("tag_id").orderBy(F.unix_date("day")).rangeBetween(-BASELINE_DAYS, -1)
    before = daily.withColumn("before", F.coalesce(F.sum("additions").over(week), F.lit(0)))
    # Ordered by the rise in sevenths, a whole number, so that equal rises tie exactly.
    best = Window.partitionBy("day").orderBy(F.desc(BASELINE_DAYS * F.col("additions") - F.col("before")), "tag_id")
    baseline = F.col("before") / BASELINE_DAYS
    return before.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "day", "rank", "tag_id", "additions", baseline.alias("baseline"), (F.col("additions") - baseline).alias("rise"))


def compact_log(events: DataFrame, pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The envelopes that still shape the current tables: pending inserts and applied updates, once each."""
    inserts = pending.where(F.col("type").isin([*C.POST_INSERT_TYPES, *C.LINK_INSERT_TYPES])).select("position")
    kept = inserts.union(outcomes.where("outcome = 'applied'").select("position"))
    return drop_redelivered(events.join(kept, "position", "left_semi"))


def edited_after_share(posts: DataFrame, valid: DataFrame) -> DataFrame:
    """Shares whose shared post has another description now than when it was shared.

    ``posts`` is the stored table and ``valid`` holds the accepted events since.  A share
    refers to the newest row of the shared post at that time.
    """
    edit = F.when(F.col("type") == C.POST_DESCRIPTION_EDITED, F.struct("position", sanitize_description(F.col("description")).alias("text")))
    row = F.struct("position", F.lit(None).cast("string").alias("text"))
    events = valid.where(F.col("type").isin(C.POST_DESCRIPTION_EDITED, *C.POST_INSERT_TYPES)).dropDuplicates(["position"])
    made = F.when(F.col("type") != C.POST_DESCRIPTION_EDITED, row)
    changes = events.select("position", "post_id", edit.alias("edit"), made.alias("row"), edit.isNotNull().cast("long").alias("edits"))
    old = posts.where("post_id is not null").select(
        F.col("created_position").alias("position"), "post_id", F.struct(F.col("created_position").alias("position"), F.col("description").alias("text")).alias("row"))
    shares = events.where((F.col("type") == C.POST_SHARE_CREATED) & F.col("share_of").isNotNull()).select(
        "position", F.col("share_of").alias("post_id"), F.struct("post_id", "account_id").alias("share"))
    rows = stored(changes.unionByName(old, True).unionByName(shares, True), "shares-and-edits")
    then = earlier_in_key(rows, ["post_id"], {"row_then": ("max", "row"), "edit_then": ("max", "edit"), "edits_then": ("sum", "edits")})
    now = stored(rows.groupBy("post_id").agg(F.max("edit").alias("edit_now"), F.sum("edits").alias("edits_now")), "latest-edits")
    shared = then.where("share is not null and row_then is not null").join(now, "post_id")

    def text(last_edit: str) -> Column:
        return F.when(F.col(last_edit)["position"] > F.col("row_then")["position"], F.col(last_edit)["text"]).otherwise(F.col("row_then")["text"])

    return shared.select("position", "share.*", F.col("post_id").alias("share_of"), text("edit_then").alias("description_then"),
                         text("edit_now").alias("description_now"), (F.coalesce("edits_now", F.lit(0)) - F.col("edits_then")).alias("edits")
                         ).where("not description_then <=> description_now")
