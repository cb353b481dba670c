"""Reports on authors: how far others spread their posts, and how long they keep posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.functions.payload import utc_date
from eventfold.plans.documents import latest_rows
from eventfold.session import stored

FOLLOWED = 0.85
TOLERANCE = 1e-12
MAX_ROUNDS = 200


def share_links(posts: DataFrame) -> DataFrame:
    """(source, target, n): how often one author's posts share another author's."""
    rows = latest_rows(posts)
    shared = rows.select(F.col("post_id").alias("share_of"), F.col("account_id").alias("target"))
    return (rows.select("share_of", F.col("account_id").alias("source")).where("share_of is not null").join(shared, "share_of")
            .where("source != target").groupBy("source", "target").agg(F.count("*").alias("n")))


def _pass_on(state: DataFrame, weights: DataFrame, spread: float) -> DataFrame:
    """The state after one round; what was passed on in the round before is kept as ``before``.

    Nothing is broadcast, as that would send all authors through the driver in each round.
    """
    held = state.select(F.col("account_id").alias("source"), (F.col("passed") + spread).alias("influence"))
    passed = (weights.join(held.hint("merge"), "source").groupBy(F.col("target").alias("account_id"))
              .agg((FOLLOWED * F.sum(F.col("weight") * F.col("influence"))).alias("next")))
    return state.join(passed.hint("merge"), "account_id", "left").select(
        "account_id", "shares_received", F.coalesce("next", F.lit(0.0)).alias("passed"), F.col("passed").alias("before"))


def author_influence(posts: DataFrame) -> DataFrame:
    """(account_id, shares_received, influence) of every author.

    Each author passes ``FOLLOWED`` of their influence on to the authors they share, in
    proportion to the shares; the rest, and all that authors without shares would pass on,
    is spread evenly.  Influence sums to 1.  Each round is one join of links with authors,
    written out, and rounds end when the influence no longer changes.
    """
    links = stored(share_links(posts), "share-links")
    sent = links.groupBy("source").agg(F.sum("n").alias("sent"))
    weights = stored(links.join(sent, "source").select("source", "target", (F.col("n") / F.col("sent")).alias("weight")), "share-weights")
    received = links.groupBy(F.col("target").alias("account_id")).agg(F.sum("n").alias("shares_received"))
    authors = latest_rows(posts).select("account_id").where("account_id is not null").distinct().join(received, "account_id", "left")
    count = authors.count()
    state = stored(authors.select("account_id", F.coalesce("shares_received", F.lit(0).cast("long")).alias("shares_received"),
                                  F.lit(1 / max(1, count)).alias("passed")), "author-influence")
    spread = 0.0
    for _ in range(MAX_ROUNDS if count else 0):
        state = stored(_pass_on(state, weights, spread), "author-influence")
        total, change = state.agg(F.sum("passed"), F.sum(F.abs(F.col("passed") - F.col("before")))).first()
        spread = (1 - total) / count
        if change < TOLERANCE:
            break
    return state.select("account_id", "shares_received", (F.col("passed") + spread).alias("influence"))


def author_retention(posts: DataFrame) -> DataFrame:
    """Per month of authors' first posts and later month: how many of them post, and their share."""
    month = F.trunc(utc_date("created_at"), "month")
    active = posts.where("account_id is not null and created_at is not null").select("account_id", month.alias("month")).distinct()
    first = active.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "account_id").groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("active_authors")))
    # All authors of a cohort post in its own month.
    whole = F.max(F.when(F.col("months_later") == 0, F.col("active_authors"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_authors", whole).withColumn("retention", F.col("active_authors") / F.col("cohort_authors"))
