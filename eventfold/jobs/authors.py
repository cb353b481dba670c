"""Jobs on authors and their subjects: influence, retention, related tags and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.jobs.reports import SEARCH_DOCUMENTS_SQL, search_documents
from eventfold.jobs.sql_fragments import PARSED_EVENTS_CTE, post_table_cte
from eventfold.jobs.tableset import TableSet
from eventfold.operators import projection as P
from eventfold.plans import authors as A
from eventfold.plans import related as R
from eventfold.plans.erasure import posts_of, without_author
from eventfold.plans.history_table import ingest_event_history
from eventfold.plans.replay import POST, POST_TAG, REJECTS, dead_letters, replay
from eventfold.plans.reports import account_post_counts
from eventfold.session import scratch_dir, stored
from eventfold.sources.envelope import read_events
from eventfold.sources.tables import read_post_tags, read_posts


def _current_posts(t: TableSet) -> DataFrame:
    return stored(P.project_posts(t.posts, t.events, t.last_position), "current-posts")


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank authors by how widely others share their posts; shares by influential authors weigh more."""
    return A.author_influence(_current_posts(TableSet(spark, tables_dir)))


def author_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of authors by their first post, and how many still post in each later month."""
    return A.author_retention(_current_posts(TableSet(spark, tables_dir)))


def related_tags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each tag, the tags most closely tied to it across current and archived posts."""
    archive = spark.read.parquet(TableSet(spark, tables_dir).path("post_archive"))
    return R.related_tags(search_documents(spark, tables_dir).select("tags").union(archive.select("tags")), k)


def erase_author(spark: SparkSession, tables_dir: str, account_id: str | None = None) -> DataFrame:
    """Erase an author, by default the one with the most posts; returns the events that remain.

    Writes the remaining log, the history and the quarantine made from it, and post and
    post_tag without the author's posts and their links.
    """
    t = TableSet(spark, tables_dir)
    folder = scratch_dir(spark, "erase_author")
    paths = replay(t.events, t.posts, t.links, t.last_position, f"{folder}/before", outputs=(POST, POST_TAG))
    posts, links = read_posts(spark, paths[POST]), read_post_tags(spark, paths[POST_TAG])
    if account_id is None:
        first = account_post_counts(posts).where("account_id is not null").orderBy(F.desc("posts"), "account_id").first()
        if first is None:
            return t.events
        account_id = first.account_id
    erased = stored(posts_of(posts, account_id), "erased-posts")
    without_author(t.events, erased, account_id).write.parquet(f"{folder}/post_events")
    remaining = read_events(spark, f"{folder}/post_events")
    others = posts.where(~F.col("account_id").eqNullSafe(F.lit(account_id)))
    others.join(erased, "post_id", "left_anti").select(posts.columns).write.parquet(f"{folder}/{POST}")
    links.join(erased, "post_id", "left_anti").select(links.columns).write.parquet(f"{folder}/{POST_TAG}")
    ingest_event_history(spark, remaining, f"{folder}/history")
    dead_letters(remaining).write.parquet(f"{folder}/{REJECTS}")
    return remaining


AUTHOR_RETENTION_SQL = f"""WITH {PARSED_EVENTS_CTE},{post_table_cte()},
months AS (SELECT DISTINCT account_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM post_table
           WHERE account_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (SELECT account_id, min(month) AS cohort_month FROM months GROUP BY account_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_authors FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS active_authors,
       cohort_authors, count(*) / cohort_authors AS retention
FROM months JOIN cohorts USING (account_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_authors"""

RELATED_TAGS_SQL = f"""WITH documents_now AS ({SEARCH_DOCUMENTS_SQL}),
posts_tags AS (SELECT row_number() OVER () AS post, tags FROM (SELECT tags FROM documents_now UNION ALL SELECT tags FROM post_archive)),
pairs AS (SELECT DISTINCT post, tag_id FROM (SELECT post, unnest(tags) AS tag_id FROM posts_tags) WHERE tag_id IS NOT NULL),
totals AS (SELECT tag_id, count(*) AS total FROM pairs GROUP BY tag_id),
joint AS (SELECT a.tag_id, b.tag_id AS related_tag_id, count(*) AS posts FROM pairs a JOIN pairs b ON a.post = b.post AND a.tag_id <> b.tag_id
          GROUP BY ALL HAVING count(*) >= 2),
ranked AS (SELECT j.*, j.posts / (a.total + b.total - j.posts) AS similarity FROM joint j JOIN totals a ON a.tag_id = j.tag_id
           JOIN totals b ON b.tag_id = j.related_tag_id)
SELECT tag_id, CAST(row_number() OVER (PARTITION BY tag_id ORDER BY similarity DESC, related_tag_id) AS INTEGER) AS rank,
       related_tag_id, posts, similarity
FROM ranked QUALIFY rank <= 5"""
