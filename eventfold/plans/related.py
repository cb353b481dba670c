"""Tags that are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfold.session import stored

MIN_POSTS = 2


def related_tags(tagged: DataFrame, k: int = 5) -> DataFrame:
    """(tag_id, rank, related_tag_id, posts, similarity): each tag's ``k`` most similar tags.

    ``tagged`` has one row per post with an array ``tags``.  Similarity is the number of
    posts with both tags over the number with at least one.  Tags that share fewer than
    ``MIN_POSTS`` posts are not related.  Posts with equal tags are counted as one set
    with a weight, and tags too rare to be related leave the sets before pairs are formed.
    """
    sets = (tagged.select(F.array_sort(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tags")).where("size(tags) > 0")
            .groupBy("tags").agg(F.count("*").alias("n")).select(F.xxhash64("tags").alias("key"), "tags", "n"))
    rows = stored(sets.select("key", "n", F.explode("tags").alias("tag_id")), "tag-sets")
    totals = stored(rows.groupBy("tag_id").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_POSTS), "tag-totals")
    kept = rows.join(totals, "tag_id")
    other = kept.select("key", F.col("tag_id").alias("related_tag_id"), F.col("total").alias("related_total"))
    pairs = (kept.join(other, "key").where("tag_id < related_tag_id").groupBy("tag_id", "related_tag_id", "total", "related_total")
             .agg(F.sum("n").alias("posts")).where(F.col("posts") >= MIN_POSTS))
    similar = stored(pairs.select("tag_id", "related_tag_id", "posts",
                                  (F.col("posts") / (F.col("total") + F.col("related_total") - F.col("posts"))).alias("similarity")), "tag-pairs")
    both = similar.union(similar.select(F.col("related_tag_id"), F.col("tag_id"), "posts", "similarity"))
    best = Window.partitionBy("tag_id").orderBy(F.desc("similarity"), "related_tag_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "tag_id", "rank", "related_tag_id", "posts", "similarity")
