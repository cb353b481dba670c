"""Erasure of an author: find every event about them or their posts, readable or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.payload import decode_payload, is_json_object, payload_struct
from eventfold.session import stored


def _letters(data: Column) -> Column:
    """Bytes as text with one character per byte, whatever their encoding."""
    return F.decode(data, "ISO-8859-1")


def posts_of(posts: DataFrame, account_id: str) -> DataFrame:
    """The ids of an author's posts."""
    return posts.where((F.col("account_id") == account_id) & F.col("post_id").isNotNull()).select("post_id").distinct()


def without_author(events: DataFrame, erased: DataFrame, account_id: str) -> DataFrame:
    """The events that name neither the author nor one of the ``erased`` posts; rows stay as they are.

    In payloads that can't be read as an event's fields, an id counts as named if it
    stands in double quotes.  Their quoted strings are cut out and joined with the ids, so
    any number of ids is looked for at once.
    """
    columns = events.columns
    text = F.struct(decode_payload("data").alias("text"))
    read = events.select(*columns, F.inline(F.array(text)))
    read = read.select(*columns, F.inline(F.array(F.struct(payload_struct("text")["data"].alias("fields"), is_json_object("text").alias("object")))))
    readable = F.coalesce(F.col("object") & F.col("fields").isNotNull(), F.lit(False))
    named = read.where(readable).select(*columns, F.col("fields.account_id").alias("_account"), F.col("fields.post_id").alias("_post"))
    kept = (named.where(~F.col("_account").eqNullSafe(F.lit(account_id)))
            .join(erased.select(F.col("post_id").alias("_post")), "_post", "left_anti").select(columns))

    unreadable = stored(read.where(~readable).select(columns), "unreadable-events")
    spark = events.sparkSession
    ids = erased.select("post_id").union(spark.range(1).select(F.lit(account_id)))
    ids = ids.select(_letters(F.encode("post_id", "UTF-8")).alias("quoted")).distinct()
    parts = F.split(_letters(F.col("data")), '"')
    quoted = unreadable.select("data").distinct().select("data", F.explode(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))).alias("quoted"))
    naming = quoted.join(ids, "quoted", "left_semi").select("data").distinct()
    return kept.unionByName(unreadable.join(naming, "data", "left_anti").select(columns))
