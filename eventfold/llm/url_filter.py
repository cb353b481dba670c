"""Judge every capture of a URL by the list entries that were active when it was fetched.

A list changes over time: dated entries add patterns and remove them again.  Each
addition becomes the interval during which it held, up to the next entry of the same
pattern, and captures are matched with the intervals that contain their fetch time.

A pattern is a domain (``example.com``, which covers its subdomains) or a domain with a
path (``example.com/shop``, which covers that path and what lies under it, on exactly
that host).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.session import stored

_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
_PATH = r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*/([^?#]*)"


def list_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, valid_from, valid_to) of each addition; ``valid_to`` is null while it holds.

    ``entries`` has (pattern, listed, effective_at): ``listed`` is true for an addition
    and false for a removal.  At equal times the addition wins.  Incomplete and repeated
    entries have no effect of their own.
    """
    clean = (entries.select(F.regexp_replace(F.lower(F.trim("pattern")), r"[./]+$", "").alias("pattern"), "listed", "effective_at")
             .where("pattern != '' and listed is not null and effective_at is not null").distinct())
    later = Window.partitionBy("pattern").orderBy("effective_at", "listed")
    return (clean.withColumn("valid_to", F.lead("effective_at").over(later))
            .where("listed and (valid_to is null or valid_to > effective_at)")
            .select("pattern", F.col("effective_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL; none for text that is not an absolute URL."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda s: s != "")
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(steps)), lambda i: i > 0),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``matched`` (sorted patterns that were active) to every capture.

    Captures without a usable URL or fetch time match nothing.  Equal captures are
    judged once.  Columns named ``blocked`` and ``matched`` are replaced.
    """
    intervals = stored(list_intervals(entries), "list-intervals")
    held = captures.select(F.struct("*").alias("capture"), F.col(url).alias("asked_url"), F.col(fetched_at).alias("asked_at"))
    asked = captures.select(F.col(url).alias("asked_url"), F.col(fetched_at).alias("asked_at")).where(
        "asked_url is not null and asked_at is not null").distinct()
    keyed = asked.select("asked_url", "asked_at", F.explode(url_patterns(F.col("asked_url"))).alias("pattern"))
    active = (F.col("asked_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("asked_at") < F.col("valid_to")))
    hits = stored(keyed.join(intervals, "pattern").where(active).groupBy("asked_url", "asked_at")
                  .agg(F.sort_array(F.collect_set("pattern")).alias("matched")), "list-matches")
    kept = [F.col("capture").getField(c).alias(c) for c in captures.columns if c.lower() not in ("blocked", "matched")]
    return held.join(hits, ["asked_url", "asked_at"], "left").select(
        *kept, F.col("matched").isNotNull().alias("blocked"),
        F.coalesce("matched", F.array().cast("array<string>")).alias("matched"))
