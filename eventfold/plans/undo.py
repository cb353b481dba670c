"""Take back the events that one release of an app sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.functions.payload import STRICT_QUOTES, decode_payload
from eventfold.sources.tables import POST_COLUMNS

REMOVE, REVERT = "remove", "revert"


def with_release(parsed: DataFrame) -> DataFrame:
    """Add ``client`` and ``client_version``, the sending app and its version, from the payload's ``data``."""
    sent = F.from_json(decode_payload("data"), "data struct<client: string, client_version: string>", STRICT_QUOTES)["data"]
    return parsed.select("*", sent["client"].alias("client"), sent["client_version"].alias("client_version"))


def busiest_release(events: DataFrame) -> tuple[str, str] | None:
    """The app and version that sent the most events."""
    counts = events.where("client is not null and client_version is not null").groupBy("client", "client_version").agg(F.count_distinct("position").alias("n"))
    row = counts.orderBy(F.desc("n"), "client", "client_version").first()
    return (row.client, row.client_version) if row else None


def sent_by(release: tuple[str, str] | None) -> Column:
    """Whether an event comes from ``release``; never NULL."""
    if release is None:
        return F.lit(False)
    return F.col("client").eqNullSafe(F.lit(release[0])) & F.col("client_version").eqNullSafe(F.lit(release[1]))


def corrections(current: DataFrame, corrected: DataFrame) -> DataFrame:
    """The rows of ``current`` to remove or revert, with the values that they should have."""
    values = [c for c in POST_COLUMNS if c != "created_position"]
    rows = current.select("created_position", F.struct(*values).alias("now")).join(
        corrected.select("created_position", F.struct(*values).alias("then")), "created_position", "left")
    action = F.when(F.col("then").isNull(), REMOVE).otherwise(REVERT)
    return rows.where(~F.col("now").eqNullSafe(F.col("then"))).select("created_position", action.alias("action"), "then.*")
