"""A ladder of saved table states, so that the past stays readable after the checkpoint has moved on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.functions import catalog as C
from eventfold.operators.projection import accepted, fold_links, fold_posts, insert_rows, latest_updates, pending_events
from eventfold.session import stored
from eventfold.sources.tables import POST_SCHEMA, POST_TAG_SCHEMA, conform, write_table

TABLES = (("post", POST_SCHEMA, fold_posts), ("post_tag", POST_TAG_SCHEMA, fold_links))
# What changes each table: types that insert rows, groups of updates, and the key these name.
CHANGES = {"post": (C.POST_INSERT_TYPES, C.POST_UPDATE_GROUPS, ["post_id"]),
           "post_tag": (C.LINK_INSERT_TYPES, C.LINK_UPDATE_GROUPS, ["post_id", "tag_id"])}


def _row_updates(name: str, schema, table: DataFrame, valid: DataFrame, positions: list[int]) -> DataFrame:
    """Every row up to the last position, with the number of the first state it is ``in`` and its key's latest updates before each state."""
    inserts, groups, keys = CHANGES[name]

    def first_state(position: str):
        return sum((F.col(position) > p).cast("int") for p in positions).alias("in")

    rows = conform(table, schema).select("*", F.lit(0).alias("in")).unionByName(
        insert_rows(valid, inserts, schema).select("*", first_state("created_position")))
    latest = latest_updates(valid.select("*", first_state("position")), groups, [*keys, "in"])
    update = F.struct("in", *[F.struct(F.col(f"{g.column}_position").alias("p"), F.col(f"{g.column}_value").alias("v")).alias(g.column) for g in groups])
    updates = latest.groupBy(*keys).agg(F.collect_list(update).alias("updates"))
    return stored(rows.join(updates.hint("merge"), keys, "left"), "row-updates")


def _state(name: str, schema, rows: DataFrame, number: int) -> DataFrame:
    """The table in one state, from the rows and updates of all."""
    columns = {g.column for g in CHANGES[name][1]}
    past = rows.where(F.col("in") <= number).withColumn("updates", F.filter("updates", lambda u: u["in"] <= number))
    latest = past.select(*schema.names, *[F.array_max(F.col(f"updates.{c}")).alias(f"{c}_update") for c in columns])
    return latest.select(*[F.when(F.col(f"{c}_update.p") > F.col("created_position"), F.col(f"{c}_update.v")).otherwise(F.col(c)).alias(c)
                           if c in columns else c for c in schema.names])


class SavedStates:
    """States of post and post_tag under ``folder``, each in a folder named for its position."""

    def __init__(self, spark: SparkSession, folder: str, positions: list[int]):
        self.spark, self.folder, self.positions = spark, folder.rstrip("/"), sorted(positions)

    @classmethod
    def save(cls, folder: str, posts: DataFrame, links: DataFrame, valid: DataFrame, positions: list[int]) -> SavedStates:
        """Save the states at ``positions``; the first one is that of ``posts`` and ``links``.

        Rows and the accepted events that change them are brought together once for all states.
        """
        states = cls(valid.sparkSession, folder, positions)
        first, *later = states.positions
        valid = valid.where(F.col("position").between(first + 1, states.positions[-1]))
        for (name, schema, _), table in zip(TABLES, (posts, links)):
            write_table(table, states._path(name, first), schema)
            if later:
                rows = _row_updates(name, schema, table, valid, states.positions)
            for number, at in enumerate(later, 1):
                write_table(_state(name, schema, rows, number), states._path(name, at), schema)
        return states

    def _path(self, name: str, position: int) -> str:
        return f"{self.folder}/{name}/saved_at={position}"

    def _read(self, name: str, schema, position: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name, position))

    def at(self, events: DataFrame, position: int) -> tuple[DataFrame, DataFrame]:
        """post and post_tag right after ``position``, from the nearest state before it and the events since."""
        start = max((p for p in self.positions if p <= position), default=None)
        if start is None:
            raise ValueError(f"Nothing is saved at or before position {position}; the first state is at {self.positions[0]}.")
        valid = accepted(pending_events(events.where(F.col("position") <= position), start))
        posts, links = [fold(self._read(name, schema, start), valid) for name, schema, fold in TABLES]
        return posts, links

    def sizes(self) -> DataFrame:
        """Rows of both tables in every state, and how many of them are live, published and active."""
        def count(condition: str):
            return F.count(F.when(F.expr(condition), 1))

        posts, links = [self.spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, saved_at long")
                        .parquet(f"{self.folder}/{name}").groupBy(F.col("saved_at").alias("position")) for name, schema, _ in TABLES]
        posts = posts.agg(F.count("*").alias("posts"), count("deleted_at is null").alias("live_posts"),
                          count("deleted_at is null and status = 'publish'").alias("published_posts"))
        links = links.agg(F.count("*").alias("links"), count("deleted_at is null").alias("active_links"))
        every = self.spark.createDataFrame([(p,) for p in self.positions], "position long")
        return every.join(posts, "position", "left").join(links, "position", "left").na.fill(0)
