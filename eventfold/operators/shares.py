"""Share chains: resolve each share to the original post it ultimately spreads.

Resolution is pointer doubling: every unresolved post keeps a pointer and the
number of steps it covers; each round it jumps to its target's pointer, so the
covered distance doubles and the number of rounds is logarithmic in the longest
chain.  Each round joins the unresolved posts to one row per post (a many-to-one
join that adaptive execution splits for a heavily shared post) and writes a
checkpoint, so lineage stays one round deep and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.session import stored

ROOTED = "rooted"
DANGLING = "dangling"
CYCLE = "cycle"


def share_roots(nodes: DataFrame) -> DataFrame:
    """Resolve (post_id, parent) pairs, one row per post_id, through chains of parents.

    Output, for each post with a parent: post_id, root_post_id, depth (steps to
    the original post) and outcome: ``rooted`` when a post without parent is
    reached, ``dangling`` when a parent has no row, ``cycle`` when a post repeats.
    """
    nodes = stored(nodes, "share-nodes")
    info = nodes.select(F.col("post_id").alias("_node"), F.col("parent").isNull().alias("_is_root"))
    children = nodes.where(F.col("parent").isNotNull()).select("post_id", "parent")
    first = children.join(info, children["parent"] == info["_node"], "left")
    state = first.select(
        "post_id",
        F.col("parent").alias("target"),
        F.lit(1).alias("dist"),
        F.when(F.col("_node").isNull(), F.lit(DANGLING)).when(F.col("_is_root"), F.lit(ROOTED)).alias("outcome"),
        F.when(F.col("_is_root"), F.col("parent")).alias("root_post_id"),
        F.when(F.col("_is_root"), F.lit(1)).alias("depth"),
    ).checkpoint()
    unresolved = state.where(F.col("outcome").isNull()).count()
    while unresolved:
        lookup = state.select(
            F.col("post_id").alias("_u"), F.col("target").alias("_u_target"), F.col("dist").alias("_u_dist"),
            F.col("outcome").alias("_u_outcome"), F.col("root_post_id").alias("_u_root"),
            F.col("depth").alias("_u_depth"))
        open_ = state.where(F.col("outcome").isNull())
        stepped = open_.join(lookup, open_["target"] == lookup["_u"], "left").select(
            "post_id",
            F.coalesce("_u_target", "target").alias("target"),
            (F.col("dist") + F.coalesce("_u_dist", F.lit(0))).alias("dist"),
            F.col("_u_outcome").alias("outcome"),
            F.col("_u_root").alias("root_post_id"),
            F.when(F.col("_u_outcome") == ROOTED, F.col("dist") + F.col("_u_depth")).alias("depth"),
        )
        state = state.where(F.col("outcome").isNotNull()).unionByName(stepped).checkpoint()
        still = state.where(F.col("outcome").isNull()).count()
        if still == unresolved:
            break
        unresolved = still
    return state.select(
        "post_id",
        F.col("root_post_id"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce("outcome", F.lit(CYCLE)).alias("outcome"),
    )


def share_tree_sizes(roots: DataFrame) -> DataFrame:
    """Per original post: how many posts resolve to it and the deepest of them."""
    return (roots.where(F.col("outcome") == ROOTED).groupBy("root_post_id")
            .agg(F.count(F.lit(1)).alias("shares"), F.max("depth").cast("int").alias("max_depth")))
