"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import checkpointed


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest of them: the larger
    neighbours (large star) or the node with its smaller ones (small star)."""
    if small:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Smallest per node is reduced before the shuffle; a node with very many
    # neighbours is then split by the skew handling of the join.
    least = near.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
    joined = near.join(least, "high")
    if small:
        return joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low")).filter("high <> low").distinct()
    return joined.filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``):
    the smallest node that can be reached, itself included.

    Direction, repeats and order of edges don't matter; edges with a null end
    are left out, and an edge from a node to itself makes it a component.  The
    number of steps grows with the logarithm of the longest path.
    """
    edges = checkpointed(edges.filter("a is not null and b is not null").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    alone = edges.select(F.explode(F.array("high", "low")).alias("node"))
    stars, before = edges.filter("high <> low"), None
    while True:
        stars = checkpointed(_star(_star(stars, small=False), small=True))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return alone.distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
