"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.session import materialize


def _hang(edges: DataFrame, keep: Column) -> DataFrame:
    """Tie the kept neighbours of every node, and the node itself, to the smallest among them.

    The minimum is pre-aggregated before the shuffle and joined back, so a
    node with very many neighbours is never gathered in one task."""
    least = edges.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    tied = edges.where(keep).join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
    return tied.union(least.select("x", F.col("m").alias("y"))).where("x != y").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with ``component``, the smallest node it can reach.

    ``links`` has two columns of node ids; direction, repeats and loops do
    not matter.  Nodes without a link are not returned.  Every round is
    written to the shared checkpoint folder, so a lost executor costs one
    round at most.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where("x != y").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        edges = materialize(_hang(_hang(both, F.expr("y > x")), F.expr("y < x")))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return nodes.union(edges.select(F.col("y").alias("node"), F.col("y").alias("component")).distinct())
