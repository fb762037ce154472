"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops
    do not matter, and an edge with a null end is ignored. Each round points
    every node at the smallest neighbour it knows (large star, then small
    star), so the number of rounds grows with the logarithm of a component's
    width. Rounds are joins over the edges and are stored in the shared
    checkpoint folder; nothing but a count and a checksum reaches the driver.
    """
    known = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := _state(known)) != before:
        before = state
        known = materialize(_small_star(_large_star(known)))
    members = known.select(F.col("a").alias("node"), F.col("b").alias("component"))
    heads = known.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(heads)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them. Edges point down."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()
