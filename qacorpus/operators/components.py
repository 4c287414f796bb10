"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qacorpus.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b: long): node and component, its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first the larger
    ones and then the smaller, until only stars are left; that takes few rounds even for
    long chains. Rounds are checkpointed, so a lost executor costs one round. Edges may
    repeat, point either way or join a node to itself; rows with a null are ignored.
    """
    work_dir(edges.sparkSession)
    edges = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a > b")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, F.col("b") > F.col("a"))
        edges = _hang(edges, F.lit(True)).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return nodes.join(edges, F.col("node") == F.col("a"), "left").select(
                "node", F.coalesce("b", "node").alias("component"))
        before = state


def _hang(edges: DataFrame, moved) -> DataFrame:
    """Join the neighbours b of every node a that are ``moved``, and a itself, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    neighbours = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()
