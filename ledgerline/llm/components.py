"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_dir


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least of the node and its neighbours."""
    both = edges.select("node", "parent").union(edges.select(F.col("parent"), F.col("node"))).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _distinct(both.where(F.col("v") > F.col("u")).join(least, "u"), F.col("v"), F.col("m"))


def _point_down(edges: DataFrame) -> DataFrame:
    """Link every node and its parents to the least of its parents."""
    least = edges.groupBy("node").agg(F.min("parent").alias("m"), F.count("*").alias("n"))
    direct = least.select(F.col("node").alias("a"), F.col("m").alias("b"))
    others = edges.join(least.where("n > 1"), "node").select(F.col("parent").alias("a"), F.col("m").alias("b"))
    return _distinct(direct.union(others), F.col("a"), F.col("b"))


def _distinct(df: DataFrame, node: Column, parent: Column) -> DataFrame:
    return (df.where(node != parent).select(node.alias("node"), parent.alias("parent")).distinct())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link, by the least node reachable.

    ``links`` holds pairs of comparable ids, in any order, repeated or not.  Alternates
    two steps that point neighbours at lesser nodes until nothing changes; the number
    of steps grows with the logarithm of the longest path.  Each state is written to
    the shared checkpoint folder, so lost executors don't restart the work.
    """
    shared_dir(links.sparkSession)
    node, parent = F.greatest(a, b), F.least(a, b)
    edges = _distinct(links, node, parent).checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % (1 << 40))).first()
        if now == state:
            return edges.select("node", F.col("parent").alias("component")).union(
                edges.select("parent", "parent").distinct())
        state = now
        edges = _point_down(_point_to_least(edges)).checkpoint()
