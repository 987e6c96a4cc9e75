"""Connected components of a distributed edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgate.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of a table of links (a, b); the component is its smallest node.

    Only nodes that are not the smallest of their component are listed. Each
    round points the neighbours of every node to the smallest of them, so long
    chains shrink quickly and a node with very many links is only ever
    aggregated or joined.
    """
    edges = saved(_downward(links.select("a", "b")), "component-edges")
    state = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "component-edges")
        fresh = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if fresh == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = fresh


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of each node now point to the smallest node around it."""
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Smaller neighbours of each node, and the node itself, now point to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("least").alias("b"))).distinct()
