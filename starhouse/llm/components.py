"""Connected components of a graph that no single machine can hold, by alternating star steps.

Every round hangs the neighbours of each node on the smallest of them (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  The smallest neighbour is a plain aggregate, combined
before the shuffle, and goes back to the edges by a join that adaptive execution can split, so a
node with a third of all edges does not end in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among itself and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected ``edges`` (columns ``a``, ``b``) return ``node`` and its smallest reachable ``component``.

    Nodes are the endpoints of edges, each listed once; edges from a node to itself only list it.
    Edges with a null end are ignored, and no edges give no rows.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    loops = edges.where("a = b").select("a", "b")
    stars, before = edges.where("a > b"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        stars = stage(_small_star(_large_star(stars)).where("a > b").distinct(), "stars")
    return (stars.union(stars.select("b", "b")).union(loops)
            .groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")))
