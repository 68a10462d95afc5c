"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.sources.files import cut_lineage


def _to_least_neighbour(edges: DataFrame, towards: Column) -> DataFrame:
    """Hang the chosen neighbours of every node ``a``, and ``a`` itself, on the least of them all.

    The least is found by a partial aggregate, so a node with very many
    neighbours never has them all in one task.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.where(towards).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Large-star and small-star steps take turns until the edges form one star
    per component; the number of turns grows with the logarithm of the
    graph's size.  Every turn is written to the shared folder.  Edges with a
    null end are dropped, and an empty table gives no nodes.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b"), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = cut_lineage(_to_least_neighbour(both, F.col("b") > F.col("a")), "edges")
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = cut_lineage(_to_least_neighbour(down, F.lit(True)), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
