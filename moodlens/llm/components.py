"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("low"), F.col("high")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    return (
        both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node's smaller neighbours, and the node, to the smallest."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``.

    ``edges`` has two long columns, in either order; loops and repeats are
    allowed.  ``component`` is the smallest node that can be reached.  Each
    round needs only a minimum per node, which is combined before the shuffle,
    and a join on it, so a node with very many neighbours is never gathered.
    Rounds grow with the logarithm of the longest path.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = written(edges, "component_edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = written(_small_star(_large_star(edges).distinct()).distinct(), "component_edges")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
