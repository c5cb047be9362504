"""Connected components of a graph given as an edge table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the least neighbour of u or u itself. The minimum combines before the
    shuffle; the join's other side has one row per node, so a hot node can be split."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's least node.

    Alternates two steps that link each node's larger neighbours, then its smaller ones, to the
    least of them, until the edges form stars. Each step's edges are stored, so that lineage
    stays short.
    """
    current = scratch.store(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                            .where("u <> v").distinct())
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        down = _with_least(larger)
        smaller = (down.select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .union(down.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        stars = scratch.store(smaller)
        scratch.drop(current)
        current = stars
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = current.select("v").distinct()
            return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots.select("v", "v"))
        before = state
