"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import saved


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours ``b`` of every node ``a`` on the smallest of them and ``a``."""
    least = (edges.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("m"))
             .select("centre", F.least("m", "centre").alias("m")))
    moved = edges.where("b > a") if larger_only else edges
    return (moved.join(least, F.col("a") == F.col("centre")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("centre", "m")).where("a <> b").distinct())


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Label every node of the edges ``(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)``. Alternates two steps until nothing moves: larger
    neighbours hang on the smallest neighbour, then smaller ones do. The number of
    rounds grows with the logarithm of the longest path, and no node's neighbours
    are ever gathered in one place. An empty table gives an empty result; edges
    with a null end are ignored.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _star(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = saved(_star(down, larger_only=False))
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")),
                                         F.struct(F.col("b").alias("node"), F.col("b").alias("component"))))).distinct()
