"""Connected components of an edge table, without ever gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the smallest vertex near each vertex: its larger ones, or the smaller ones and itself.

    Minima are summed up before the shuffle, so a vertex with very many neighbours costs
    no more than its edges.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = edges.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every vertex of the edges ``a``-``b``.

    Alternates large-star and small-star steps, which shrink any graph to one star per
    component in a number of rounds that grows with the logarithm of its size. Repeated
    edges and loops do no harm; an edge with a null end is ignored.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and a > b")
    edges = stored(edges.distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        edges = stored(_star(_star(edges, True), False), "edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
