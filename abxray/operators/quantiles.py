"""Exact quantiles of large groups, found by rank without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FENCES = 255            # approximate quantiles that part a group into ranges


def interpolated_quantiles(df: DataFrame, by: str, value: str, shares: dict[str, float], fences: int = FENCES) -> DataFrame:
    """``by`` and, for each name in ``shares``, that quantile of its non-null values, interpolated linearly.

    Values are counted first, so equal ones travel as one row. Approximate quantiles part
    each group into ranges whose counts tell which range holds a wanted rank, and only the
    values in those few ranges are put in order.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(by).alias("by"), F.col(value).cast("double").alias("value"))
    counted = rows.groupBy("by", "value").agg(F.count("*").alias("n"))
    marks = rows.groupBy("by").agg(
        F.array_distinct(F.percentile_approx("value", [i / (fences + 1) for i in range(1, fences + 1)], 10_000)).alias("marks"))
    placed = counted.join(marks, "by").select(
        "by", "value", "n", F.size(F.filter("marks", lambda m: m < F.col("value"))).alias("range"))

    in_order = Window.partitionBy("by").orderBy("range")
    ranges = placed.groupBy("by", "range").agg(F.sum("n").alias("held")).select(
        "by", "range", "held", (F.sum("held").over(in_order) - F.col("held")).alias("start"),
        F.sum("held").over(Window.partitionBy("by")).alias("total"))
    places = F.array(*[F.struct(F.lit(name).alias("name"), (F.lit(float(share)) * (F.col("total") - 1)).alias("place"))
                       for name, share in shares.items()])
    wanted = ranges.select("by", "range", "held", "start", F.explode(places).alias("at")).select(
        "by", "range", "start", "held", "at.name", "at.place", F.explode(F.array_distinct(F.array(
            F.floor("at.place"), F.ceil("at.place")))).alias("rank")).where("rank >= start and rank < start + held")

    running = Window.partitionBy("by", "range").orderBy("value")
    ordered = placed.join(wanted.select("by", "range").distinct(), ["by", "range"], "left_semi").withColumn(
        "to", F.sum("n").over(running))
    found = wanted.join(ordered, ["by", "range"]).where("rank >= start + to - n and rank < start + to")
    low, high = F.min_by("value", "rank"), F.max_by("value", "rank")
    part = F.first("place") - F.floor(F.first("place"))
    each = found.groupBy("by", "name").agg((low + (high - low) * part).alias("quantile"))
    return each.groupBy(F.col("by").alias(by)).agg(*[
        F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in shares])
