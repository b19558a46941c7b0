"""Missing-value profile, banded histogram, class counts and type checks of a feature table.

Map columns whose values are numeric (the lab maps) are profiled entry by entry,
as the flat columns ``<feature>_first`` / ``<feature>_max`` they stand for.  All
counts come from one aggregation pass; only the per-column summary (a few dozen
rows) is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import percent_rounded
from .common import map_keys_of

# Map columns that stand for flat columns named <key><suffix>.
MAP_SUFFIXES = {"lab_first": "_first", "lab_max": "_max", "lab_missing": "", "features": "", "indicators": ""}

SEVERITY_BANDS = [(0, "Low < 40%"), (20, "Low < 40%"), (40, "Moderate 40–80%"), (60, "Moderate 40–80%"),
                  (80, "High ≥ 80%")]


def flat_columns(df: DataFrame) -> list[tuple[str, Column, T.DataType]]:
    """(name, expression, type) for every flat column a table stands for, maps expanded."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.MapType):
            suffix = MAP_SUFFIXES.get(field.name, f"_{field.name}")
            for key in map_keys_of(df, field.name):
                out.append((f"{key}{suffix}", F.try_element_at(F.col(field.name), F.lit(key)),
                            field.dataType.valueType))
        else:
            out.append((field.name, F.col(field.name), field.dataType))
    return out


def missingness_profile(df: DataFrame) -> DataFrame:
    """column_name, missing_count, missing_pct, rank for every column with at least one NULL."""
    columns = flat_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(expr.isNull()).alias(f"_m{i}") for i, (_, expr, _) in enumerate(columns)]
    counts = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("missing_count"))
        for i, (name, _, _) in enumerate(columns)
    ])
    long = counts.select("_rows", F.inline(entries)).where(F.col("missing_count") > 0)
    ranking = Window.orderBy(F.desc("missing_count"), F.asc("column_name"))
    return long.select(
        "column_name", "missing_count",
        percent_rounded(F.col("missing_count"), F.col("_rows")).alias("missing_pct"),
        F.row_number().over(ranking).cast("int").alias("rank"),
    )


def missingness_histogram(profile: DataFrame) -> DataFrame:
    """Five 20-point bands of rounded missing percentage; the last band includes 100."""
    spark = profile.sparkSession
    bands = spark.createDataFrame(SEVERITY_BANDS, "bin_start int, severity string")
    binned = (
        profile.select(F.least(F.floor(F.col("missing_pct") / 20), F.lit(4)).cast("int").alias("b"))
        .groupBy("b").agg(F.count(F.lit(1)).alias("count"))
        .select((F.col("b") * 20).alias("bin_start"), "count")
    )
    return bands.join(binned, "bin_start", "left").select(
        "bin_start",
        F.format_string("%d–%d%%", F.col("bin_start"), F.col("bin_start") + 20).alias("bin"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "severity",
    )


def class_counts(df: DataFrame, label: str = "had_resistance") -> DataFrame:
    """Rows per label value, largest count first."""
    return (
        df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("label").cast("int"), F.col("count").cast("bigint"))
        .orderBy(F.desc("count"), "label")
    )


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType))


def non_numeric_columns(df: DataFrame) -> DataFrame:
    """Columns whose declared type is neither integer nor floating, with their SQL type name.

    A map of numbers stands for numeric columns and is not listed.
    """
    rows = []
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.MapType) and _is_numeric(dtype.valueType):
            continue
        if not _is_numeric(dtype):
            rows.append((field.name, dtype.simpleString()))
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")
