"""Training-set exchange files: CSV with a header and a leading index column.

Three files are written side by side: median-imputed features, iteratively
imputed features (one column per feature, index = hadm_id) and labels.  They
are read back with an explicit schema built from the header (no type
inference), joined by key rather than by row position, and rejected when the
feature and label files hold different keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import map_keys_of

FILES = {"median": "median_features", "iterative": "iterative_features"}
LABELS = "labels"
INDEX = "hadm_id"


class ExchangeError(ValueError):
    """Feature and label files disagree on their keys."""


def _wide(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(F.col(INDEX), *[F.try_element_at("features", F.lit(k)).alias(k) for k in keys])


def write_training_files(both: DataFrame, folder: str) -> None:
    """Write median features, iterative features and labels as CSV under ``folder``."""
    for imputer, name in FILES.items():
        part = both.where(F.col("imputer") == imputer)
        keys = map_keys_of(part, "features")
        _wide(part, keys).write.mode("errorifexists").option("header", True).csv(os.path.join(folder, name))
    labels = both.where(F.col("imputer") == "median").select(INDEX, "had_resistance")
    labels.write.mode("errorifexists").option("header", True).csv(os.path.join(folder, LABELS))


def _header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return first[0][0].split(",")


def read_training_files(spark: SparkSession, folder: str) -> DataFrame:
    """imputer, hadm_id, features map and had_resistance, read with explicit schemas."""
    label_schema = T.StructType([T.StructField(INDEX, T.LongType()), T.StructField("had_resistance", T.IntegerType())])
    labels = spark.read.schema(label_schema).option("header", True).option("mode", "FAILFAST").csv(
        os.path.join(folder, LABELS))
    parts = []
    for imputer, name in FILES.items():
        path = os.path.join(folder, name)
        columns = _header(spark, path)
        if not columns or columns[0] != INDEX:
            raise ExchangeError(f"{name}: expected a leading {INDEX} column")
        schema = T.StructType([T.StructField(INDEX, T.LongType())]
                              + [T.StructField(c, T.DoubleType()) for c in columns[1:]])
        wide = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
        unmatched = (wide.select(INDEX).join(labels.select(INDEX), INDEX, "full_outer")
                     .join(wide.select(INDEX, F.lit(1).alias("_f")), INDEX, "left")
                     .join(labels.select(INDEX, F.lit(1).alias("_l")), INDEX, "left")
                     .where(F.col("_f").isNull() | F.col("_l").isNull()).limit(1).count())
        if unmatched:
            raise ExchangeError(f"{name}: feature and label files hold different keys")
        features = F.create_map(*sum(([F.lit(c), F.col(f"`{c}`")] for c in columns[1:]), []))
        parts.append(wide.join(labels, INDEX, "inner").select(
            F.lit(imputer).alias("imputer"), INDEX, features.cast("map<string,double>").alias("features"),
            "had_resistance"))
    return parts[0].unionByName(parts[1])
