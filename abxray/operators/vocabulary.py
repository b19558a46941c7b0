"""Concept vocabulary: named groups of feature columns used by concept explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concept_lists(vocabulary: DataFrame) -> DataFrame:
    """concept, features (distinct, sorted) and n_features, one row per concept."""
    return vocabulary.groupBy("concept").agg(F.array_sort(F.collect_set("feature")).alias("features")).select(
        "concept", "features", F.size("features").cast("int").alias("n_features")
    )


def filter_vocabulary(vocabulary: DataFrame, features: DataFrame, feature_col: str = "feature") -> DataFrame:
    """(concept, feature) pairs whose feature is in ``features``; emptied concepts disappear."""
    kept = features.select(F.col(feature_col).alias("feature")).distinct()
    return vocabulary.select("concept", "feature").distinct().join(kept, "feature", "left_semi").select(
        "concept", "feature"
    )
