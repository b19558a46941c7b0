"""Turn the admission matrix into a numeric model table.

Steps that learn something from the data (which lab features are empty, which
levels a categorical has) are split into a *fit* that returns small state to
the driver and a lazy *transform* expressed as column expressions, so they can
be fitted on one table and applied to another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_keys_of
from .labs import complete_map

LAB_MAPS = ("lab_first", "lab_max")
SCALAR_FEATURES = ("age", "los_hours", "hospital_expire_flag")


@dataclass(frozen=True)
class EmptyFeatureDropper:
    """Fitted state of ``drop_empty_columns``: the lab features that keep their map entries."""

    kept: tuple[str, ...]
    removed: tuple[str, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        keep = list(self.kept)
        return df.withColumns({m: complete_map(F.col(m), keep).cast("map<string,double>") for m in LAB_MAPS})


def fit_empty_feature_dropper(df: DataFrame) -> EmptyFeatureDropper:
    """Find lab features whose first and peak values are NULL in every row (one aggregation)."""
    features = map_keys_of(df, "lab_first")
    if not features:
        return EmptyFeatureDropper((), ())
    seen = df.agg(*[
        F.max(F.try_element_at("lab_first", F.lit(f)).isNotNull()
              | F.try_element_at("lab_max", F.lit(f)).isNotNull()).alias(f"_{i}")
        for i, f in enumerate(features)
    ]).first()
    kept = tuple(f for i, f in enumerate(features) if seen[f"_{i}"])
    removed = tuple(f for f in features if f not in kept)
    return EmptyFeatureDropper(kept, removed)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove from both lab maps every feature that is NULL in all rows; scalar columns stay."""
    return fit_empty_feature_dropper(df).transform(df)


def missing_flag_names(features: list[str]) -> list[str]:
    names = []
    for f in features:
        names += [f"{f}_first_missing", f"{f}_max_missing"]
    return names


def missing_indicators(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add lab_missing: f_first_missing and f_max_missing (0/1, never NULL) per remaining lab feature.

    ``features`` are the lab maps' keys when already known (read from one row otherwise).
    """
    features = map_keys_of(df, "lab_first") if features is None else features
    entries: list[Column] = []
    for f in features:
        entries += [F.lit(f"{f}_first_missing"), F.isnull(F.try_element_at("lab_first", F.lit(f))).cast("int"),
                    F.lit(f"{f}_max_missing"), F.isnull(F.try_element_at("lab_max", F.lit(f))).cast("int")]
    flags = F.create_map(*entries) if entries else F.create_map()
    return df.withColumn("lab_missing", flags.cast("map<string,int>"))


@dataclass(frozen=True)
class OneHotEncoding:
    """Fitted levels per encoded column, the lowest level (by code point) already dropped."""

    levels: tuple[tuple[str, tuple[str, ...]], ...]

    def indicator_map(self) -> Column:
        entries: list[Column] = []
        for column, levels in self.levels:
            for level in levels:
                entries += [F.lit(f"{column}_{level}"), F.col(column).eqNullSafe(F.lit(level)).cast("int")]
        return (F.create_map(*entries) if entries else F.create_map()).cast("map<string,int>")

    def transform(self, df: DataFrame, key: str = "hadm_id") -> DataFrame:
        return df.select(key, self.indicator_map().alias("indicators"))


MAX_LEVELS = 10_000


def fit_one_hot(df: DataFrame, columns: list[str]) -> OneHotEncoding:
    """Distinct non-null levels of each column, in one aggregation, minus the lowest of each.

    A column with more than ``MAX_LEVELS`` levels is an error. At most that many levels a
    column and one more reach the driver, enough to tell.
    """
    if not columns:
        return OneHotEncoding(())
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
                                for c in columns])).alias("cell")
    distinct = df.select(cells).select("cell.column", "cell.level").where(F.col("level").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.limit(len(columns) * MAX_LEVELS + 1).collect():
        found[r["column"]].append(r["level"])
    levels = []
    for c, values in found.items():
        if len(values) > MAX_LEVELS:
            raise ValueError(f"column {c} has more than {MAX_LEVELS} levels; too many to one-hot encode")
        levels.append((c, tuple(sorted(values)[1:])))
    return OneHotEncoding(tuple(levels))


def one_hot_encode(df: DataFrame, columns: list[str], key: str = "hadm_id") -> DataFrame:
    """hadm_id and indicators: c_<level> = 1 when c equals level, for every level but the lowest."""
    return fit_one_hot(df, columns).transform(df, key)


def ordered_feature_names(lab_features: list[str]) -> list[str]:
    """Model feature order: scalars, lab values by panel position (_first before _max), then flags alike."""
    names = list(SCALAR_FEATURES)
    for f in lab_features:
        names += [f"{f}_first", f"{f}_max"]
    return names + missing_flag_names(lab_features)


def training_features(df: DataFrame, labs: list[str] | None = None, key: str = "hadm_id",
                      label: str = "had_resistance") -> DataFrame:
    """hadm_id, a features map of doubles and the label, from a table carrying lab_missing.

    NULL lab values stay NULL; identifiers, lists and categoricals are dropped.
    """
    labs = map_keys_of(df, "lab_first") if labs is None else labs
    entries: list[Column] = []
    for name in SCALAR_FEATURES:
        entries += [F.lit(name), F.col(name).cast("double")]
    for f in labs:
        entries += [F.lit(f"{f}_first"), F.try_element_at("lab_first", F.lit(f)),
                    F.lit(f"{f}_max"), F.try_element_at("lab_max", F.lit(f))]
    for flag in missing_flag_names(labs):
        entries += [F.lit(flag), F.try_element_at("lab_missing", F.lit(flag)).cast("double")]
    return df.select(key, F.create_map(*entries).cast("map<string,double>").alias("features"), label)


def prepare_features(matrix: DataFrame) -> DataFrame:
    """drop_empty_columns, then missing_indicators, then training_features (one fitting pass)."""
    dropper = fit_empty_feature_dropper(matrix)
    kept = list(dropper.kept)
    return training_features(missing_indicators(dropper.transform(matrix), kept), kept)
