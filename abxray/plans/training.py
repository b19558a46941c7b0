"""Jobs that turn the feature table into balanced, imputed training sets and splits.

``n_per_class`` defaults to the size of the smaller label class, the largest
balanced draw the data allows; pass a number to fix it.  The draw is exact, so
a class that is shorter, or has no rows at all, is an error.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import impute, prepare, sampling
from ..session import scratch_path, stored
from ..sources.exchange import read_training_files, write_training_files
from .cohort import cached_matrix, profile_report, training_features

log = logging.getLogger(__name__)


def _n(features: DataFrame, n_per_class: int | None) -> int:
    return max(1, sampling.minority_class_size(features)) if n_per_class is None else n_per_class


def balanced_sample(spark: SparkSession, root: str, n_per_class: int | None = None, seed: int = 42) -> DataFrame:
    u = training_features(spark, root)
    return sampling.balanced_sample(u, _n(u, n_per_class), seed)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_median(training_features(spark, root))


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return impute.impute_median_approx(training_features(spark, root))


def impute_iterative(spark: SparkSession, root: str, max_rounds: int = 10) -> DataFrame:
    return impute.impute_iterative(training_features(spark, root), max_rounds=max_rounds)


def median_training_set(spark: SparkSession, root: str, n_per_class: int | None = None, seed: int = 42) -> DataFrame:
    """P: the balanced sample with median-imputed features, materialised."""
    b = balanced_sample(spark, root, n_per_class, seed)
    return stored(impute.impute_median(stored(b, "balanced")), "imputed")


def prepare_training_set(spark: SparkSession, root: str, n_per_class: int | None = None, seed: int = 42,
                         max_rounds: int = 10, output: str | None = None, write: bool = True,
                         encode: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per sampled admission: imputer 'median' and 'iterative', each fitted on the sample.

    The indicators of the categorical matrix columns in ``encode`` join the features.

    Unless ``write`` is false, the run is recorded under ``output`` (default: a fresh
    folder under the shared checkpoint folder): missingness before and after dropping
    empty features, class counts, and the median features, iterative features and
    labels as CSV exchange files keyed by hadm_id.  A short class fails before
    anything is written.
    """
    u = training_features(spark, root)
    if encode:
        indicators = prepare.one_hot_encode(cached_matrix(spark, root), list(encode))
        added = F.map_concat("features", F.col("indicators").cast("map<string,double>"))
        u = stored(u.join(indicators, "hadm_id").select("hadm_id", added.alias("features"), "had_resistance"), "encoded")
    b = stored(sampling.balanced_sample(u, _n(u, n_per_class), seed), "balanced")
    median = impute.impute_median(b).withColumn("imputer", F.lit("median"))
    iterative = impute.impute_iterative(b, max_rounds=max_rounds).withColumn("imputer", F.lit("iterative"))
    both = median.unionByName(iterative).select("imputer", "hadm_id", "features", "had_resistance")
    if write:
        output = output or scratch_path(spark, "training-set")
        for name, report in profile_report(cached_matrix(spark, root)).items():
            report.write.mode("errorifexists").parquet(os.path.join(output, name))
        write_training_files(both, output)
    return both


_SPLITS: dict[tuple, DataFrame] = {}


def split_training_set(spark: SparkSession, root: str, n_per_class: int | None = None, seed: int = 42,
                       test_fraction: float = 0.3) -> DataFrame:
    """P with ``split`` ('train' / 'test'), materialised once per session and parameters."""
    key = (id(spark), root, n_per_class, seed, test_fraction)
    if key not in _SPLITS:
        p = median_training_set(spark, root, n_per_class, seed)
        _SPLITS[key] = stored(sampling.train_test_split(p, test_fraction, seed), "split")
    return _SPLITS[key]


def train_test_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    return split_training_set(spark, root, seed=seed, test_fraction=test_fraction).select("hadm_id", "split")


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = split_training_set(spark, root).where(F.col("split") == "train")
    return sampling.with_class_weights(train).select("hadm_id", "had_resistance", "weight")


def sample_positive_rows(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    test = split_training_set(spark, root).where((F.col("split") == "test") & (F.col("had_resistance") == 1))
    return sampling.sample_rows(test, k, seed, "explain_rows").select("hadm_id")


def explanation_set(split: DataFrame, n_per_class: int | None, seed: int = 42) -> DataFrame:
    """A balanced draw of test rows: n per class, by default the whole smaller test class."""
    test = split.where(F.col("split") == "test")
    n = n_per_class if n_per_class is not None else sampling.minority_class_size(test)
    log.info("explanation set: %d test rows of each class", n)
    parts = [sampling.sample_rows(test.where(F.col("had_resistance") == c), n, seed, f"explain_set:{c}",
                                  exact=True) for c in (0, 1)]
    return parts[0].unionByName(parts[1])


def sample_explanation_set(spark: SparkSession, root: str, n_per_class: int | None = None, seed: int = 42) -> DataFrame:
    return explanation_set(split_training_set(spark, root), n_per_class, seed).select("hadm_id", "had_resistance")


def import_training_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Round trip of the training set through the CSV exchange files, aligned by hadm_id."""
    folder = folder or scratch_path(spark, "training-files")
    prepare_training_set(spark, root, output=folder)
    return read_training_files(spark, folder)
