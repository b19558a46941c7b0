"""Jobs for the per-test susceptibility dataset, its checks, folds and cross-validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import impute, metrics, models, susceptibility
from ..operators.cohort import admission_demographics
from ..operators.labs import lab_first_peak, panel_features
from ..operators.prepare import fit_one_hot, missing_indicators
from ..operators.sampling import group_k_fold as _group_k_fold
from ..operators.sampling import train_test_split as _split
from ..session import scratch_path, stored
from ..sources.tables import read_tables

PER_TEST_TABLES = ("patients", "admissions", "d_labitems", "labevents", "microbiologyevents", "prescriptions",
                   "lab_panel", "antibiotic_names")


def susceptibility_cohort(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("admissions", "labevents", "microbiologyevents"))
    return susceptibility.susceptibility_cohort(t["admissions"], t["labevents"], t["microbiologyevents"])


def exposure_hours(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("admissions", "prescriptions", "antibiotic_names"))
    return susceptibility.exposure_hours(t["admissions"], t["prescriptions"], t["antibiotic_names"])


def exposure_totals(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("admissions", "prescriptions", "antibiotic_names"))
    return susceptibility.exposure_totals(t["admissions"], t["prescriptions"], t["antibiotic_names"])


def susceptibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, PER_TEST_TABLES)
    demographics = admission_demographics(t["admissions"], t["patients"])
    cohort = susceptibility.susceptibility_cohort(t["admissions"], t["labevents"], t["microbiologyevents"])
    labs = lab_first_peak(t["labevents"], t["d_labitems"], t["lab_panel"])
    exposure = susceptibility.exposure_profile(t["admissions"], t["prescriptions"], t["antibiotic_names"])
    return susceptibility.susceptibility_matrix(t["microbiologyevents"], demographics, cohort, labs, exposure,
                                                panel_features(t["lab_panel"]))


def resistance_rate_by_antibiotic(spark: SparkSession, root: str) -> DataFrame:
    return susceptibility.resistance_rates(susceptibility_matrix(spark, root), ["antibiotic_tested"])


def resistance_rate_by_antibiotic_organism(spark: SparkSession, root: str) -> DataFrame:
    return susceptibility.resistance_rates(susceptibility_matrix(spark, root), ["antibiotic_tested", "organism"])


def group_k_fold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    rows = susceptibility_matrix(spark, root).select("microevent_id", "hadm_id").cache()
    return _group_k_fold(rows, k, "hadm_id").select("microevent_id", "hadm_id", "fold")


def susceptibility_dataset(spark: SparkSession, root: str, k: int = 5, output: str | None = None,
                           write: bool = True) -> DataFrame:
    """The per-test table with admission-grouped folds.

    Unless ``write`` is false it is published under ``output`` (default: a fresh folder
    under the shared checkpoint folder) with its fold column and the two class-balance
    reports (``by_antibiotic``, ``by_antibiotic_organism``) beside it, and the written
    table is returned.
    """
    matrix = susceptibility_matrix(spark, root).cache()
    folds = _group_k_fold(matrix.select("microevent_id", "hadm_id"), k, "hadm_id").select("microevent_id", "fold")
    dataset = matrix.join(folds, "microevent_id", "inner").select(*matrix.columns, "fold")
    if write:
        output = output or scratch_path(spark, "susceptibility")
        dataset.write.mode("errorifexists").parquet(f"{output}/tests")
        susceptibility.resistance_rates(matrix, ["antibiotic_tested"]).write.mode("errorifexists").parquet(
            f"{output}/by_antibiotic")
        susceptibility.resistance_rates(matrix, ["antibiotic_tested", "organism"]).write.mode("errorifexists").parquet(
            f"{output}/by_antibiotic_organism")
        return spark.read.parquet(f"{output}/tests")
    return dataset


# What was tested, and the admission's categories, as model inputs.
ENCODED_COLUMNS = ("specimen_type", "organism", "antibiotic_tested", "gender", "race", "insurance", "admission_type")


def per_test_features(dataset: DataFrame, learn: Column | None = None) -> DataFrame:
    """microevent_id, hadm_id, fold, a numeric features map and the label, named had_resistance.

    The map holds the numeric columns, lab values, a missing flag for each lab value, hours
    on each antibiotic, and a 0/1 indicator for each level but the lowest of the
    ``ENCODED_COLUMNS``. With ``learn``, only rows that it marks teach the levels.
    """
    teaching = dataset if learn is None else dataset.where(learn)
    indicators = fit_one_hot(teaching, list(ENCODED_COLUMNS)).indicator_map()
    dataset = missing_indicators(dataset)
    entries = [F.lit("age"), F.col("age").cast("double"), F.lit("los_hours"), F.col("los_hours").cast("double"),
               F.lit("hospital_expire_flag"), F.col("hospital_expire_flag").cast("double"),
               F.lit("abx_unique_drugs_count"), F.col("abx_unique_drugs_count").cast("double"),
               F.lit("abx_total_exposure_hours"), F.col("abx_total_exposure_hours").cast("double")]
    scalars = F.create_map(*entries)
    firsts = F.transform_keys("lab_first", lambda k, v: F.concat(k, F.lit("_first")))
    peaks = F.transform_keys("lab_max", lambda k, v: F.concat(k, F.lit("_max")))
    hours = F.transform_values("abx_hours", lambda k, v: v.cast("double"))
    features = F.map_concat(*[part.cast("map<string,double>") for part in (
        scalars, firsts, peaks, F.col("lab_missing"), hours, indicators)])
    return dataset.select("microevent_id", "hadm_id", "fold", features.alias("features"),
                          F.col("is_resistant").alias("had_resistance"))


def filled_per_test_features(dataset: DataFrame, learn: Column) -> DataFrame:
    """``per_test_features`` without gaps; levels and medians come from the rows that ``learn`` marks.

    A key without any value there is removed, for a lab value with its missing flag.
    """
    rows = per_test_features(dataset, learn).cache()
    fill = impute.fit_median(rows.where(learn))
    kept = tuple(k for k in fill.keys if not k.endswith("_missing") or k.removesuffix("_missing") in fill.values)
    return impute.FillValues(kept, fill.values).transform(rows)


def susceptibility_training_set(spark: SparkSession, root: str, folds: tuple[int, ...] = (0, 1, 2, 3, 4), k: int = 5,
                                output: str | None = None) -> DataFrame:
    """microevent_id, hadm_id, fold, features and is_resistant of every test, as its models take them.

    Levels and medians are learned from ``folds`` and applied to all rows. The table is
    written to ``output`` (default: a fresh folder under the shared checkpoint folder).
    """
    output = output or scratch_path(spark, "susceptibility-training-set")
    dataset = susceptibility_dataset(spark, root, k, write=False).cache()
    filled_per_test_features(dataset, F.col("fold").isin(list(folds))).withColumnRenamed(
        "had_resistance", "is_resistant").write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def cross_validate_models(spark: SparkSession, root: str,
                          names=("dummy_classifier", "logistic", "decision_tree"), k: int = 5) -> DataFrame:
    """Per model and held-out fold: test rows and metrics; folds never split an admission.

    Medians and categorical levels come from the training folds only. A fold that leaves
    no rows to train on or to test is an error.
    """
    names = models.validate_model_names(names)
    dataset = susceptibility_dataset(spark, root, k, write=False).cache()
    sizes = {r["fold"]: r["count"] for r in dataset.groupBy("fold").count().collect()}
    if k < 2 or len(sizes) < k:
        raise ValueError(f"{len(sizes)} of {k} folds hold rows; cross-validation needs all of them, and two at least")
    results = []
    for fold in range(k):
        learn = F.col("fold") != fold
        rows = filled_per_test_features(dataset, learn).cache()
        train, test = rows.where(learn), rows.where(~learn)
        for name in names:
            scored = models.score_rows(test, models.fit_model(name, train).scorer())
            results.append(metrics.binary_metrics(scored).select(
                F.lit(name).alias("model"), F.lit(fold).cast("int").alias("fold"),
                F.lit(sizes[fold]).cast("bigint").alias("n_test"), "*"))
    return reduce(DataFrame.unionByName, results)


def compare_imputations(spark: SparkSession, root: str, model: str = "random_forest") -> DataFrame:
    """Test metrics of one model trained on median- and on iteratively-imputed rows, same split."""
    from .training import prepare_training_set

    models.validate_model_names([model])
    both = stored(prepare_training_set(spark, root, write=False), "training-set")
    split = _split(both.where(F.col("imputer") == "median"), 0.3, 42).select("hadm_id", "split")
    out = []
    for imputer in ("median", "iterative"):
        rows = stored(both.where(F.col("imputer") == imputer).join(split, "hadm_id"), "split")
        train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
        clf = models.fit_model(model, train)
        scored = models.score_rows(test, clf.scorer())
        out.append(metrics.binary_metrics(scored).select(
            F.lit(imputer).alias("imputer"), F.lit(test.count()).cast("bigint").alias("n_test"), "*"))
    return out[0].unionByName(out[1])
