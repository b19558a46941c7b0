"""Jobs over the source tables: the admission feature matrix and its parts, and profiling.

Every job takes a SparkSession and the folder holding the tables, and returns
a lazy DataFrame (profiling jobs run one small aggregation to learn column
lists first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort, culture_time, history, labs, prepare, profile
from ..session import stored
from ..sources.tables import load_source_tables as _load_source_tables
from ..sources.tables import read_table, read_tables

MATRIX_TABLES = ("patients", "admissions", "d_labitems", "labevents", "microbiologyevents", "lab_panel")


def load_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count per clinical table, after validating every table's schema."""
    return _load_source_tables(spark, root)


def admission_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("patients", "admissions"))
    return cohort.admission_demographics(t["admissions"], t["patients"])


def tag_lab_events(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("labevents", "d_labitems", "lab_panel"))
    return labs.tag_lab_events(t["labevents"], t["d_labitems"], t["lab_panel"])


def lab_first_peak_long(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("labevents", "d_labitems", "lab_panel"))
    return labs.lab_first_peak_long(t["labevents"], t["d_labitems"], t["lab_panel"])


def lab_first_peak(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("labevents", "d_labitems", "lab_panel"))
    return labs.lab_first_peak(t["labevents"], t["d_labitems"], t["lab_panel"])


def resistance_target(spark: SparkSession, root: str) -> DataFrame:
    return cohort.resistance_target(read_table(spark, root, "microbiologyevents"))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The labelled admission matrix (lazy)."""
    return cohort.admission_feature_matrix(read_tables(spark, root, MATRIX_TABLES))


def write_feature_matrix(matrix: DataFrame, path: str) -> None:
    """Write the matrix as Parquet, ordered by subject_id and hadm_id (range-partitioned sort)."""
    matrix.orderBy("subject_id", "hadm_id").write.mode("errorifexists").parquet(path)


def admission_feature_matrix(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the matrix ordered by subject_id, hadm_id to ``output`` (default: a fresh folder
    under the shared checkpoint folder) and return the written table."""
    from ..session import scratch_path

    output = output or scratch_path(spark, "admission-matrix")
    write_feature_matrix(feature_matrix(spark, root), output)
    return spark.read.parquet(output)


_STORED: dict[tuple[SparkSession, str, str], DataFrame] = {}


def cached_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The matrix, stored once per session for jobs that scan it several times."""
    key = (spark, root, "matrix")
    if key not in _STORED:
        _STORED[key] = stored(feature_matrix(spark, root), "matrix")
    return _STORED[key]


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missingness_profile(cached_matrix(spark, root))


def missingness_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profile.missingness_histogram(profile.missingness_profile(cached_matrix(spark, root)))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_counts(feature_matrix(spark, root))


def non_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.non_numeric_columns(feature_matrix(spark, root))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return prepare.drop_empty_columns(cached_matrix(spark, root))


def missing_indicators(spark: SparkSession, root: str) -> DataFrame:
    return prepare.missing_indicators(prepare.drop_empty_columns(cached_matrix(spark, root)))


def one_hot_encode(spark: SparkSession, root: str, columns=("gender", "admission_type")) -> DataFrame:
    return prepare.one_hot_encode(cached_matrix(spark, root), list(columns))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """U: hadm_id, features map, had_resistance.

    Stored once per session: its wide map projection is costly to plan,
    and every sampling, imputation and model job scans it several times.
    """
    key = (spark, root, "features")
    if key not in _STORED:
        _STORED[key] = stored(prepare.prepare_features(cached_matrix(spark, root)), "features")
    return _STORED[key]


def patient_grouped_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    from ..operators.sampling import grouped_train_test_split

    matrix = feature_matrix(spark, root).select("hadm_id", "subject_id")
    return grouped_train_test_split(matrix, "subject_id", test_fraction, seed).select("hadm_id", "subject_id", "split")


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Admissions remaining after each inclusion step of the feature matrix."""
    t = read_tables(spark, root, MATRIX_TABLES)
    tagged = labs.tag_lab_events(t["labevents"], t["d_labitems"], t["lab_panel"])
    cultured = t["microbiologyevents"].where(F.col("hadm_id").isNotNull())
    return cohort.cohort_attrition(t["admissions"], t["patients"], tagged, cultured)


def profile_report(matrix: DataFrame) -> dict[str, DataFrame]:
    """Missingness before and after dropping empty columns, and class counts."""
    return {
        "missing_before": profile.missingness_profile(matrix),
        "missing_after": profile.missingness_profile(prepare.drop_empty_columns(matrix)),
        "class_counts": profile.class_counts(matrix),
    }


def lab_unit_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per panel lab, the values far outside its usual range and the admissions that they touch."""
    t = read_tables(spark, root, ("labevents", "d_labitems", "lab_panel"))
    return labs.lab_unit_outliers(t["labevents"], t["d_labitems"], t["lab_panel"])


def exposure_before_culture(spark: SparkSession, root: str) -> DataFrame:
    """Antibiotic hours of each cultured admission up to its first culture."""
    t = read_tables(spark, root, ("admissions", "microbiologyevents", "prescriptions", "antibiotic_names"))
    times = culture_time.first_culture_times(t["admissions"], t["microbiologyevents"])
    return culture_time.exposure_before_culture(times, t["prescriptions"], t["antibiotic_names"])


def culture_time_matrix(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write one labelled row for each cultured admission, as known at its first culture, and return the table."""
    from ..session import scratch_path

    output = output or scratch_path(spark, "culture-time-matrix")
    tables = read_tables(spark, root, (*MATRIX_TABLES, "prescriptions", "antibiotic_names"))
    culture_time.culture_time_matrix(tables).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def resistance_history(spark: SparkSession, root: str) -> DataFrame:
    """What each admission's patient had been through on arrival: stays, cultures, resistance and antibiotics."""
    t = read_tables(spark, root, ("admissions", "microbiologyevents", "prescriptions", "antibiotic_names"))
    return history.resistance_history(t["admissions"], t["microbiologyevents"], t["prescriptions"], t["antibiotic_names"])


def time_to_effective_therapy(spark: SparkSession, root: str) -> DataFrame:
    """How soon after each culture its patient got an antibiotic that works against the isolate."""
    t = read_tables(spark, root, ("microbiologyevents", "prescriptions", "antibiotic_names"))
    return history.time_to_effective_therapy(t["microbiologyevents"], t["prescriptions"], t["antibiotic_names"])
