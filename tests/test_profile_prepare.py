"""Missingness profile, histogram, type checks and feature preparation on hand-built rows."""

from pyspark.sql import functions as F

from abxray.operators import prepare, profile


def _matrix(spark):
    # Made-up admissions: crp never measured, wbc measured once, one NULL insurance.
    rows = [
        (1, 10, 50, "M", "WHITE", None, "URGENT", 5, 0, {"wbc": 7.0, "crp": None}, {"wbc": 9.0, "crp": None},
         "E. coli", "URINE", 1),
        (2, 11, 60, "F", "white", "Medicare", "ELECTIVE", None, 1, {"wbc": None, "crp": None},
         {"wbc": None, "crp": None}, None, "BLOOD", 0),
        (3, 12, 70, "F", "", "Other", "URGENT", 3, 0, {"wbc": None, "crp": None}, {"wbc": None, "crp": None},
         None, "URINE ", 0),
    ]
    schema = ("subject_id bigint, hadm_id bigint, age bigint, gender string, race string, insurance string, "
              "admission_type string, los_hours bigint, hospital_expire_flag int, lab_first map<string,double>, "
              "lab_max map<string,double>, organisms_cultured string, specimen_types string, had_resistance int")
    return spark.createDataFrame(rows, schema)


def test_profile_counts_map_entries_and_rounds_half_even(spark):
    prof = {r["column_name"]: r for r in profile.missingness_profile(_matrix(spark)).collect()}
    assert prof["crp_first"]["missing_count"] == 3 and prof["crp_first"]["missing_pct"] == 100.0
    assert prof["wbc_first"]["missing_pct"] == 66.7
    assert prof["insurance"]["missing_pct"] == 33.3
    assert "race" not in prof  # an empty string is not missing
    assert [r["column_name"] for r in sorted(prof.values(), key=lambda r: r["rank"])][:2] == ["crp_first", "crp_max"]


def test_histogram_has_five_bins_and_last_holds_100(spark):
    prof = spark.createDataFrame([("a", 1, 100.0), ("b", 1, 20.0), ("c", 1, 19.9), ("d", 1, 80.0)],
                                 "column_name string, missing_count bigint, missing_pct double")
    hist = {r["bin_start"]: r for r in profile.missingness_histogram(prof).collect()}
    assert [hist[b]["count"] for b in (0, 20, 40, 60, 80)] == [1, 1, 0, 0, 2]
    assert hist[80]["bin"] == "80–100%" and hist[80]["severity"] == "High ≥ 80%"
    assert hist[40]["severity"] == "Moderate 40–80%" and hist[0]["severity"] == "Low < 40%"


def test_non_numeric_columns(spark):
    names = [r["column_name"] for r in profile.non_numeric_columns(_matrix(spark)).collect()]
    assert names == ["gender", "race", "insurance", "admission_type", "organisms_cultured", "specimen_types"]


def test_drop_empty_then_flags_then_features(spark):
    m = _matrix(spark)
    dropped = prepare.drop_empty_columns(m)
    assert all(set(r["lab_first"]) == {"wbc"} for r in dropped.collect())
    flagged = prepare.missing_indicators(dropped)
    flags = {r["hadm_id"]: r["lab_missing"] for r in flagged.collect()}
    assert flags[10] == {"wbc_first_missing": 0, "wbc_max_missing": 0}
    assert flags[11] == {"wbc_first_missing": 1, "wbc_max_missing": 1}
    feats = prepare.training_features(flagged)
    assert feats.columns == ["hadm_id", "features", "had_resistance"]
    row = feats.where(F.col("hadm_id") == 11).first()["features"]
    keys = feats.where(F.col("hadm_id") == 11).select(F.map_keys("features")).first()[0]
    assert keys == ["age", "los_hours", "hospital_expire_flag", "wbc_first", "wbc_max",
                         "wbc_first_missing", "wbc_max_missing"]
    assert row["los_hours"] is None and row["wbc_first_missing"] == 1.0


def test_one_hot_drops_lowest_level(spark):
    enc = {r["hadm_id"]: r["indicators"] for r in prepare.one_hot_encode(_matrix(spark), ["admission_type"]).collect()}
    assert enc[10] == {"admission_type_URGENT": 1}
    assert enc[11] == {"admission_type_URGENT": 0}
    empty = prepare.one_hot_encode(_matrix(spark), []).first()["indicators"]
    assert empty == {}
