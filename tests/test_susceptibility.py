"""Antibiotic exposure and the per-test table on hand-built rows, with awkward cases."""

from pyspark.sql import functions as F
from abxray.sources.tables import read_tables


def _names(spark):
    return spark.createDataFrame(
        [("vancomycin", "abx_vancomycin_hours", 1), ("vancomycin oral liquid", "abx_vancomycin_hours", 1),
         ("cefepime", "abx_cefepime_hours", 2)], "drug_name string, abx_column string, position int")


def _rx(spark):
    # Made-up orders: an overlap, a repeated delivery, a reversed span, an open span and saline.
    rows = [(1, 10, "2160-01-01 00:00:00", "2160-01-01 10:30:00", " Vancomycin "),
            (2, 10, "2160-01-01 05:00:00", "2160-01-01 07:00:00", "VANCOMYCIN ORAL LIQUID"),
            (2, 10, "2160-01-01 05:00:00", "2160-01-01 07:00:00", "VANCOMYCIN ORAL LIQUID"),
            (3, 10, "2160-01-02 00:00:00", "2160-01-01 00:00:00", "cefepime"),
            (4, 11, "2160-01-02 00:00:00", None, "cefepime"),
            (5, 11, "2160-01-02 00:00:00", "2160-01-03 00:00:00", "Sodium Chloride 0.9%")]
    return spark.createDataFrame(rows, "pharmacy_id bigint, hadm_id bigint, starttime string, stoptime string, "
                                       "drug string").selectExpr(
        "pharmacy_id", "hadm_id", "cast(starttime as timestamp_ntz) starttime",
        "cast(stoptime as timestamp_ntz) stoptime", "drug")


def test_per_test_rows_share_admission_values(spark, sf001):
    from abxray.plans.susceptibility import susceptibility_matrix

    m = susceptibility_matrix(spark, sf001).cache()
    assert m.groupBy("microevent_id").count().where(F.col("count") > 1).count() == 0
    shared = m.groupBy("hadm_id").agg(
        F.countDistinct("age", "los_hours", "abx_total_exposure_hours").alias("k"),
        F.countDistinct(F.to_json("lab_first")).alias("labs"))
    assert shared.where((F.col("k") > 1) | (F.col("labs") > 1)).count() == 0
    assert m.where(F.col("abx_hours").isNull() | F.col("lab_first").isNull()).count() == 0
    assert m.where(F.size("abx_hours") != 32).count() == 0
    t = read_tables(spark, sf001, ("microbiologyevents",))
    tested = t["microbiologyevents"].where("ab_name is not null and interpretation is not null")
    assert m.count() <= tested.select("microevent_id").distinct().count()
    assert m.where((F.col("interpretation") == "R") != (F.col("is_resistant") == 1)).count() == 0


def test_per_test_features_tell_tests_of_one_admission_apart(spark):
    from abxray.plans.susceptibility import per_test_features

    # Made-up rows: two tests of one admission, and one with nothing known but its antibiotic.
    shared = "cast(map('lactate', {}) as map<string,double>)"
    rows = spark.sql(" union all ".join(
        f"select {i} microevent_id, {h} hadm_id, 0 fold, 60 age, 5 los_hours, 0 hospital_expire_flag, "
        f"0 abx_unique_drugs_count, 0 abx_total_exposure_hours, {shared.format(lab)} lab_first, "
        f"{shared.format(lab)} lab_max, map('abx_cefepime_hours', 3L) abx_hours, {org} specimen_type, {org} organism, "
        f"'{drug}' antibiotic_tested, {org} gender, {org} race, {org} insurance, {org} admission_type, 1 is_resistant"
        for i, h, lab, org, drug in ((1, 10, "2.0", "'A'", "CEFEPIME"), (2, 10, "2.0", "'A'", "VANCOMYCIN"),
                                     (3, 11, "null", "cast(null as string)", "VANCOMYCIN"))))
    found = {r["microevent_id"]: r["features"] for r in per_test_features(rows).collect()}
    assert [found[i]["antibiotic_tested_VANCOMYCIN"] for i in (1, 2, 3)] == [0.0, 1.0, 1.0]
    assert [found[i]["lactate_first_missing"] for i in (1, 2, 3)] == [0.0, 0.0, 1.0]
    assert found[1].keys() == found[2].keys() == found[3].keys()
    assert found[3]["abx_cefepime_hours"] == 3.0 and found[3]["lactate_first"] is None
