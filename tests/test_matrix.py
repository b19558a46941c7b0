"""Admission matrix and its parts, checked against the reference SQL on the test tables."""

import pytest

from abxray.operators import labs
from abxray.sources.tables import SchemaError, load_source_tables, read_table
from abxray.sql import reference_sql

from oracle import assert_same, duck

TABLES = ("patients", "admissions", "d_labitems", "labevents", "microbiologyevents", "prescriptions",
          "lab_panel", "antibiotic_names", "concept_vocabulary")


def test_source_counts_match(spark, sf001):
    assert_same(load_source_tables(spark, sf001), duck(sf001), reference_sql("load_source_tables"))


def test_missing_required_column_is_named(spark, tmp_path):
    bad = tmp_path / "tables"
    spark.createDataFrame([(1, "M")], "subject_id bigint, gender string").write.parquet(str(bad / "patients.parquet"))
    with pytest.raises(SchemaError, match="patients.*anchor_age"):
        read_table(spark, str(bad), "patients")


def test_first_value_takes_lowest_at_earliest_time_and_ignores_repeats(spark):
    # Made-up measurements: two results at the same earliest minute, one repeated row.
    events = spark.createDataFrame(
        [(1, 10, "2160-01-01 08:00:00", 5.0), (1, 10, "2160-01-01 08:00:00", 3.0),
         (1, 10, "2160-01-01 09:00:00", 9.0), (1, 10, "2160-01-01 09:00:00", 9.0),
         (1, 11, "2160-01-01 07:00:00", 4.0), (None, 10, "2160-01-01 06:00:00", 1.0),
         (2, 12, "2160-01-02 07:00:00", 1.0)],
        "hadm_id bigint, itemid bigint, charttime string, valuenum double",
    ).selectExpr("hadm_id", "itemid", "cast(charttime as timestamp_ntz) charttime", "valuenum")
    items = spark.createDataFrame([(10, "Glucose"), (11, "glucose "), (12, None)], "itemid bigint, label string")
    panel = spark.createDataFrame([(1, "glucose", "glucose"), (2, "crp", "c-reactive protein")],
                                  "position int, feature_name string, match_label string")
    rows = labs.lab_first_peak(events, items, panel).collect()
    assert len(rows) == 1
    assert rows[0]["lab_first"] == {"glucose": 3.0, "crp": None}
    assert rows[0]["lab_max"] == {"glucose": 9.0, "crp": None}
