"""Features known at the first culture, and usual ranges of labs."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from abxray.operators import culture_time, labs, quantiles
from abxray.plans import cohort
from abxray.sources.tables import SCHEMAS
from abxray.sql import reference_sql

from oracle import assert_same, duck

JOBS = {"exposure_before_culture": cohort.exposure_before_culture, "culture_time_matrix": cohort.culture_time_matrix,
        "lab_unit_outliers": cohort.lab_unit_outliers}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", list(JOBS))
def test_job_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name), digits=6)


def hour(n):
    return dt.datetime(2160, 1, 1) + dt.timedelta(hours=n)


def build(spark, name, rows):
    """A table with the given columns set and all others null."""
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


@pytest.fixture
def tables(spark):
    """One admission (made up for the test) whose first culture is taken at hour 10."""
    return {
        "patients": build(spark, "patients", [{"subject_id": 1, "anchor_age": 70, "gender": "F"}]),
        "admissions": build(spark, "admissions", [{"hadm_id": 5, "subject_id": 1}, {"hadm_id": 6, "subject_id": 1}]),
        "d_labitems": build(spark, "d_labitems", [{"itemid": 9, "label": "Lactate"}]),
        "lab_panel": build(spark, "lab_panel", [{"position": 1, "feature_name": "lactate", "match_label": "lactate"}]),
        "antibiotic_names": build(spark, "antibiotic_names", [{"drug_name": "cefepime", "abx_column": "abx_cefepime_hours", "position": 1}]),
        "microbiologyevents": build(spark, "microbiologyevents", [
            {"microevent_id": 1, "hadm_id": 5, "charttime": hour(10), "chartdate": hour(0)},
            {"microevent_id": 2, "hadm_id": 5, "charttime": hour(30), "chartdate": hour(24), "interpretation": "R"}]),
        "labevents": build(spark, "labevents", [
            {"labevent_id": 1, "hadm_id": 5, "itemid": 9, "charttime": hour(2), "storetime": hour(4), "valuenum": 3.0}]),
        "prescriptions": build(spark, "prescriptions", [
            {"pharmacy_id": 1, "hadm_id": 5, "drug": " Cefepime", "starttime": hour(4), "stoptime": hour(40)}]),
    }


def test_only_what_was_known_counts(spark, tables):
    row = culture_time.culture_time_matrix(tables).first()
    assert (row.first_culture_time, row.lab_first, row.lab_max, row.abx_hours, row.had_resistance) == (
        hour(10), {"lactate": 3.0}, {"lactate": 3.0}, {"abx_cefepime_hours": 6}, 1)
    later = [{"labevent_id": 2, "hadm_id": 5, "itemid": 9, "charttime": hour(1), "storetime": hour(11), "valuenum": 9.0},
             {"labevent_id": 3, "hadm_id": 5, "itemid": 9, "charttime": hour(1), "storetime": None, "valuenum": 9.0}]
    orders = [{"pharmacy_id": 2, "hadm_id": 5, "drug": "cefepime", "starttime": hour(10), "stoptime": hour(20)}]
    tables["labevents"] = tables["labevents"].union(tables["labevents"]).union(build(spark, "labevents", later))
    tables["prescriptions"] = tables["prescriptions"].union(tables["prescriptions"]).union(build(spark, "prescriptions", orders))
    assert culture_time.culture_time_matrix(tables).collect() == [row]


def test_exposure_never_exceeds_the_whole_stay(spark, sf0001):
    before = cohort.exposure_before_culture(spark, sf0001).select("hadm_id", F.explode("abx_hours").alias("drug", "hours"))
    from abxray.plans.susceptibility import exposure_hours

    whole = {r.hadm_id: r.asDict() for r in exposure_hours(spark, sf0001).collect()}
    assert all(r.hours <= whole[r.hadm_id][r.drug] for r in before.collect())


def test_quantiles_by_rank(spark):
    chosen = random.Random(2)
    groups = {"a": [1.0, 2.0, 3.0, 10.0], "b": [7.0], "c": [float(chosen.randrange(40)) for _ in range(3001)],
              "d": [chosen.gauss(0, 1) for _ in range(2000)], "e": [5.0] * 900 + [6.0]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k string, v double").repartition(5)
    for fences in (3, 255):
        got = {r.k: (r.low, r.high) for r in quantiles.interpolated_quantiles(df, "k", "v", {"low": 0.25, "high": 0.75}, fences).collect()}
        assert got["a"] == (1.75, 4.75) and got["b"] == (7.0, 7.0)
        for k in "cde":
            low, _, high = statistics.quantiles(groups[k], n=4, method="inclusive")
            assert got[k] == pytest.approx((low, high), abs=1e-12)


def test_a_lab_without_events_has_no_range(spark, tables):
    panel = tables["lab_panel"].union(build(spark, "lab_panel", [{"position": 2, "feature_name": "crp", "match_label": "crp"}]))
    rows = [{"labevent_id": i, "hadm_id": i % 3, "itemid": 9, "valuenum": v} for i, v in enumerate([1.0, 1.1, 1.2, 1.3, 1.4, 1400.0])]
    got = {r.feature_name: tuple(r)[1:] for r in labs.lab_unit_outliers(
        build(spark, "labevents", rows + rows), tables["d_labitems"], panel).collect()}
    assert got["crp"] == (0, None, None, 0, 0, 0)
    assert got["lactate"][0] == 6 and got["lactate"][3:] == (0, 1, 1)
