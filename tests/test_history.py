"""A patient's past on arrival, and the time to a drug that works (the small rows are made up)."""

import pytest

from abxray.operators import history
from abxray.plans import cohort
from abxray.sql import reference_sql

from oracle import assert_same, duck
from test_culture_time import build, hour

JOBS = {"resistance_history": cohort.resistance_history, "time_to_effective_therapy": cohort.time_to_effective_therapy}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", list(JOBS))
def test_job_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, root), duck(root), reference_sql(name))


@pytest.fixture(scope="module")
def names(spark):
    return build(spark, "antibiotic_names", [{"drug_name": d, "abx_column": f"abx_{d}_hours", "position": i}
                                             for i, d in enumerate(["cefepime", "vancomycin", "imipenem"])])


def test_only_the_past_counts(spark, names):
    stays = build(spark, "admissions", [{"hadm_id": 1, "subject_id": 7, "admittime": hour(0)}, {"hadm_id": 2, "subject_id": 7, "admittime": hour(100)}])
    events = [
        {"microevent_id": 1, "subject_id": 7, "hadm_id": 1, "micro_specimen_id": 1, "charttime": hour(10), "chartdate": hour(0), "interpretation": "R", "ab_name": "B"},
        {"microevent_id": 2, "subject_id": 7, "hadm_id": None, "micro_specimen_id": 1, "chartdate": hour(24), "interpretation": "R", "ab_name": "A"},
        {"microevent_id": 3, "subject_id": 7, "hadm_id": None, "micro_specimen_id": 2, "chartdate": hour(48)},
        {"microevent_id": 4, "subject_id": 7, "hadm_id": 2, "micro_specimen_id": 3, "chartdate": hour(0), "interpretation": "R", "ab_name": "own"},
        {"microevent_id": 5, "subject_id": 7, "hadm_id": 1, "micro_specimen_id": 4, "charttime": hour(100), "interpretation": "R", "ab_name": "late"}]
    orders = [{"pharmacy_id": 1, "subject_id": 7, "hadm_id": 1, "drug": "Cefepime ", "starttime": hour(90), "stoptime": hour(120)},
              {"pharmacy_id": 2, "subject_id": 7, "hadm_id": 1, "drug": "cefepime", "starttime": hour(9), "stoptime": None}]
    micro, rx = build(spark, "microbiologyevents", events), build(spark, "prescriptions", orders)
    got = {r.hadm_id: tuple(r)[2:] for r in history.resistance_history(stays, micro.union(micro), rx.union(rx), names).collect()}
    assert got[2] == (1, 2, 1, 3, ["A", "B"], 10)
    assert got[1] == (0, 0, 0, None, [], 0)


def test_therapy_is_judged_by_every_result_of_a_drug(spark, names):
    tests = [(1, "CEFEPIME", "S"), (1, "CEFEPIME", "I"), (1, "IMIPENEM", "S"), (1, "VANCOMYCIN", "R"), (1, "VANCOMYCIN", "S"), (2, "OTHER", "S")]
    micro = build(spark, "microbiologyevents", [
        {"microevent_id": i, "hadm_id": 1, "micro_specimen_id": 5, "org_name": "E", "isolate_num": None if n == 2 else n, "charttime": hour(10 + i), "ab_name": a,
         "interpretation": r} for i, (n, a, r) in enumerate(tests)])
    rx = build(spark, "prescriptions", [
        {"pharmacy_id": 1, "hadm_id": 1, "drug": "cefepime", "starttime": hour(10), "stoptime": hour(20)},
        {"pharmacy_id": 2, "hadm_id": 1, "drug": "imipenem", "starttime": hour(2), "stoptime": hour(10)},
        {"pharmacy_id": 3, "hadm_id": 1, "drug": "imipenem", "starttime": hour(33), "stoptime": hour(40)},
        {"pharmacy_id": 4, "hadm_id": 1, "drug": "vancomycin", "starttime": hour(0), "stoptime": hour(15)},
        {"pharmacy_id": 5, "hadm_id": 1, "drug": "vancomycin", "starttime": hour(12), "stoptime": hour(14)}])
    got = {r.isolate_num: tuple(r)[4:] for r in history.time_to_effective_therapy(micro, rx.union(rx), names).collect()}
    assert got == {1: (hour(10), 23, 7), None: (hour(15), None, 0)}
