"""Risks from scores, reliability by group, and the influence of concepts (all rows are made up)."""

import random

import numpy as np
import pytest

from abxray.operators import calibration, explain
from abxray.plans import modeling


def test_risk_is_the_closest_never_falling_function(spark):
    # Scores 0.2 and 0.4 are in the wrong order, so both take their common share.
    rows = [(0.1, 0), (0.2, 1), (0.2, 0), (0.2, 1), (0.4, 0), (0.8, 1)]
    risk = calibration.fit_risk(spark.createDataFrame(rows, "score double, had_resistance int"))
    asked = spark.createDataFrame([(s,) for s in (0.0, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 1.0)], "score double")
    assert [r.risk for r in risk.transform(asked).collect()] == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.5, 0.75, 1, 1])


def test_area_of_each_group_matches_all_pairs(spark):
    chosen = random.Random(6)
    rows = [(g, round(chosen.random(), 1 if g == "a" else 9), chosen.randrange(2)) for g in "ab" for _ in range(300)] + [("c", 0.5, 1)]
    got = {r.g: r.auc for r in calibration.grouped_auc(spark.createDataFrame(rows, "g string, score double, had_resistance int"), ["g"]).collect()}
    for g in "ab":
        ones, zeros = (np.array([s for h, s, y in rows if h == g and y == c]) for c in (1, 0))
        difference = ones[:, None] - zeros
        assert got[g] == pytest.approx(((difference > 0) + 0.5 * (difference == 0)).mean())
    assert got["c"] is None


def test_groups_are_compared_by_their_plain_name(spark):
    rows = [("white", 1, 0.9, 0.8), ("WHITE ", 0, 0.2, 0.1), (None, 1, 0.4, 0.3), (" ", 1, 0.6, 0.5), ("unknown", 0, 0.7, 0.6)]
    got = calibration.subgroup_audit(spark.createDataFrame(rows, "race string, had_resistance int, score double, risk double"), ["race"])
    assert {r.group: tuple(r)[2:] for r in got.collect()} == {
        "WHITE": (2, 0.5, pytest.approx(0.45), 1.0, 1.0, 1.0), "UNKNOWN": (3, pytest.approx(2 / 3), pytest.approx(1.4 / 3), 0.0, 0.5, 0.5)}


def test_influence_of_concepts_by_class(spark, sf001):
    explained = spark.createDataFrame([(1, "b", 0.4, 1.0, 0.2), (2, "b", 0.3, 0.0, -0.1), (1, "a", 0.3, 0.5, 0.0), (2, "a", 0.3, 0.5, 0.0), (3, "a", 0.0, 0.0, 0.0)],
                                      "hadm_id int, concept string, ci double, cu double, cinfl double")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "hadm_id int, had_resistance int")
    got = {(r.concept, r.had_resistance): tuple(r)[2:] for r in explain.concept_influence(explained, labels).collect()}
    assert got == {("b", 1): (2, pytest.approx(0.35), 0.5, pytest.approx(0.05), 0.5, 1),
                   ("a", 1): (2, 0.3, 0.5, 0.0, 0.0, 2), ("a", 0): (1, 0.0, 0.0, 0.0, 0.0, 1)}
    rows = modeling.concept_influence_summary(spark, sf001).collect()
    assert len({r.n_rows for r in rows}) == 1 and all(0 <= r.mean_ci <= 1 and abs(r.mean_cinfl) <= r.mean_ci / 2 + 1e-12 for r in rows)
    members = {}
    for r in spark.read.parquet(f"{sf001}/concept_vocabulary.parquet").collect():
        members.setdefault(r.concept, set()).add(r.feature)
    for r in rows:
        if members[r.concept].isdisjoint({"lactate_max", "wbc_max"}):
            assert (r.mean_ci, r.mean_cu, r.mean_cinfl, r.positive_share) == (0, 0, 0, 0)
