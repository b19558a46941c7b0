"""Boosted trees, their early stopping, and leaves that keep their class shares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abxray.operators import boosting, models


def frame(spark, rows):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(rows)],
                                 "hadm_id bigint, features map<string,double>, had_resistance int")


@pytest.fixture(scope="module")
def planted(spark):
    random = np.random.default_rng(4)
    x = random.normal(size=(900, 3))
    y = (x[:, 0] * x[:, 1] + 0.3 * random.normal(size=900) > 0).astype(int)
    return frame(spark, [({"a": a, "b": b, "c": c}, int(label)) for (a, b, c), label in zip(x.tolist(), y, strict=True)])


def test_leaf_value_by_hand(spark):
    df = frame(spark, [({"a": 1.0}, 0), ({"a": 1.0}, 0), ({"a": 2.0}, 1), ({"a": 3.0}, 1)])
    model = boosting.fit_boosted_trees(df, ["a"], "had_resistance", rounds=2, depth=1, rate=0.05, l2=0.1)
    # All start at even odds: gradient 1/2 and curvature 1/4 a row, so a leaf of two rows steps by 1 / (1/2 + 0.1).
    first, second = model.trees
    assert model.start == 0 and first.threshold[0] == 1.0
    assert first.value[1:].tolist() == pytest.approx([-0.05 / 0.6, 0.05 / 0.6])
    p = 1 / (1 + np.exp(-0.05 / 0.6))
    assert second.value[2] == pytest.approx(0.05 * 2 * (1 - p) / (2 * p * (1 - p) + 0.1))


def test_leaves_hold_enough_rows_and_weights_count(spark):
    df = frame(spark, [({"a": float(i)}, int(i == 9)) for i in range(10)]).withColumn("w", F.when(F.col("had_resistance") == 1, 9.0).otherwise(1.0))
    model = boosting.fit_boosted_trees(df, ["a"], "had_resistance", rounds=1, depth=1, rate=1.0, least_rows=3, weight=F.col("w"))
    assert model.start == pytest.approx(0) and model.trees[0].threshold[0] == 6.0
    assert model.trees[0].value[2] == pytest.approx((4.5 - 1.0) / (0.25 * 11))


def test_same_model_from_many_tasks(planted, monkeypatch):
    keys = ["a", "b", "c"]

    def fit():
        return boosting.fit_boosted_trees(planted, keys, "had_resistance", rounds=3, depth=3, rate=0.3, l2=0.1)

    one = fit()
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(boosting, "SUMS_AT_ONCE", 2)
    monkeypatch.setattr(boosting, "TREES_REPLAYED", 2)
    many = fit()
    x = np.random.default_rng(9).normal(size=(50, 3))
    assert many.probability(x) == pytest.approx(one.probability(x), abs=1e-9)


def test_stops_without_progress():
    falling = [1.0, 0.9, 0.8]
    assert not boosting.stopped(falling, 3)
    assert not boosting.stopped([*falling, 0.81, 0.79, 0.85], 3)
    assert boosting.stopped([*falling, 0.81, 0.8, 0.85], 3)


def test_main_model_stops_early_and_learns(planted):
    fitted = models.fit_hist_boosting(planted, ["a", "b", "c"], max_rounds=25, patience=2)
    assert 2 < fitted.info["rounds"] <= 25 and len(fitted.model.losses) == fitted.info["rounds"] + 1
    scored = models.score_rows(planted, fitted.scorer())
    assert scored.where("prediction = had_resistance").count() > 0.8 * 900


def test_missing_values_go_with_the_lowest(spark):
    df = frame(spark, [({"a": v}, y) for v, y in [(None, 0), (1.0, 0), (5.0, 1), (6.0, 1)] * 5])
    model = boosting.fit_boosted_trees(df, ["a"], "had_resistance", rounds=3, depth=3, rate=1.0, by_count=True)
    got = {r["features"]["a"]: r["probability"] for r in models.FittedClassifier("boosting", ["a"], model).score(df).collect()}
    assert got[None] == got[1.0] < 0.1 and got[5.0] > 0.9


@pytest.mark.parametrize("fit", [models.fit_decision_tree, lambda df, keys: models.fit_random_forest(df, keys, trees=5)])
def test_sibling_leaves_of_one_class_keep_their_shares(spark, fit):
    rows = [({"a": 0.0}, int(i < 6)) for i in range(10)] + [({"a": 1.0}, int(i < 9)) for i in range(10)]
    df = frame(spark, rows * 20)
    got = {r["features"]["a"]: r["probability"] for r in fit(df, ["a"]).score(df).collect()}
    assert got[0.0] == pytest.approx(0.6, abs=0.1) and got[1.0] == pytest.approx(0.9, abs=0.06)


def test_one_split_a_feature_and_node_reaches_the_driver(planted, monkeypatch):
    seen = []
    grow = boosting._grow
    monkeypatch.setattr(boosting, "_grow", lambda tree, splits, *rest: seen.append(splits) or grow(tree, splits, *rest))
    boosting.fit_boosted_trees(planted, ["a", "b", "c"], "had_resistance", rounds=1, depth=3, rate=0.3)
    assert [s.shape for s in seen] == [(3, 1), (3, 2), (3, 4)] and all(s.nbytes == 64 * s.size for s in seen)


def test_only_the_best_split_of_each_task_reaches_the_driver(planted, monkeypatch):
    seen = []
    grow = boosting._grow
    monkeypatch.setattr(boosting, "_grow", lambda tree, splits, *rest: seen.append(splits) or grow(tree, splits, *rest))
    monkeypatch.setattr(boosting, "ROWS_PER_PARTITION", 300)
    monkeypatch.setattr(boosting, "SUMS_AT_ONCE", 1)
    boosting.fit_boosted_trees(planted, ["a", "b", "c"], "had_resistance", rounds=1, depth=2, rate=0.3)
    assert [(s["gain"] > 0).sum(0).tolist() for s in seen] == [[1], [1, 1]]


def test_few_rows_need_no_job_for_each_level(spark, planted):
    keys, tracker = ["a", "b", "c"], spark.sparkContext.statusTracker()

    def jobs(rounds):
        group = f"boosting-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        boosting.fit_boosted_trees(planted, keys, "had_resistance", rounds=rounds, depth=3, rate=0.3)
        return len(tracker.getJobIdsForGroup(group))

    try:
        assert jobs(12) == jobs(2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
