"""Imputation, models, importance and explanations on small built rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abxray.operators import explain, impute, models


def _features(spark, rows):
    return spark.createDataFrame(rows, "hadm_id bigint, features map<string,double>, had_resistance int")


def test_median_even_count_and_empty_key(spark):
    df = _features(spark, [(i, {"a": v, "b": None}, 0) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])])
    out = {r["hadm_id"]: r["features"] for r in impute.impute_median(df).collect()}
    assert out[4] == {"a": 2.5}
    assert out[0] == {"a": 1.0}


def test_approx_median_is_an_observed_value(spark):
    df = _features(spark, [(i, {"a": float(i) if i % 3 else None}, 0) for i in range(60)])
    filled = impute.impute_median_approx(df).where(F.col("hadm_id") == 0).first()["features"]["a"]
    observed = sorted(float(i) for i in range(60) if i % 3)
    assert filled in observed and abs(observed.index(filled) - len(observed) / 2) <= 1 + 0.01 * len(observed)


def test_iterative_recovers_linear_relation(spark):
    df = _features(spark, [(x, {"x": float(x), "y": 2.0 * x if x < 6 else None}, 0) for x in range(1, 7)])
    out = {r["hadm_id"]: r["features"] for r in impute.impute_iterative(df).collect()}
    assert out[6]["y"] == pytest.approx(12.0, abs=0.05)
    assert out[3]["y"] == 6.0


def test_bayesian_ridge_matches_closed_form_on_well_posed_data():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=200)
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    coef, intercept = impute.bayesian_ridge(xc.T @ xc, xc.T @ yc, float(yc @ yc), xm, ym, 200)
    assert coef == pytest.approx([1.0, -2.0, 0.5], abs=0.05) and intercept == pytest.approx(3.0, abs=0.05)


def _planted(spark, n=300):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        a, b = float(rng.normal()), float(rng.normal())
        rows.append((i, {"a": a, "b": b, "noise": float(rng.normal())}, int(a + 0.3 * b > 0)))
    return _features(spark, rows)


def test_logistic_matches_newton_reference(spark):
    df = _planted(spark, 120)
    fitted = models.fit_logistic(df, ["a", "b", "noise"])
    rows = df.collect()
    x = np.array([[1.0, r["features"]["a"], r["features"]["b"], r["features"]["noise"]] for r in rows])
    y = np.array([r["had_resistance"] for r in rows], dtype=float)
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) + np.r_[0.0, w[1:]]
        h = x.T @ (x * (p * (1 - p))[:, None]) + np.diag([0.0, 1.0, 1.0, 1.0])
        w -= np.linalg.solve(h, g)
    assert [fitted.linear[0]] + fitted.linear[1] == pytest.approx(list(w), abs=1e-6)


def test_tree_beats_baseline_on_planted_signal(spark):
    df = _planted(spark)
    base = models.fit_majority_baseline(df)
    tree = models.fit_decision_tree(df, ["a", "b", "noise"])

    def accuracy(clf):
        scored = models.score_rows(df, clf.scorer())
        return scored.where(F.col("prediction") == F.col("had_resistance")).count() / df.count()

    assert accuracy(tree) > accuracy(base)


def test_ciu_linear_case(spark):
    rows = _features(spark, [(1, {"x1": 0.5, "x2": 1.0}, 1)])
    train = _features(spark, [(2, {"x1": 0.0, "x2": 0.0}, 0), (3, {"x1": 1.0, "x2": 1.0}, 1)])
    ranges = explain.feature_ranges(train)
    scorer = models.expression_scorer(lambda f: F.lit(0.1) + F.lit(0.6) * f["x1"] + F.lit(0.2) * f["x2"])
    feats = explain.explain_all(rows, ranges, scorer).cache()
    got = {r["feature"]: r for r in feats.collect()}
    assert got["x1"]["ci"] == pytest.approx(0.6) and got["x1"]["cu"] == pytest.approx(0.5)
    assert got["x2"]["ci"] == pytest.approx(0.2) and got["x2"]["cu"] == pytest.approx(1.0)
    assert got["x1"]["outval"] == pytest.approx(0.6)
    vocab = spark.createDataFrame([("C", "x1"), ("C", "x2")], "concept string, feature string")
    concepts = explain.explain_concepts(rows, ranges, scorer, vocab, feats, samples=50)
    c = concepts.first()
    assert c["ymin"] == pytest.approx(0.1) and c["ymax"] == pytest.approx(0.9) and c["ci"] == pytest.approx(0.8)
    within = {r["feature"]: r["ci"] for r in explain.explain_within_concept(concepts, feats, vocab, "C").collect()}
    assert within == {"x1": pytest.approx(0.75), "x2": pytest.approx(0.25)}
    pruned = explain.explain_features(rows, ranges, models.expression_scorer(lambda f: f["x1"] * 0 + 0.3))
    assert pruned.count() == 0


def test_batch_scorer_matches_expression_scorer(spark):
    df = _planted(spark, 50)

    def make_predict():
        def predict(x):
            return np.clip(0.5 + 0.25 * x[:, 0], 0.0, 1.0)
        return predict

    batch = models.batch_scorer(make_predict, ["a", "b"])
    expr = models.expression_scorer(lambda f: F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.5 + 0.25 * f["a"])))
    left = {r["hadm_id"]: r["probability"] for r in batch(df).collect()}
    right = {r["hadm_id"]: r["probability"] for r in expr(df).collect()}
    assert left.keys() == right.keys() and all(abs(left[k] - right[k]) < 1e-12 for k in left)


def test_iterative_imputation_is_the_same_however_often_values_are_stored(spark, monkeypatch):
    random = np.random.default_rng(3)
    x = random.normal(size=(60, 5)) @ random.normal(size=(5, 5))
    rows = [(i, {f"f{j}": None if (i * 7 + j * 3) % 11 == j else float(v) for j, v in enumerate(r)}, 0) for i, r in enumerate(x)]
    df = _features(spark, rows)

    def imputed():
        return sorted((r["hadm_id"], sorted(r["features"].items())) for r in impute.impute_iterative(df, max_rounds=2).collect())

    whole = imputed()
    monkeypatch.setattr(impute, "VISITS_REPLAYED", 2)
    replayed = []
    gram = impute._gram
    monkeypatch.setattr(impute, "_gram", lambda state, centre, j, visits: replayed.append(len(visits)) or gram(state, centre, j, visits))
    assert imputed() == whole and max(replayed) == 1


def test_one_scan_serves_several_visits_of_an_imputation(spark, monkeypatch):
    random = np.random.default_rng(5)
    x = random.normal(size=(400, 3)) @ random.normal(size=(3, 8)) + 0.1 * random.normal(size=(400, 8))
    x[random.random(x.shape) < np.arange(8) / 20] = np.nan
    df = _features(spark, [(i, {f"f{j}": None if np.isnan(v) else float(v) for j, v in enumerate(r)}, 0) for i, r in enumerate(x)])
    scans, gram = [], impute._gram
    monkeypatch.setattr(impute, "_gram", lambda *given: scans.append(given) or gram(*given))

    def imputed():
        scans.clear()
        rows = impute.impute_iterative(df, max_rounds=2).orderBy("hadm_id").collect()
        return np.array([[r["features"][f"f{j}"] for j in range(8)] for r in rows]), len(scans)

    together, few = imputed()
    monkeypatch.setattr(impute, "GROUPS_AT_ONCE", 1)
    alone, many = imputed()
    assert together == pytest.approx(alone, abs=1e-6) and (few, many) == (4, 14)


def test_an_expression_explains_rows_without_building_maps(spark):
    df = _planted(spark, 20)
    ranges, by_key = explain.feature_ranges(df), models.expression_scorer(lambda f: F.lit(0.5) + f["a"] / 10)
    samples = explain.scored_feature_samples(df, ranges, by_key)
    assert "map(" not in samples._jdf.queryExecution().optimizedPlan().toString().split("Repartition")[0]

    def explained(scorer):
        return {(r["hadm_id"], r["feature"]): (r["ymin"], r["ymax"]) for r in explain.explain_all(df, ranges, scorer).collect()}

    assert explained(by_key) == explained(lambda rows: by_key(rows))


def test_concept_points_are_drawn_once_for_all_rows(spark):
    df = _planted(spark, 20)
    box = explain.concept_box(df, explain.feature_ranges(df), {"c": ["a", "b"]}, ["a", "b", "noise"], samples=5)
    rows = box.collect()
    assert len(rows) == 7 and all(r["_box"][2] is None and None not in r["_box"][:2] for r in rows)


def test_maps_are_filled_by_position_or_by_name(spark):
    fill = impute.FillValues(("a", "b"), {"a": 1.0, "b": 2.0})
    rows = [(1, {"a": None, "x": 5.0, "b": 7.0}), (2, {"b": None, "a": 3.0}), (3, {"b": None}), (4, None)]
    filled = fill.transform(spark.createDataFrame(rows, "id int, features map<string,double>"))
    assert {r.id: r.features for r in filled.collect()} == {1: {"a": 1.0, "b": 7.0}, 2: {"b": 2.0, "a": 3.0}, 3: {"b": 2.0}, 4: None}
    # Rows whose keys are in order, as in every feature table, need no lookup of each key.
    assert "map_from_arrays" in filled._jdf.queryExecution().analyzed().toString()
