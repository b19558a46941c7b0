"""Random forests: whole trees, the same splits from many tasks, and saved models (all rows are made up)."""

import numpy as np
import pytest

from abxray.operators import forest, models
from abxray.operators.impute import FillValues

KEYS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def noisy(spark):
    random = np.random.default_rng(7)
    x = random.normal(size=(1200, 4)).round(1)
    y = (x[:, 0] + 0.5 * x[:, 1] + random.normal(size=1200) > 0).astype(int)
    rows = [(i, dict(zip(KEYS, v, strict=True)), int(label)) for i, (v, label) in enumerate(zip(x.tolist(), y, strict=True))]
    return spark.createDataFrame(rows, "hadm_id bigint, features map<string,double>, had_resistance int").cache()


def values_of(rows):
    found = rows.orderBy("hadm_id").collect()
    return np.array([[r.features[k] for k in KEYS] for r in found]), np.array([r.had_resistance for r in found])


def test_leaves_are_pure_at_any_depth():
    # Labels alternate along one feature, so a pure tree needs a leaf for every value.
    bins, label = np.arange(200, dtype=np.uint8)[None], (np.arange(200) % 2).astype(np.uint8)
    nodes = forest._grown(bins, label, np.ones(200, np.uint8), 1, np.random.default_rng(1))
    assert (nodes.feature < 0).sum() == 200 and (nodes.share[nodes.leaves(bins)] == label).all()
    again = forest.Nodes.unpacked(nodes.packed())
    assert (again.leaves(bins) == nodes.leaves(bins)).all() and (again.share[again.leaves(bins)] == label).all()


def test_features_without_a_split_are_passed_over():
    # Only the last of 50 features differs, and two equal rows of both classes share a leaf.
    bins = np.zeros((50, 4), np.uint8)
    bins[49] = [0, 1, 2, 2]
    nodes = forest._grown(bins, np.array([0, 1, 0, 1], np.uint8), np.array([1, 1, 3, 1], np.uint8), 3, np.random.default_rng(1))
    assert nodes.share[nodes.leaves(bins)].tolist() == [0, 1, 0.25, 0.25]


@pytest.mark.parametrize("limit", [10**6, 150])
def test_forest_learns_with_few_or_many_tasks(noisy, monkeypatch, limit):
    monkeypatch.setattr(forest, "NODE_ROWS", limit)
    train, (x, y) = noisy.where("hadm_id % 4 > 0"), values_of(noisy.where("hadm_id % 4 = 0"))
    fitted = forest.fit_forest(train, KEYS, "had_resistance", trees=20, seed=3)
    assert len({tree for tree, _, _ in fitted.parts}) == 20 and (len(fitted.parts) > 100) == (limit == 150)
    assert ((fitted.probability(x) > 0.5) == y).mean() > 0.68
    seen, label = values_of(train)
    assert ((fitted.probability(seen) > 0.5) == label).mean() > 0.95  # whole trees know most of their rows
    assert forest.fit_forest(train, KEYS, "had_resistance", trees=20, seed=3).parts == fitted.parts


def test_large_nodes_of_equal_rows_end(spark, monkeypatch):
    monkeypatch.setattr(forest, "NODE_ROWS", 10)
    rows = [(i, dict.fromkeys(KEYS, 1.0), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "hadm_id bigint, features map<string,double>, had_resistance int")
    fitted = forest.fit_forest(df, KEYS, "had_resistance", trees=10)
    assert fitted.probability(np.ones((1, 4)))[0] == pytest.approx(0.25, abs=0.05)
