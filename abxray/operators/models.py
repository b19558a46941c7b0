"""Classifiers over feature rows, and the scorer interface the explainers use.

Feature rows carry ``features`` (a map of doubles with the same keys in every
row).  A *scorer* is any function from such a DataFrame to the same DataFrame
with a ``probability`` column (class-1 probability): a fitted MLlib model, a
column expression, or a user function.  Importance and explanation jobs take a
scorer, so they work for any model.

Six classifiers are offered under stable names.  The single tree fits with MLlib,
the forest and boosting on binned features (``forest``, ``boosting``), logistic regression
by distributed Newton steps.  Only model parameters live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import seeded_uniform
from .boosting import BoostedTrees, fit_boosted_trees
from .common import map_keys_of, ordered_values
from .forest import Forest, fit_forest
from .sampling import with_class_weights

Scorer = Callable[[DataFrame], DataFrame]

MODEL_NAMES = ("dummy_classifier", "logistic", "decision_tree", "random_forest", "hist_gradient_boosting",
               "gradient_boosting")


def feature_vector(keys: list[str], column: str = "features") -> Column:
    """The map's values in ``keys`` order as an MLlib dense vector."""
    return array_to_vector(ordered_values(keys, column))


def expression_scorer(expr: Callable[[Column], Column]) -> Scorer:
    """A scorer from a column expression over the features map, e.g. ``lambda f: f['lactate_max'] / 10``."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("probability", expr(F.col("features")).cast("double"))

    score.expression = expr
    return score


def score_changed(rows: DataFrame, keys: list[str], value: Callable[[Column | int], Column], scorer: Scorer, carried: list[str]) -> DataFrame:
    """The ``carried`` columns and the probability that ``scorer`` gives to features with ``value(i)`` for the i-th of ``keys``.

    An expression that reads keys as ``features[key]`` is handed the map as a list of entries, of
    which Spark's optimizer keeps those keys alone: the map is never built. Other scorers
    need every value, which costs less in one pass over an array.
    """
    expr = getattr(scorer, "expression", None)
    if expr is not None:
        entries = F.create_map(*[part for i, k in enumerate(keys) for part in (F.lit(k), value(i))])
        return rows.select(*carried, expr(entries).cast("double").alias("probability"))
    places = F.sequence(F.lit(0), F.lit(len(keys) - 1))
    features = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.transform(places, value))
    return scorer(rows.select(*carried, features.alias("features")))


def batch_scorer(make_predict: Callable[[], Callable[[np.ndarray], np.ndarray]], keys: list[str],
                 batch_size: int = 4096) -> Scorer:
    """A scorer from a Python model: ``make_predict()`` returns a function mapping an
    (rows x keys) array to class-1 probabilities.

    Rows reach the model in Arrow batches through ``predict_batch_udf``; the model is
    built once per Python worker, never per row.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    udf = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[len(keys)]])

    def score(df: DataFrame) -> DataFrame:
        values = F.transform(ordered_values(keys), lambda v: F.coalesce(v, F.lit(float("nan"))))
        return df.withColumn("probability", udf(values))

    return score


def with_prediction(df: DataFrame) -> DataFrame:
    """prediction = 1 when probability > 0.5, else 0 (exactly 0.5 gives 0)."""
    return df.withColumn("prediction", (F.col("probability") > F.lit(0.5)).cast("int"))


@dataclass
class FittedClassifier:
    """A fitted model and the feature order it was trained on."""

    name: str
    keys: list[str]
    model: object = None
    constant: float | None = None
    linear: tuple[float, list[float]] | None = None
    info: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (class 1) to feature rows."""
        if self.constant is not None:
            return df.withColumn("probability", F.lit(float(self.constant)))
        if self.linear is not None:
            intercept, weights = self.linear
            terms = F.zip_with(ordered_values(self.keys), F.array(*map(F.lit, weights)).cast("array<double>"), lambda x, w: w * x)
            eta = F.aggregate(terms, F.lit(intercept), lambda total, term: total + term)
            return df.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))
        if isinstance(self.model, (BoostedTrees, Forest)):
            return batch_scorer(lambda: self.model.probability, self.keys)(df)
        model = self.model.copy()
        model.setFeaturesCol("_fv")
        model.setPredictionCol("probability")  # each leaf predicts its share of class 1
        return model.transform(df.withColumn("_fv", feature_vector(self.keys))).drop("_fv")

    def scorer(self) -> Scorer:
        return self.score


def _prepared(train: DataFrame, keys: list[str], label: str) -> DataFrame:
    return train.select(feature_vector(keys).alias("_fv"), F.col(label).cast("double").alias("_label"))


def fit_majority_baseline(train: DataFrame, keys: list[str] | None = None, label: str = "had_resistance",
                          **_) -> FittedClassifier:
    """Always predicts the label most frequent in training rows (0 on a tie)."""
    counts = {r[label]: r["c"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    majority = 1 if counts.get(1, 0) > counts.get(0, 0) else 0
    return FittedClassifier("dummy_classifier", keys or [], constant=float(majority), info={"majority": majority})


def _logistic_pass(rows: DataFrame, width: int, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss, gradient and Hessian at ``w`` (intercept first), from one scan.

    Each task reduces its rows to O(width^2) numbers; the driver only adds them up.
    """
    d = width + 1
    iu = np.triu_indices(d)

    def partial(batches):
        import pandas as pd

        loss, grad, hess = 0.0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.hstack([np.ones((len(pdf), 1)), np.stack(pdf["_x"].to_numpy()).astype(float)])
            y = pdf["_y"].to_numpy(dtype=float)
            eta = x @ w
            p = 0.5 * (1.0 + np.tanh(0.5 * eta))
            loss += float(np.sum(np.logaddexp(0.0, eta) - y * eta))
            grad += x.T @ (p - y)
            hess += x.T @ (x * (p * (1.0 - p))[:, None])
        values = np.concatenate([[loss], grad, hess[iu]])
        yield pd.DataFrame({"idx": np.arange(len(values), dtype=np.int64), "v": values})

    sums = dict(
        (r["idx"], r["v"]) for r in rows.mapInPandas(partial, "idx long, v double")
        .groupBy("idx").agg(F.sum("v").alias("v")).collect()
    )
    values = np.array([sums.get(i, 0.0) for i in range(1 + d + len(iu[0]))])
    hess = np.zeros((d, d))
    hess[iu] = values[1 + d:]
    return float(values[0]), values[1:1 + d], hess + np.triu(hess, 1).T


def fit_logistic(train: DataFrame, keys: list[str], label: str = "had_resistance", penalty: float = 1.0,
                 max_iter: int = 100, tol: float = 1e-10, **_) -> FittedClassifier:
    """L2 logistic regression: minimise 0.5 * penalty * |w|^2 + summed log loss, intercept unpenalised.

    Solved by damped Newton steps on raw (unstandardised) features.  Each step is
    one distributed pass returning the gradient and Hessian, so a fit takes a
    dozen or so passes whatever the row count.
    """
    rows = train.select(ordered_values(keys).alias("_x"),
                        F.col(label).cast("double").alias("_y")).cache()
    d = len(keys) + 1
    ridge = np.full(d, penalty)
    ridge[0] = 0.0
    w = np.zeros(d)
    best = None
    for _ in range(max_iter):
        loss, grad, hess = _logistic_pass(rows, len(keys), w)
        objective = loss + 0.5 * float(np.sum(ridge * w * w))
        if best is not None and objective > best[0] + 1e-12 * abs(best[0]):
            w = (w + best[1]) / 2.0  # overshoot: back off toward the last accepted point
            continue
        best = (objective, w.copy())
        step = np.linalg.solve(hess + np.diag(ridge) + 1e-12 * np.eye(d), grad + ridge * w)
        w = w - step
        if np.max(np.abs(step)) < tol * max(1.0, float(np.max(np.abs(w)))):
            break
    rows.unpersist()
    return FittedClassifier("logistic", keys, linear=(float(w[0]), [float(v) for v in w[1:]]))


def fit_decision_tree(train: DataFrame, keys: list[str], label: str = "had_resistance", seed: int = 42,
                      **_) -> FittedClassifier:
    """One Gini tree of depth at most 4; probability is the leaf's share of class 1."""
    # Grown as a regression on the 0/1 label. Its variance is half the Gini impurity, so the splits are the
    # same, and each leaf keeps its share of class 1: MLlib's classification trees merge sibling
    # leaves that predict the same class, which loses their different shares.
    dt = DecisionTreeRegressor(featuresCol="_fv", labelCol="_label", maxDepth=4, impurity="variance", maxBins=255,
                               minInstancesPerNode=1, seed=seed)
    return FittedClassifier("decision_tree", keys, dt.fit(_prepared(train, keys, label)))


def fit_random_forest(train: DataFrame, keys: list[str], label: str = "had_resistance", seed: int = 42, trees: int = 100,
                      **_) -> FittedClassifier:
    """Bootstrapped Gini trees, sqrt(features) tried per split, of any depth."""
    return FittedClassifier("random_forest", keys, fit_forest(train, keys, label, trees, seed))


def fit_gradient_boosting(train: DataFrame, keys: list[str], label: str = "had_resistance", **_) -> FittedClassifier:
    """Classic boosting on log loss: 100 depth-3 regression trees, rate 0.1, all rows every round."""
    model = fit_boosted_trees(train, keys, label, rounds=100, depth=3, rate=0.1, by_count=True)
    return FittedClassifier("gradient_boosting", keys, model, info={"rounds": len(model.trees)})


def fit_hist_boosting(train: DataFrame, keys: list[str], label: str = "had_resistance", seed: int = 42,
                      max_rounds: int = 300, patience: int = 20, validation_fraction: float = 0.1,
                      **_) -> FittedClassifier:
    """Boosted depth-5 trees on 255-bin features, rate 0.05, L2 penalty 0.1, balanced class weights.

    A seeded 10% of training rows is held out, and boosting stops once ``patience``
    rounds brought no lower loss on them.
    """
    model = fit_boosted_trees(
        with_class_weights(train, label), keys, label, rounds=max_rounds, depth=5, rate=0.05, l2=0.1, least_rows=20,
        weight=F.col("weight"), held_out=seeded_uniform(seed, "early_stopping", "hadm_id") < F.lit(validation_fraction),
        patience=patience)
    return FittedClassifier("hist_gradient_boosting", keys, model, info={"rounds": len(model.trees)})


FITTERS = {
    "dummy_classifier": fit_majority_baseline,
    "logistic": fit_logistic,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "hist_gradient_boosting": fit_hist_boosting,
    "gradient_boosting": fit_gradient_boosting,
}


def validate_model_names(names) -> list[str]:
    unknown = [n for n in names if n not in FITTERS]
    if unknown:
        raise ValueError(f"unknown model name(s): {', '.join(unknown)}; choose from {', '.join(MODEL_NAMES)}")
    return list(names)


def fit_model(name: str, train: DataFrame, keys: list[str] | None = None, seed: int = 42) -> FittedClassifier:
    validate_model_names([name])
    keys = keys if keys is not None else map_keys_of(train, "features")
    return FITTERS[name](train, keys=keys, seed=seed)


def score_rows(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply a scorer and derive the class prediction."""
    return with_prediction(scorer(df))
