"""Saved models, predictions for other admissions, drift between periods, and draws that must be exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from abxray.operators import  models, sampling
from abxray.plans import susceptibility, training

KEYS = ["age", "other"]


def rows_by_rule(spark, n, period="a", reverse=False, seed=1):
    """Admissions (made up) that resist exactly if the age is above 60, or below, if reversed."""
    random = np.random.default_rng(seed)
    ages = random.integers(20, 100, n)
    rows = [(seed * 10_000 + i, {"age": float(a), "other": None if i % 9 == 0 else float(random.normal())}, int((a > 60) != reverse), period)
            for i, a in enumerate(ages.tolist())]
    return spark.createDataFrame(rows, "hadm_id bigint, features map<string,double>, had_resistance int, period string")


def test_per_test_table_learns_from_chosen_folds(spark, sf0001):
    dataset = susceptibility.susceptibility_dataset(spark, sf0001, write=False).cache()
    learned = {}
    for folds in ((0, 1, 2, 3, 4), (0, 1)):
        rows = susceptibility.susceptibility_training_set(spark, sf0001, folds).collect()
        keys = {tuple(r.features) for r in rows}
        assert len(rows) == dataset.count() and len(keys) == 1 and not any(v is None for r in rows for v in r.features.values())
        learned[folds] = rows[0].features.keys()
    organisms = {r.organism for r in dataset.where("fold < 2").collect() if r.organism is not None}
    shown = {k.removeprefix("organism_") for k in learned[0, 1] if k.startswith("organism_")}
    assert shown == set(sorted(organisms)[1:])


def test_a_class_without_rows_is_an_error(spark):
    df = rows_by_rule(spark, 50).where("had_resistance = 1")
    with pytest.raises(sampling.SampleSizeError):
        sampling.balanced_sample(df, training._n(df, None))


def test_explanation_set_takes_the_smaller_class_whole(spark):
    df = spark.range(5000).select(F.col("id").alias("hadm_id"), (F.col("id") % 4 == 0).cast("int").alias("had_resistance"), F.lit("test").alias("split"))
    counts = {r.had_resistance: r["count"] for r in training.explanation_set(df, None).groupBy("had_resistance").count().collect()}
    assert counts == {0: 1250, 1: 1250}


def test_given_columns_are_encoded(spark, sf0001):
    made = training.prepare_training_set(spark, sf0001, max_rounds=1, write=False, encode=("gender",))
    plain = training.training_features(spark, sf0001).first().features
    assert {frozenset(r.features) - set(plain) for r in made.collect()} == {frozenset(["gender_M"])}
