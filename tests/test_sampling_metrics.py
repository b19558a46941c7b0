"""Seeded draws and splits, class weights, and metrics on hand-built rows."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from abxray.operators import sampling


def _rows(spark, n, positives):
    return spark.createDataFrame([(i, 1 if i < positives else 0) for i in range(n)],
                                 "hadm_id bigint, had_resistance int")


def test_balanced_sample_is_exact_and_partition_independent(spark):
    df = _rows(spark, 500, 120)
    a = {r["hadm_id"] for r in sampling.balanced_sample(df, 100, seed=42).collect()}
    b = {r["hadm_id"] for r in sampling.balanced_sample(df.repartition(7), 100, seed=42).collect()}
    assert a == b and len(a) == 200
    assert sum(1 for i in a if i < 120) == 100
    c = {r["hadm_id"] for r in sampling.balanced_sample(df, 100, seed=7).collect()}
    assert c != a


def test_balanced_sample_fails_on_short_class(spark):
    with pytest.raises(sampling.SampleSizeError):
        sampling.balanced_sample(_rows(spark, 50, 10), 20)


def test_cutoff_refines_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 3)
    monkeypatch.setattr(sampling, "HIST_BITS", 2)
    df = _rows(spark, 300, 0)
    picked = sampling.smallest_by_hash(df, 37, 42, "t", "hadm_id")
    monkeypatch.setattr(sampling, "BOUNDARY_ROWS", 10**9)
    again = sampling.smallest_by_hash(df, 37, 42, "t", "hadm_id")
    assert {r[0] for r in picked.collect()} == {r[0] for r in again.collect()}
    assert picked.count() == 37


def test_train_test_split_takes_ceil(spark):
    split = sampling.train_test_split(_rows(spark, 101, 30), 0.3, 42)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": math.ceil(0.3 * 101), "train": 101 - math.ceil(0.3 * 101)}


def test_grouped_split_keeps_patients_together(spark):
    df = spark.createDataFrame([(i, i % 17) for i in range(200)], "hadm_id bigint, subject_id bigint")
    split = sampling.grouped_train_test_split(df, "subject_id", 0.3, 42)
    per_subject = split.groupBy("subject_id").agg(F.countDistinct("split").alias("k")).collect()
    assert all(r["k"] == 1 for r in per_subject)
    test_subjects = split.where(F.col("split") == "test").select("subject_id").distinct().count()
    assert test_subjects == math.ceil(0.3 * 17)


def test_group_k_fold_laws(spark):
    rows = [(i, i % 23) for i in range(300)] + [(1000 + i, 99) for i in range(40)]
    df = spark.createDataFrame(rows, "microevent_id bigint, hadm_id bigint")
    folded = sampling.group_k_fold(df, 5, "hadm_id")
    assert folded.count() == df.count()
    assert all(r["k"] == 1 for r in folded.groupBy("hadm_id").agg(F.countDistinct("fold").alias("k")).collect())
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 40


def test_class_weights_example(spark):
    w = sampling.with_class_weights(_rows(spark, 10, 2))
    got = {r["had_resistance"]: r["weight"] for r in w.select("had_resistance", "weight").distinct().collect()}
    assert got == {0: 0.625, 1: 2.5}


def _scored(spark, pairs):
    return spark.createDataFrame([(i, y, p) for i, (y, p) in enumerate(pairs)],
                                 "hadm_id bigint, had_resistance int, prediction int")
