"""Streaming upserts survive a stop and resume; training files round-trip by key."""

import os

import pytest
from pyspark.sql import functions as F

from abxray.operators import cohort, labs
from abxray.sources.exchange import ExchangeError, read_training_files, write_training_files
from abxray.sources.tables import read_table
from abxray.streaming import jobs
from abxray.streaming.upsert import read_current


def _chunks(spark, root, table, folder, parts):
    """Copy a table into ``parts`` files, in stored order, to be streamed one file per batch."""
    df = read_table(spark, root, table)
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_lab_stream_resumes_from_checkpoint(spark, sf0001, tmp_path):
    files = _chunks(spark, sf0001, "labevents", str(tmp_path / "all"), 4)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    items, panel = read_table(spark, sf0001, "d_labitems"), read_table(spark, sf0001, "lab_panel")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, incoming / os.path.basename(f))
        q = jobs.lab_first_peak_stream(spark, str(incoming), items, panel, table, checkpoint, files_per_batch=1)
        q.awaitTermination()  # each run processes what has arrived, then stops
    streamed = read_current(spark, table, ["hadm_id", "feature_name"])
    batch = labs.lab_first_peak_long(read_table(spark, sf0001, "labevents"), items, panel)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_resistance_stream_ignores_repeated_rows(spark, sf0001, tmp_path):
    micro = read_table(spark, sf0001, "microbiologyevents")
    folder = str(tmp_path / "micro")
    micro.unionByName(micro.limit(40)).write.parquet(folder)
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.resistance_target_stream(spark, folder, table, checkpoint).awaitTermination()
    streamed = read_current(spark, table, ["hadm_id"])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, cohort.resistance_target(micro).collect()))


def _training(spark):
    rows = [("median", 1, {"a": 1.0, "b": 2.0}, 0), ("median", 2, {"a": 3.0, "b": 4.5}, 1),
            ("iterative", 1, {"a": 1.0, "b": 2.25}, 0), ("iterative", 2, {"a": 3.0, "b": 4.5}, 1)]
    return spark.createDataFrame(rows, "imputer string, hadm_id bigint, features map<string,double>, "
                                       "had_resistance int")


def test_training_files_round_trip_by_key(spark, tmp_path):
    both = _training(spark)
    write_training_files(both, str(tmp_path))
    back = read_training_files(spark, str(tmp_path))
    assert sorted((r[0], r[1], tuple(sorted(r[2].items())), r[3]) for r in back.collect()) == sorted(
        (r[0], r[1], tuple(sorted(r[2].items())), r[3]) for r in both.collect())


def test_training_files_with_different_keys_fail(spark, tmp_path):
    write_training_files(_training(spark), str(tmp_path))
    extra = spark.createDataFrame([(3, 1)], "hadm_id bigint, had_resistance int")
    extra.write.mode("append").option("header", True).csv(str(tmp_path / "labels"))
    with pytest.raises(ExchangeError):
        read_training_files(spark, str(tmp_path)).collect()


def test_exact_glob_matches_only_the_path(tmp_path):
    from glob import glob

    (tmp_path / "labevents.parquet").mkdir()
    (tmp_path / "labevents.parquet.bak").mkdir()
    assert glob(jobs.exact_glob(str(tmp_path / "labevents.parquet"))) == [str(tmp_path / "labevents.parquet")]


def test_versioned_table_reads_newest_and_keeps_older(spark, tmp_path):
    from abxray.sources.versions import next_version_path, read_latest

    folder = str(tmp_path / "t")
    spark.range(3).write.parquet(next_version_path(spark, folder))
    spark.range(5).write.parquet(next_version_path(spark, folder))
    assert read_latest(spark, folder).count() == 5
    assert sorted(os.listdir(folder)) == ["version=1", "version=2"]
