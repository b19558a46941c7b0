"""Versioned tables: each write is a new ``version=<n>`` folder; readers see the newest.

This gives "replace the table" semantics without deleting earlier output, which
also keeps a reader that is still scanning an older version unaffected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version=") and name[8:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[8:]))
    return sorted(found)


def next_version_path(spark: SparkSession, folder: str) -> str:
    """The folder for the next version under ``folder``."""
    existing = _versions(spark, folder)
    return os.path.join(folder, f"version={(existing[-1] + 1) if existing else 1}")


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version stored under ``folder``."""
    existing = _versions(spark, folder)
    if not existing:
        raise FileNotFoundError(f"no complete version under {folder}")
    return spark.read.parquet(os.path.join(folder, f"version={existing[-1]}"))
