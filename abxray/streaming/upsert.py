"""An upsert sink for streaming aggregates: a keyed table kept as a per-batch changelog.

Each micro-batch writes the rows of the keys it changed into its own folder
``batch=<id>`` with overwrite semantics, so a batch that is replayed after a
failure rewrites exactly the same folder (exactly-once together with the
query's checkpoint).  Readers see the current table: for every key, the row of
the latest batch that touched it.  ``compact`` rewrites that view as one
snapshot when the changelog grows long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows.

    Only this batch's own folder is replaced, which happens when the query replays
    a batch whose earlier attempt the sink itself started and did not commit.
    """
    rows.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id:012d}"))


def read_current(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row per key across all stored batches."""
    log = spark.read.option("basePath", table).parquet(os.path.join(table, "batch=*"))
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (log.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1)
            .drop("_rank", "batch"))


def compact(spark: SparkSession, table: str, keys: list[str], snapshot: str) -> DataFrame:
    """Write the current view of ``table`` to a new folder ``snapshot`` and return it read back."""
    read_current(spark, table, keys).write.mode("errorifexists").parquet(snapshot)
    return spark.read.parquet(snapshot)
