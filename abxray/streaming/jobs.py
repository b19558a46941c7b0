"""Incremental lab features, resistance target and admission matrix over streamed events.

Event tables are read as file streams; the small dictionaries and the admission
and patient tables are static.  Each job is a stateful streaming aggregation in
update mode: the state store keeps one aggregate per key (min/max and distinct
sets, all idempotent, so rows delivered twice and late rows change nothing and
no watermark has to drop anything), and ``foreachBatch`` upserts the keys a
micro-batch changed into the output table (``upsert``).  A query restarted
from its checkpoint resumes without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cohort import MATRIX_COLUMNS, admission_demographics
from ..operators.labs import panel_features, panel_items
from ..sources.tables import SCHEMAS, read_table
from .upsert import read_current, write_batch


def exact_glob(path: str) -> str:
    """``path`` as a glob matching only itself, so a single Parquet file and a folder
    of part files stream alike (the file source needs a directory or a pattern)."""
    if any(ch in path for ch in "*?[{"):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def event_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one event table with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(exact_glob(path))


def _tagged_stream(labevents: DataFrame, items: DataFrame) -> DataFrame:
    events = labevents.where(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull())
    return events.join(F.broadcast(items), "itemid", "inner").select("hadm_id", "charttime", "valuenum",
                                                                      "feature_name")


def _run(query_df: DataFrame, table: str, checkpoint: str, finish, trigger_once: bool = True):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch), table, batch_id)

    writer = query_df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def lab_first_peak_stream(spark: SparkSession, labevents_path: str, d_labitems: DataFrame, lab_panel: DataFrame,
                          table: str, checkpoint: str, files_per_batch: int | None = None):
    """Start the stream keeping (hadm_id, feature_name) -> first time, first value, peak current."""
    tagged = _tagged_stream(event_stream(spark, labevents_path, "labevents", files_per_batch),
                            panel_items(d_labitems, lab_panel))
    agg = tagged.groupBy("hadm_id", "feature_name").agg(
        F.min(F.struct("charttime", "valuenum")).alias("first"), F.max("valuenum").alias("max_value"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("hadm_id", "feature_name", F.col("first.charttime").alias("first_time"),
                            F.col("first.valuenum").alias("first_value"), "max_value")

    return _run(agg, table, checkpoint, finish)


def resistance_target_stream(spark: SparkSession, micro_path: str, table: str, checkpoint: str,
                             files_per_batch: int | None = None):
    """Start the stream keeping hadm_id -> resistance flag and distinct organism / specimen lists."""
    micro = event_stream(spark, micro_path, "microbiologyevents", files_per_batch).where(F.col("hadm_id").isNotNull())
    agg = micro.groupBy("hadm_id").agg(
        F.max(F.when(F.col("interpretation") == "R", 1).otherwise(0)).cast("int").alias("had_resistance"),
        F.collect_set("org_name").alias("orgs"), F.collect_set("spec_type_desc").alias("specs"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("hadm_id", "had_resistance", _joined("orgs").alias("organisms_cultured"),
                            _joined("specs").alias("specimen_types"))

    return _run(agg, table, checkpoint, finish)


def _joined(column: str) -> Column:
    values = F.array_sort(F.col(column))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def admission_matrix_stream(spark: SparkSession, labevents_path: str, micro_path: str, tables: dict[str, DataFrame],
                            table: str, checkpoint: str, files_per_batch: int | None = None):
    """Start the stream maintaining the labelled admission matrix.

    Lab and microbiology rows are brought to one shape and unioned, so a single
    per-admission aggregation holds both the lab state (first and peak per panel
    feature) and the culture state.  Each micro-batch joins the admissions it
    changed to the static demographics and upserts those that now have both a
    tagged lab and a culture.
    """
    features = panel_features(tables["lab_panel"])
    tagged = _tagged_stream(event_stream(spark, labevents_path, "labevents", files_per_batch),
                            panel_items(tables["d_labitems"], tables["lab_panel"]))
    micro = event_stream(spark, micro_path, "microbiologyevents", files_per_batch).where(F.col("hadm_id").isNotNull())
    labs = tagged.select("hadm_id", F.lit(1).alias("is_lab"), "charttime", "valuenum", "feature_name",
                         F.lit(None).cast("string").alias("interpretation"),
                         F.lit(None).cast("string").alias("org_name"),
                         F.lit(None).cast("string").alias("spec_type_desc"))
    cultures = micro.select("hadm_id", F.lit(0).alias("is_lab"), F.lit(None).cast("timestamp_ntz").alias("charttime"),
                            F.lit(None).cast("double").alias("valuenum"),
                            F.lit(None).cast("string").alias("feature_name"),
                            "interpretation", "org_name", "spec_type_desc")
    events = labs.unionByName(cultures)
    is_lab = F.col("is_lab") == 1
    aggs = [F.count_if(is_lab).alias("n_labs"), F.count_if(~is_lab).alias("n_micro"),
            F.max(F.when(~is_lab, F.when(F.col("interpretation") == "R", 1).otherwise(0))).alias("had_resistance"),
            F.collect_set("org_name").alias("orgs"), F.collect_set("spec_type_desc").alias("specs")]
    for i, f in enumerate(features):
        hit = is_lab & (F.col("feature_name") == f)
        aggs.append(F.min(F.when(hit, F.struct("charttime", "valuenum"))).alias(f"_f{i}"))
        aggs.append(F.max(F.when(hit, F.col("valuenum"))).alias(f"_m{i}"))
    agg = events.groupBy("hadm_id").agg(*aggs)
    # Static side: computed once and kept (memory, spilling to disk) for every micro-batch.
    demographics = admission_demographics(tables["admissions"], tables["patients"]).persist(
        StorageLevel.MEMORY_AND_DISK)

    def finish(batch: DataFrame) -> DataFrame:
        ready = batch.where((F.col("n_labs") > 0) & (F.col("n_micro") > 0))
        keys = F.array(*[F.lit(f) for f in features])
        first = F.map_from_arrays(keys, F.array(*[F.col(f"_f{i}.valuenum") for i in range(len(features))]))
        peak = F.map_from_arrays(keys, F.array(*[F.col(f"_m{i}") for i in range(len(features))]))
        rows = ready.select(
            "hadm_id", first.cast("map<string,double>").alias("lab_first"),
            peak.cast("map<string,double>").alias("lab_max"),
            _joined("orgs").alias("organisms_cultured"), _joined("specs").alias("specimen_types"),
            F.col("had_resistance").cast("int").alias("had_resistance"))
        return demographics.join(rows, "hadm_id", "inner").select(*MATRIX_COLUMNS)

    return _run(agg, table, checkpoint, finish)


# ---------------------------------------------------------------------------
# Jobs over a table folder: stream each event table to completion, return the result.
# ---------------------------------------------------------------------------


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from ..session import scratch_path

    base = scratch_path(spark, name)
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def stream_lab_first_peak(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "stream-lab-first-peak")
    q = lab_first_peak_stream(spark, os.path.join(root, "labevents.parquet"), read_table(spark, root, "d_labitems"),
                              read_table(spark, root, "lab_panel"), table, checkpoint)
    q.awaitTermination()
    return read_current(spark, table, ["hadm_id", "feature_name"])


def stream_resistance_target(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "stream-resistance-target")
    q = resistance_target_stream(spark, os.path.join(root, "microbiologyevents.parquet"), table, checkpoint)
    q.awaitTermination()
    return read_current(spark, table, ["hadm_id"])


def stream_admission_matrix(spark: SparkSession, root: str) -> DataFrame:
    table, checkpoint = _paths(spark, "stream-admission-matrix")
    tables = {n: read_table(spark, root, n) for n in ("patients", "admissions", "d_labitems", "lab_panel")}
    q = admission_matrix_stream(spark, os.path.join(root, "labevents.parquet"),
                                os.path.join(root, "microbiologyevents.parquet"), tables, table, checkpoint)
    q.awaitTermination()
    return read_current(spark, table, ["hadm_id"])
