"""Source tables: fixed schemas, required-column checks and row counts.

Each clinical table is read from Parquet with a declared schema.  The file
footer is inspected first (a metadata read, no scan) so that a missing
required column or an unreadable type fails loudly with the table and column
named, instead of silently turning into a column of NULLs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", L), ("gender", S), ("anchor_age", L), ("anchor_year", L),
        ("anchor_year_group", S), ("dod", TS),
    ),
    "admissions": _schema(
        ("hadm_id", L), ("subject_id", L), ("admittime", TS), ("dischtime", TS), ("deathtime", TS),
        ("admission_type", S), ("admission_location", S), ("discharge_location", S), ("insurance", S),
        ("language", S), ("marital_status", S), ("race", S), ("edregtime", TS), ("hospital_expire_flag", I),
    ),
    "d_labitems": _schema(("itemid", L), ("label", S), ("fluid", S), ("category", S)),
    "labevents": _schema(
        ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", L),
        ("charttime", TS), ("storetime", TS), ("value", S), ("valuenum", D), ("valueuom", S),
        ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S),
    ),
    "microbiologyevents": _schema(
        ("microevent_id", L), ("subject_id", L), ("hadm_id", L), ("micro_specimen_id", L),
        ("chartdate", TS), ("charttime", TS), ("spec_type_desc", S), ("test_name", S), ("org_name", S),
        ("isolate_num", L), ("ab_name", S), ("dilution_text", S), ("dilution_comparison", S),
        ("dilution_value", D), ("interpretation", S), ("comments", S),
    ),
    "prescriptions": _schema(
        ("pharmacy_id", L), ("subject_id", L), ("hadm_id", L), ("starttime", TS), ("stoptime", TS),
        ("drug_type", S), ("drug", S), ("route", S), ("dose_val_rx", S), ("dose_unit_rx", S),
    ),
    "lab_panel": _schema(("position", I), ("feature_name", S), ("match_label", S)),
    "concept_vocabulary": _schema(("concept", S), ("feature", S)),
    "antibiotic_names": _schema(("drug_name", S), ("abx_column", S), ("position", I)),
}

# Columns each job relies on; a table lacking one of these is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    "patients": ("subject_id", "anchor_age", "gender"),
    "admissions": ("hadm_id", "subject_id", "race", "insurance", "admission_type", "admittime",
                   "dischtime", "hospital_expire_flag"),
    "d_labitems": ("itemid", "label"),
    "labevents": ("hadm_id", "itemid", "charttime", "valuenum"),
    "microbiologyevents": ("microevent_id", "hadm_id", "interpretation", "org_name", "spec_type_desc"),
    "prescriptions": ("pharmacy_id", "hadm_id", "drug", "starttime", "stoptime"),
    "lab_panel": ("position", "feature_name", "match_label"),
    "concept_vocabulary": ("concept", "feature"),
    "antibiotic_names": ("drug_name", "abx_column", "position"),
}

SOURCE_TABLES = ("patients", "admissions", "d_labitems", "labevents", "microbiologyevents",
                 "prescriptions", "lab_panel")

_WIDENINGS = {
    (T.IntegerType(), T.LongType()), (T.ShortType(), T.LongType()), (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()), (T.ByteType(), T.IntegerType()), (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()), (T.LongType(), T.DoubleType()), (T.TimestampType(), T.TimestampNTZType()),
}


class SchemaError(ValueError):
    """A source table lacks a required column or stores it in an unreadable type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _conform(name: str, stored: T.StructType, declared: T.StructType) -> list[Column]:
    present = {f.name: f.dataType for f in stored.fields}
    for column in REQUIRED.get(name, tuple(declared.fieldNames())):
        if column not in present:
            raise SchemaError(f"table {name}: required column {column} is missing")
    projection = []
    for field in declared.fields:
        if field.name not in present:
            projection.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        stored_type = present[field.name]
        if stored_type == field.dataType:
            projection.append(F.col(field.name))
        elif (stored_type, field.dataType) in _WIDENINGS:
            projection.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaError(
                f"table {name}: column {field.name} is {stored_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return projection


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its fixed schema.

    Only the Parquet footer is read to validate; the returned DataFrame is lazy,
    so column pruning and filter pushdown still reach the scan.
    """
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    return raw.select(*_conform(name, raw.schema, SCHEMAS[name]))


def read_tables(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its stored row count (repeated rows included).

    The counts run as a single job: each table contributes one partial count and
    the union is summed, so no table is scanned twice.
    """
    parts = [
        df.select(F.lit(name).alias("table_name"), F.lit(1).alias("one"))
        .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ]
    counted = reduce(DataFrame.unionByName, parts)
    names = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(n,) for n in tables], "table_name string"
    )
    return (
        names.join(counted, "table_name", "left")
        .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


def load_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the seven clinical tables with fixed schemas and report their row counts."""
    return source_row_counts(read_tables(spark, root, SOURCE_TABLES))
