"""Admission-level building blocks: demographics, the resistance target and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import duration_hours, sorted_distinct_list
from .labs import lab_first_peak

DEMOGRAPHIC_COLUMNS = ["subject_id", "hadm_id", "age", "gender", "race", "insurance", "admission_type",
                       "los_hours", "hospital_expire_flag"]
TARGET_COLUMNS = ["organisms_cultured", "specimen_types", "had_resistance"]
MATRIX_COLUMNS = DEMOGRAPHIC_COLUMNS + ["lab_first", "lab_max"] + TARGET_COLUMNS


def admission_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Every admission of a known patient with age, gender and length of stay in whole hours."""
    pat = patients.select("subject_id", F.col("anchor_age").alias("age"), "gender")
    adm = admissions.select("hadm_id", "subject_id", "race", "insurance", "admission_type",
                            "admittime", "dischtime", "hospital_expire_flag")
    return adm.join(pat, "subject_id", "inner").select(
        "subject_id", "hadm_id", "age", "gender", "race", "insurance", "admission_type",
        duration_hours("admittime", "dischtime").cast("bigint").alias("los_hours"),
        "hospital_expire_flag",
    )


def resistance_target(microbiologyevents: DataFrame) -> DataFrame:
    """Per admission with microbiology: any exact 'R' result, and the distinct organisms and specimens.

    A culture whose results are all NULL still counts, with label 0.
    """
    micro = microbiologyevents.where(F.col("hadm_id").isNotNull())
    return micro.groupBy("hadm_id").agg(
        F.max(F.when(F.col("interpretation") == "R", 1).otherwise(0)).cast("int").alias("had_resistance"),
        sorted_distinct_list(F.col("org_name")).alias("organisms_cultured"),
        sorted_distinct_list(F.col("spec_type_desc")).alias("specimen_types"),
    ).select("hadm_id", "had_resistance", "organisms_cultured", "specimen_types")


def join_cohort(demographics: DataFrame, labs: DataFrame, target: DataFrame) -> DataFrame:
    """Admissions present in all three inputs, with the matrix's column order."""
    return demographics.join(labs, "hadm_id", "inner").join(target, "hadm_id", "inner").select(*MATRIX_COLUMNS)


def admission_feature_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row per admission with a patient, a tagged lab and a culture.

    Both event tables are reduced to one row per admission before any join, so
    joins never multiply event rows.
    """
    demographics = admission_demographics(tables["admissions"], tables["patients"])
    labs = lab_first_peak(tables["labevents"], tables["d_labitems"], tables["lab_panel"])
    target = resistance_target(tables["microbiologyevents"])
    return join_cohort(demographics, labs, target)


def cohort_attrition(admissions: DataFrame, patients: DataFrame, tagged_admissions: DataFrame,
                     cultured_admissions: DataFrame) -> DataFrame:
    """Admissions left after each inclusion step of the matrix, in order.

    Steps: all stays; stays of a known patient; of those, stays with a tagged lab
    event; of those, stays with a microbiology row (the matrix's rows).  Each
    input is reduced to distinct admission ids and the steps are counted in one
    aggregation over left joins, so no event table is joined row for row.
    """
    adm = admissions.select("hadm_id", "subject_id").distinct()
    known = patients.select("subject_id").distinct().withColumn("_p", F.lit(True))
    labs = tagged_admissions.select("hadm_id").distinct().withColumn("_l", F.lit(True))
    micro = cultured_admissions.select("hadm_id").distinct().withColumn("_m", F.lit(True))
    flags = adm.join(known, "subject_id", "left").join(labs, "hadm_id", "left").join(micro, "hadm_id", "left")
    p, l, m = (F.coalesce(F.col(c), F.lit(False)) for c in ("_p", "_l", "_m"))
    counts = flags.agg(
        F.count(F.lit(1)).alias("s1"), F.count_if(p).alias("s2"), F.count_if(p & l).alias("s3"),
        F.count_if(p & l & m).alias("s4"))
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("description"), F.col(f"s{i}").alias("admissions"))
        for i, name in enumerate(ATTRITION_STEPS, start=1)
    ])
    return counts.select(F.inline(steps)).select(
        F.col("step").cast("int"), "description", F.col("admissions").cast("bigint"))


ATTRITION_STEPS = ("all admissions", "known patient", "tagged lab event", "microbiology row")
