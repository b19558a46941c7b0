"""What was known of an admission when its first culture was taken.

A prediction is wanted at that moment, so each admission has its own cut-off: only results
filed by then and prescriptions started before it count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import duration_hours
from .cohort import resistance_target
from .common import broadcast_if_small
from .labs import complete_map, first_peak_long, first_peak_maps, panel_features, tag_lab_events
from .susceptibility import antibiotic_columns


def first_culture_times(admissions: DataFrame, microbiologyevents: DataFrame) -> DataFrame:
    """hadm_id and first_culture_time of every admission with a microbiology row.

    A culture without a collection time counts from the start of its day.
    """
    times = microbiologyevents.where(F.col("hadm_id").isNotNull()).groupBy("hadm_id").agg(
        F.min(F.coalesce("charttime", "chartdate")).alias("first_culture_time"))
    return times.join(admissions.select("hadm_id").distinct(), "hadm_id", "left_semi")


def exposure_before_culture(times: DataFrame, prescriptions: DataFrame, antibiotic_names: DataFrame) -> DataFrame:
    """hadm_id, first_culture_time, abx_hours (an entry for every antibiotic) and the two totals.

    A prescription started before the culture adds its whole hours up to its stop or the
    culture, whichever is earlier, and none if its stop is missing or before its start. It
    counts as a drug given even if it adds none. Repeated deliveries count once.
    """
    names = broadcast_if_small(antibiotic_names.select("drug_name", "abx_column").distinct())
    orders = prescriptions.where(F.col("hadm_id").isNotNull() & F.col("starttime").isNotNull()).select(
        "pharmacy_id", "hadm_id", F.lower(F.trim("drug")).alias("drug_name"), "starttime", "stoptime")
    orders = orders.join(names, "drug_name").dropDuplicates(["pharmacy_id", "hadm_id", "abx_column"])
    before = orders.join(times, "hadm_id").where("starttime < first_culture_time")
    hours = F.when(F.col("stoptime") >= F.col("starttime"),
                   duration_hours("starttime", F.least("stoptime", "first_culture_time"))).otherwise(0)
    given = before.groupBy("hadm_id", "abx_column").agg(F.sum(hours).cast("bigint").alias("hours")).groupBy("hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("abx_column", "hours"))).alias("given"),
        F.count("*").cast("int").alias("drugs"), F.sum("hours").alias("hours"))
    columns = F.array(*[F.lit(c) for c in antibiotic_columns(antibiotic_names)]).cast("array<string>")
    every = F.map_from_arrays(columns, F.transform(columns, lambda c: F.coalesce(F.try_element_at("given", c), F.lit(0))))
    return times.join(given, "hadm_id", "left").select(
        "hadm_id", "first_culture_time", every.cast("map<string,bigint>").alias("abx_hours"),
        F.coalesce("drugs", F.lit(0)).alias("abx_unique_drugs_count"),
        F.coalesce("hours", F.lit(0)).cast("bigint").alias("abx_total_exposure_hours"))


def labs_before_culture(times: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """hadm_id, lab_first and lab_max from results filed no later than the first culture."""
    tagged = tag_lab_events(tables["labevents"], tables["d_labitems"], tables["lab_panel"], keep=("storetime",))
    filed = tagged.where(F.col("storetime").isNotNull()).join(times, "hadm_id").where("storetime <= first_culture_time")
    return first_peak_maps(first_peak_long(filed), panel_features(tables["lab_panel"]))


def culture_time_matrix(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row for each cultured admission of a known patient, without anything known only later."""
    times = first_culture_times(tables["admissions"], tables["microbiologyevents"])
    patients = tables["patients"].select("subject_id", F.col("anchor_age").alias("age"), "gender")
    known = tables["admissions"].select("hadm_id", "subject_id", "race", "insurance", "admission_type").join(patients, "subject_id")
    exposure = exposure_before_culture(times, tables["prescriptions"], tables["antibiotic_names"])
    labs = labs_before_culture(times, tables)
    target = resistance_target(tables["microbiologyevents"]).select("hadm_id", "had_resistance")
    panel = panel_features(tables["lab_panel"])
    maps = [F.coalesce(m, complete_map(F.create_map().cast("map<string,double>"), panel)).cast("map<string,double>").alias(m)
            for m in ("lab_first", "lab_max")]
    return known.join(exposure, "hadm_id").join(target, "hadm_id").join(labs, "hadm_id", "left").select(
        "subject_id", "hadm_id", "first_culture_time", "age", "gender", "race", "insurance", "admission_type", *maps,
        "abx_hours", "had_resistance")
