"""What a patient's past shows on arrival, and how soon an isolate's patient got a drug that works.

Events are reduced to one row for each fact before they meet the admissions or tests that they
are compared with, so no join repeats whole event rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import duration_hours
from .common import broadcast_if_small

# Names that laboratories print for antibiotics, where they differ from the prescribed name.
LABORATORY_NAMES = {
    "piperacillin/tazo": "abx_pip_tazo_hours",
    "ampicillin/sulbactam": "abx_amp_sulbactam_hours",
    "ciprofloxacin": "abx_ciprofloxacin_hours",
    "imipenem": "abx_imipenem_hours",
    "trimethoprim/sulfa": "abx_tmp_smx_hours",
}
ISOLATE = ["hadm_id", "micro_specimen_id", "organism", "isolate_num"]


def _culture_time() -> Column:
    """When a culture was taken; one without a time counts from the start of its day."""
    return F.coalesce("charttime", "chartdate")


def resistance_history(admissions: DataFrame, microbiologyevents: DataFrame, prescriptions: DataFrame,
                       antibiotic_names: DataFrame) -> DataFrame:
    """One row for each admission with what was known of the patient's other stays before it.

    Events of the same patient count if they carry another or no admission and lie before the
    admission's start: earlier stays, cultures, resistant cultures, whole days since the latest
    resistant result, the antibiotics resisted, and hours of antibiotics up to the arrival.
    Repeated rows count once.
    """
    stays = admissions.select("hadm_id", "subject_id", "admittime").distinct()
    arrivals = stays.select(F.col("hadm_id").alias("stay"), "subject_id", F.col("admittime").alias("arrival"))

    def before_arrival(events: DataFrame) -> DataFrame:
        other = F.col("hadm_id").isNull() | (F.col("hadm_id") != F.col("stay"))
        return events.join(arrivals, "subject_id").where(other & (F.col("time") < F.col("arrival")))

    earlier = before_arrival(stays.withColumnRenamed("admittime", "time")).groupBy("stay").agg(F.count("*").alias("prior_admissions"))
    resistant = F.coalesce(F.col("interpretation") == "R", F.lit(False))
    results = microbiologyevents.select("subject_id", "hadm_id", "micro_specimen_id", _culture_time().alias("time"),
                                        resistant.alias("resistant"), F.when(resistant, F.col("ab_name")).alias("resisted")).distinct()
    cultures = before_arrival(results).groupBy("stay", "arrival", "micro_specimen_id").agg(
        F.max(F.when(F.col("resistant"), F.col("time"))).alias("latest"), F.collect_set("resisted").alias("resisted"))
    cultures = cultures.groupBy("stay", "arrival").agg(
        F.count("*").alias("prior_cultures"), F.count("latest").alias("prior_resistant_cultures"), F.max("latest").alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("resisted")))).alias("resisted_antibiotics"),
    ).withColumn("days_since_resistant", F.timestamp_diff("DAY", "latest", "arrival")).drop("arrival", "latest")
    drugs = broadcast_if_small(antibiotic_names.select("drug_name").distinct())
    orders = prescriptions.select("pharmacy_id", "subject_id", "hadm_id", F.col("starttime").alias("time"), "stoptime",
                                  F.lower(F.trim("drug")).alias("drug_name")).join(drugs, "drug_name", "left_semi")
    orders = before_arrival(orders.dropDuplicates(["pharmacy_id", "subject_id", "hadm_id"]))
    hours = F.when(F.col("stoptime") >= F.col("time"), duration_hours("time", F.least("stoptime", "arrival"))).otherwise(0)
    given = orders.groupBy("stay").agg(F.sum(hours).alias("prior_abx_hours"))
    history = arrivals.join(earlier, "stay", "left").join(cultures, "stay", "left").join(given, "stay", "left")

    def counted(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return history.select(
        F.col("stay").alias("hadm_id"), "subject_id", counted("prior_admissions"), counted("prior_cultures"),
        counted("prior_resistant_cultures"), F.col("days_since_resistant").cast("bigint").alias("days_since_resistant"),
        F.coalesce("resisted_antibiotics", F.array().cast("array<string>")).alias("resisted_antibiotics"), counted("prior_abx_hours"))


def time_to_effective_therapy(microbiologyevents: DataFrame, prescriptions: DataFrame, antibiotic_names: DataFrame) -> DataFrame:
    """One row for each tested isolate: hours until its patient got an antibiotic that works, and hours on those it resists.

    An antibiotic works if all of the isolate's results for it are S, and is resisted if any is R.
    ``hours_to_effective`` counts from the culture, is 0 if such a drug was running by then and NULL
    if none ever ran. ``resisted_hours`` adds up the whole hours of each resisted prescription after it.
    """
    names = antibiotic_names.select("drug_name", "abx_column")
    printed = names.sparkSession.createDataFrame(list(LABORATORY_NAMES.items()), names.schema)
    tests = microbiologyevents.where("hadm_id is not null and org_name is not null and ab_name is not null and interpretation in ('R', 'S', 'I')").select(
        "hadm_id", "micro_specimen_id", F.col("org_name").alias("organism"), "isolate_num", _culture_time().alias("time"),
        F.lower(F.trim("ab_name")).alias("drug_name"), "interpretation")
    tests = tests.join(broadcast_if_small(names.union(printed).distinct()), "drug_name", "left")
    verdicts = tests.groupBy(*ISOLATE, "abx_column").agg(
        F.min("time").alias("time"), F.bool_or(F.col("interpretation") == "R").alias("resisted"),
        F.bool_and(F.col("interpretation") == "S").alias("effective"))
    drugs = F.collect_list(F.when(F.col("abx_column").isNotNull() & (F.col("resisted") | F.col("effective")),
                                  F.struct("abx_column", "effective")))
    isolates = verdicts.groupBy(*ISOLATE).agg(F.min("time").alias("culture_time"), drugs.alias("drugs"))
    orders = prescriptions.where("hadm_id is not null and stoptime > starttime").select(
        "pharmacy_id", "hadm_id", F.lower(F.trim("drug")).alias("drug_name"), "starttime", "stoptime")
    orders = orders.join(broadcast_if_small(names.distinct()), "drug_name").dropDuplicates(["pharmacy_id", "hadm_id", "abx_column"])
    judged = isolates.select(*ISOLATE, "culture_time", F.inline_outer("drugs")).join(
        orders.drop("drug_name", "pharmacy_id"), ["hadm_id", "abx_column"], "left")
    # Only what runs after the culture counts, from the culture on.
    start = F.when(F.col("stoptime") > F.col("culture_time"), F.greatest("starttime", "culture_time"))
    return judged.withColumn("start", start).groupBy(*ISOLATE, "culture_time").agg(
        F.min(F.when(F.col("effective"), duration_hours("culture_time", "start"))).cast("bigint").alias("hours_to_effective"),
        F.coalesce(F.sum(F.when(~F.col("effective"), duration_hours("start", "stoptime"))), F.lit(0)).cast("bigint").alias("resisted_hours"),
    ).select(*ISOLATE, "culture_time", "hours_to_effective", "resisted_hours")
