"""Laboratory features: tag measurements with panel names, then first and peak values.

A *tagged* lab event is a measurement whose item's label, lower-cased but not
trimmed, equals a panel ``match_label`` exactly, and whose admission and numeric
value are both present.  Several items sharing a label pool into one feature.

The item dictionary and the panel are small fixed tables: they are recoded and
joined with each other first, then broadcast to the (large) event scan, so the
event side never shuffles for tagging.  Aggregation runs in two steps: per
(admission, feature) with map-side partial aggregation, then per admission over
at most one row per panel feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small
from .quantiles import interpolated_quantiles


def panel_items(d_labitems: DataFrame, lab_panel: DataFrame) -> DataFrame:
    """(itemid, feature_name) for every dictionary item whose lower-cased label is a panel label."""
    items = d_labitems.select("itemid", F.lower(F.col("label")).alias("match_label"))
    panel = lab_panel.select("match_label", "feature_name")
    return items.join(panel, "match_label", "inner").select("itemid", "feature_name")


def panel_features(lab_panel: DataFrame) -> list[str]:
    """Panel feature names in output order (the panel is a small fixed table)."""
    return [r["feature_name"] for r in lab_panel.orderBy("position").select("feature_name").collect()]


def tag_lab_events(labevents: DataFrame, d_labitems: DataFrame, lab_panel: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Tagged lab events as a bag: hadm_id, charttime, valuenum, feature_name, and the columns ``keep``."""
    events = labevents.where(F.col("hadm_id").isNotNull() & F.col("valuenum").isNotNull()).select(
        "hadm_id", "itemid", "charttime", "valuenum", *keep
    )
    items = broadcast_if_small(panel_items(d_labitems, lab_panel))
    return events.join(items, "itemid", "inner").select("hadm_id", "charttime", "valuenum", "feature_name", *keep)


def first_peak_long(tagged: DataFrame) -> DataFrame:
    """One row per (hadm_id, feature_name): earliest time, the lowest value at that time, the peak.

    ``min(struct(charttime, valuenum))`` orders by time and then value, so a tie at
    the earliest time yields the lowest value, and repeated rows change nothing.
    """
    return (
        tagged.groupBy("hadm_id", "feature_name")
        .agg(
            F.min(F.struct("charttime", "valuenum")).alias("first"),
            F.max("valuenum").alias("max_value"),
        )
        .select(
            "hadm_id", "feature_name",
            F.col("first.charttime").alias("first_time"),
            F.col("first.valuenum").alias("first_value"),
            "max_value",
        )
    )


def complete_map(entries, keys: list[str]):
    """A map holding exactly ``keys`` in that order, values looked up in ``entries`` (NULL if absent)."""
    key_array = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    return F.map_from_arrays(key_array, F.transform(key_array, lambda k: F.try_element_at(entries, k)))


def first_peak_maps(long: DataFrame, features: list[str]) -> DataFrame:
    """Pivot the long form to hadm_id, lab_first and lab_max maps with one entry per panel feature."""
    grouped = long.groupBy("hadm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature_name", "first_value"))).alias("_first"),
        F.map_from_entries(F.collect_list(F.struct("feature_name", "max_value"))).alias("_max"),
    )
    return grouped.select(
        "hadm_id",
        complete_map(F.col("_first"), features).cast("map<string,double>").alias("lab_first"),
        complete_map(F.col("_max"), features).cast("map<string,double>").alias("lab_max"),
    )


def lab_first_peak_long(labevents: DataFrame, d_labitems: DataFrame, lab_panel: DataFrame) -> DataFrame:
    return first_peak_long(tag_lab_events(labevents, d_labitems, lab_panel))


def lab_first_peak(labevents: DataFrame, d_labitems: DataFrame, lab_panel: DataFrame) -> DataFrame:
    """hadm_id with lab_first and lab_max maps covering every panel feature."""
    long = lab_first_peak_long(labevents, d_labitems, lab_panel)
    return first_peak_maps(long, panel_features(lab_panel))


def lab_unit_outliers(labevents: DataFrame, d_labitems: DataFrame, lab_panel: DataFrame) -> DataFrame:
    """Per panel feature, how many values lie far outside its usual range, and in how many admissions.

    The range reaches three times the distance between the quartiles beyond them, which
    results in a wrong unit overstep by far. A feature without events has no range.
    """
    events = tag_lab_events(labevents, d_labitems, lab_panel, keep=("labevent_id",)).dropDuplicates(["labevent_id", "feature_name"])
    quartiles = interpolated_quantiles(events, "feature_name", "valuenum", {"q1": 0.25, "q3": 0.75})
    reach = 3 * (F.col("q3") - F.col("q1"))
    bounds = quartiles.select("feature_name", (F.col("q1") - reach).alias("lower_bound"), (F.col("q3") + reach).alias("upper_bound"))
    low, high = F.col("valuenum") < F.col("lower_bound") - 1e-9, F.col("valuenum") > F.col("upper_bound") + 1e-9
    per_stay = events.join(F.broadcast(bounds), "feature_name").groupBy("feature_name", "hadm_id").agg(
        F.count("*").alias("n_values"), F.count_if(low).alias("n_low"), F.count_if(high).alias("n_high"))
    counts = per_stay.groupBy("feature_name").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_low").alias("n_low"), F.sum("n_high").alias("n_high"),
        F.count_if(F.col("n_low") + F.col("n_high") > 0).alias("n_admissions"))
    number = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_values", "n_low", "n_high", "n_admissions")}
    return lab_panel.select("feature_name").distinct().join(bounds, "feature_name", "left").join(counts, "feature_name", "left").select(
        "feature_name", number["n_values"], "lower_bound", "upper_bound", number["n_low"], number["n_high"], number["n_admissions"])
