"""Contextual importance and utility (CIU) explanations, for any scorer.

For an explained row with output y and a set S of features, S is moved over its
training ranges with the rest of the row fixed; ymin and ymax are the extreme
outputs (y included):

    ci    = ymax - ymin                  (outputs are probabilities in [0, 1])
    cu    = (y - ymin) / (ymax - ymin)   (0 when ymax = ymin)
    cinfl = ci * (cu - 0.5)              (0.5 is the neutral utility)

Every (row, feature, sample) becomes one row that is scored in bulk and reduced
straight away by ``groupBy`` in the task that made it: a row is dealt to a task
with its values alone, once, before its samples multiply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import seeded_uniform
from .common import map_keys_of, ordered_values
from .models import Scorer, score_changed

GRID_POINTS = 100
BOX_SAMPLES = 1000


def feature_ranges(train: DataFrame) -> DataFrame:
    """feature, lo, hi: the minimum and maximum of each feature over the given rows."""
    return (
        train.select(F.explode("features").alias("feature", "value"))
        .groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    )


def _range_of(ranges: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (r["lo"], r["hi"]) for r in ranges.orderBy("feature").collect()}


def _literals(fields: str, *columns: list) -> Column:
    """An array of structs with ``fields`` from one list for each: far fewer columns to build than a struct for each entry."""
    return F.arrays_zip(*[F.array(*map(F.lit, c)) for c in columns]).cast(f"array<struct<{fields}>>")


def _values(rows: DataFrame, keys: list[str], key: str) -> DataFrame:
    """Each row's values in the order of ``keys``, dealt to tasks before its samples multiply it."""
    return rows.select(key, ordered_values(keys).alias("_values")).repartition(_n_tasks(rows), key)


def _ciu_columns(y: Column, ymin: Column, ymax: Column) -> dict[str, Column]:
    ci = ymax - ymin
    cu = F.when(ymax > ymin, (y - ymin) / (ymax - ymin)).otherwise(F.lit(0.0))
    return {"ci": ci, "cu": cu, "cinfl": ci * (cu - F.lit(0.5))}


def _n_tasks(rows: DataFrame) -> int:
    """Tasks for the samples: an explicit number, as small inputs would else be merged before they multiply."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scored_feature_samples(rows: DataFrame, ranges: DataFrame, scorer: Scorer, key: str = "hadm_id",
                    grid: int = GRID_POINTS) -> DataFrame:
    """(key, feature, sample, probability) with one feature moved: its own value (sample -1),
    both range ends, and ``grid`` evenly spaced points (ends included)."""
    keys, known = map_keys_of(rows, "features"), _range_of(ranges)
    moved = [(k, keys.index(k), *known[k]) for k in known if k in keys]
    if not moved:
        return rows.select(key, F.lit("").alias("feature"), F.lit(0).alias("sample"), F.lit(0.0).alias("probability")).limit(0)
    each = _literals("feature:string,_at:int,_lo:double,_hi:double", *zip(*moved))
    samples = _values(rows, keys, key).select("*", F.inline(each)).select(
        "*", F.explode(F.sequence(F.lit(-1), F.lit(grid + 1))).alias("sample"))
    value = (
        F.when(F.col("sample") == -1, F.get("_values", F.col("_at")))
        .when(F.col("sample") == grid, F.col("_lo"))
        .when(F.col("sample") == grid + 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("sample").cast("double") / F.lit(float(grid - 1)))
    )
    at, moved_to, values = F.col("_at"), F.col("_v"), F.col("_values")
    return score_changed(samples.withColumn("_v", value), keys, lambda i: F.when(at == i, moved_to).otherwise(F.get(values, i)),
                         scorer, [key, "feature", "sample"])


def explain_all(rows: DataFrame, ranges: DataFrame, scorer: Scorer, key: str = "hadm_id",
                grid: int = GRID_POINTS) -> DataFrame:
    """One row per (explained row, feature): inval, outval, ymin, ymax, ci, cu, cinfl, norm_inval."""
    reduced = scored_feature_samples(rows, ranges, scorer, key, grid).groupBy(key, "feature").agg(
        F.max(F.when(F.col("sample") == -1, F.col("probability"))).alias("outval"),
        F.min("probability").alias("ymin"), F.max("probability").alias("ymax"),
    )
    inputs = rows.select(key, F.explode("features").alias("feature", "inval"))
    lo_hi = F.broadcast(ranges.select("feature", "lo", "hi"))
    joined = reduced.join(inputs, [key, "feature"]).join(lo_hi, "feature")
    ciu = _ciu_columns(F.col("outval"), F.col("ymin"), F.col("ymax"))
    norm = F.when(F.col("hi") != F.col("lo"), (F.col("inval") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return joined.select(
        key, "feature", "inval", "outval", "ymin", "ymax",
        ciu["ci"].alias("ci"), ciu["cu"].alias("cu"), ciu["cinfl"].alias("cinfl"), norm.alias("norm_inval"),
    )


def prune_explanations(explained: DataFrame, eps: float = 1e-9) -> DataFrame:
    """Drop rows only when both |ci| and |cu| are below eps."""
    return explained.where(~((F.abs("ci") < eps) & (F.abs("cu") < eps)))


def explain_features(rows: DataFrame, ranges: DataFrame, scorer: Scorer, key: str = "hadm_id",
                     grid: int = GRID_POINTS) -> DataFrame:
    """explain_all without norm_inval, pruned of features with no importance and no utility."""
    return prune_explanations(explain_all(rows, ranges, scorer, key, grid)).drop("norm_inval")


def concept_box(rows: DataFrame, ranges: DataFrame, concepts: dict[str, list[str]], keys: list[str],
                samples: int = BOX_SAMPLES, seed: int = 42) -> DataFrame:
    """(concept, sample, _box): where the members of a concept move, in the order of ``keys``; other keys are NULL.

    The points are ``samples`` seeded uniform ones of the members' range box and its all-low and
    all-high corners. They are the same for every explained row, so they are drawn once.
    """
    known = _range_of(ranges)
    spots = _literals("k:string,lo:double,hi:double", *zip(*[(k, *known.get(k, (None, None))) for k in keys]))
    groups = F.array(*[F.struct(F.lit(c).alias("concept"), F.array(*[F.lit(m) for m in members]).alias("members"))
                       for c, members in concepts.items()])

    def point(spot: Column) -> Column:
        low, high = spot["lo"], spot["hi"]
        drawn = low + (high - low) * seeded_uniform(seed, "concept_box", F.col("concept"), F.col("sample"), spot["k"])
        place = F.when(F.col("sample") == -2, low).when(F.col("sample") == -1, high).otherwise(drawn)
        return F.when(F.array_contains("members", spot["k"]), place)

    drawn = rows.sparkSession.range(-2, samples).select(F.col("id").cast("int").alias("sample"), F.inline(groups))
    return drawn.select("concept", "sample", F.transform(spots, point).alias("_box"))


def scored_box_samples(rows: DataFrame, ranges: DataFrame, concepts: dict[str, list[str]], scorer: Scorer,
                        key: str = "hadm_id", samples: int = BOX_SAMPLES, seed: int = 42) -> DataFrame:
    """(key, concept, sample, probability) with all members of a concept moved together (see ``concept_box``)."""
    keys = map_keys_of(rows, "features")
    if not keys:
        return rows.select(key, F.lit("").alias("concept"), F.lit(0).alias("sample"), F.lit(0.0).alias("probability")).limit(0)
    box = concept_box(rows, ranges, concepts, keys, samples, seed)
    return score_changed(_values(rows, keys, key).crossJoin(F.broadcast(box)), keys, lambda i: F.coalesce(
        F.get("_box", i), F.get("_values", i)), scorer, [key, "concept", "sample"])


def explain_concepts(rows: DataFrame, ranges: DataFrame, scorer: Scorer, vocabulary: DataFrame,
                     features_explained: DataFrame | None = None, key: str = "hadm_id",
                     samples: int = BOX_SAMPLES, seed: int = 42, grid: int = GRID_POINTS) -> DataFrame:
    """One row per (explained row, concept): outval, ymin, ymax, ci, cu, cinfl.

    ``vocabulary`` holds (concept, feature) pairs, already restricted to the
    model's features.  The extremes cover the box samples and every member's own
    single-feature samples (taken from ``features_explained``, an ``explain_all``
    result, computed here when not given), so each member's importance relative to
    its concept stays within [0, 1].
    """
    concepts: dict[str, list[str]] = {}
    for r in vocabulary.orderBy("concept", "feature").collect():
        concepts.setdefault(r["concept"], []).append(r["feature"])
    spark = rows.sparkSession
    if not concepts:
        return spark.createDataFrame([], f"{key} bigint, concept string, outval double, ymin double, "
                                         "ymax double, ci double, cu double, cinfl double")
    if features_explained is None:
        features_explained = explain_all(rows, ranges, scorer, key, grid)
    box = scored_box_samples(rows, ranges, concepts, scorer, key, samples, seed).groupBy(key, "concept").agg(
        F.min("probability").alias("bmin"), F.max("probability").alias("bmax")
    )
    members = F.broadcast(vocabulary.select("concept", "feature").distinct())
    single = features_explained.join(members, "feature").groupBy(key, "concept").agg(
        F.min("ymin").alias("fmin"), F.max("ymax").alias("fmax"), F.first("outval").alias("outval")
    )
    joined = box.join(single, [key, "concept"])
    ymin, ymax = F.least("bmin", "fmin"), F.greatest("bmax", "fmax")
    ciu = _ciu_columns(F.col("outval"), ymin, ymax)
    return joined.select(key, "concept", "outval", ymin.alias("ymin"), ymax.alias("ymax"),
                         ciu["ci"].alias("ci"), ciu["cu"].alias("cu"), ciu["cinfl"].alias("cinfl"))


def explain_within_concept(concepts_explained: DataFrame, features_explained: DataFrame, vocabulary: DataFrame,
                           concept: str, key: str = "hadm_id") -> DataFrame:
    """Each member's importance relative to its concept: ci = its range / the concept's range."""
    members = F.broadcast(vocabulary.where(F.col("concept") == concept).select("concept", "feature").distinct())
    c = concepts_explained.where(F.col("concept") == concept).select(
        key, "concept", F.col("ymin").alias("cmin"), F.col("ymax").alias("cmax")
    )
    f = features_explained.join(members, "feature").select(key, "concept", "feature", "ymin", "ymax", "cu")
    joined = f.join(c, [key, "concept"])
    ci = F.when(F.col("cmax") > F.col("cmin"),
                (F.col("ymax") - F.col("ymin")) / (F.col("cmax") - F.col("cmin"))).otherwise(F.lit(0.0))
    return joined.select(key, "concept", "feature", ci.alias("ci"), "cu",
                         (ci * (F.col("cu") - F.lit(0.5))).alias("cinfl"))


def concept_influence(concepts_explained: DataFrame, labels: DataFrame, key: str = "hadm_id", label: str = "had_resistance") -> DataFrame:
    """One row per concept and label class: mean ci, cu and cinfl, the share of rows it speaks for resistance, and its rank."""
    by_class = concepts_explained.join(labels.select(key, label), key).groupBy("concept", label).agg(
        F.count("*").cast("bigint").alias("n_rows"), F.avg("ci").alias("mean_ci"), F.avg("cu").alias("mean_cu"),
        F.avg("cinfl").alias("mean_cinfl"), F.avg((F.col("cinfl") > 0).cast("int")).alias("positive_share"))
    order = Window.partitionBy(label).orderBy(F.desc("mean_ci"), "concept")  # a few dozen concepts
    return by_class.withColumn("rank", F.row_number().over(order))
