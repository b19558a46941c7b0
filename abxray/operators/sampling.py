"""Reproducible exact-size draws and splits.

Every draw ranks rows by a seeded hash of their key (``seeded_hash``), so it is
uniformly random, fixed by the seed, and independent of partitioning and row
order.  Taking "the n rows with the smallest hash" is done without sorting the
table or collecting rows: a histogram of the hash's leading bits (a few
thousand counts) locates the bucket holding the n-th row; buckets below it are
taken whole and only that one bucket is ordered.  The result is a cutoff
``(hash, key)`` so callers select with a plain filter instead of a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import HASH_BITS, seeded_hash

HIST_BITS = 12
BOUNDARY_ROWS = 100_000
RANK_BUCKET_ROWS = 50_000


class SampleSizeError(ValueError):
    """A class or group holds fewer rows than the draw asks for."""


def _cutoff(df: DataFrame, n: int, h: str, key: str) -> tuple[int, object] | None:
    """(hash, key) of the n-th smallest row by (hash, key); None for n = 0.

    Refines the bucket holding the n-th row by further hash bits until it holds at
    most BOUNDARY_ROWS rows, then orders only that bucket.
    """
    if n <= 0:
        return None
    lo, width = 0, HASH_BITS  # current range is [lo, lo + 2**width)
    need = n
    while True:
        shift = max(width - HIST_BITS, 0)
        in_range = df.where((F.col(h) >= F.lit(lo)) & (F.col(h) < F.lit(lo + (1 << width))))
        buckets = sorted(
            (r["b"], r["c"]) for r in in_range.groupBy(F.shiftright(F.col(h) - F.lit(lo), shift).alias("b"))
            .agg(F.count(F.lit(1)).alias("c")).collect()
        )
        total = sum(c for _, c in buckets)
        if total < need:
            raise SampleSizeError(f"asked for {n} rows, only {total + (n - need)} available")
        seen = 0
        for b, c in buckets:
            if seen + c >= need:
                break
            seen += c
        need -= seen
        lo, width = lo + (b << shift), shift
        if c <= BOUNDARY_ROWS or width == 0:
            bucket = df.where((F.col(h) >= F.lit(lo)) & (F.col(h) < F.lit(lo + (1 << width))))
            last = bucket.orderBy(h, key).select(h, key).limit(need).collect()[-1]
            return last[h], last[key]


def _at_or_below(h: str, key: str, cut: tuple[int, object] | None) -> Column:
    if cut is None:
        return F.lit(False)
    return (F.col(h) < F.lit(cut[0])) | ((F.col(h) == F.lit(cut[0])) & (F.col(key) <= F.lit(cut[1])))


def smallest_by_hash(df: DataFrame, n: int, seed: int, purpose: str, key: str) -> DataFrame:
    """Exactly ``n`` rows of ``df`` with the smallest seeded hash of ``key`` (keys must be unique)."""
    hashed = df.withColumn("_h", seeded_hash(seed, purpose, key))
    cut = _cutoff(hashed, n, "_h", key)
    return hashed.where(_at_or_below("_h", key, cut)).drop("_h")


def balanced_sample(df: DataFrame, n: int, seed: int = 42, label: str = "had_resistance",
                    key: str = "hadm_id") -> DataFrame:
    """Exactly ``n`` rows of each label class, without replacement; fails on a short class."""
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    for cls in (0, 1):
        if counts.get(cls, 0) < n:
            raise SampleSizeError(f"class {cls} has {counts.get(cls, 0)} rows, fewer than {n}")
    parts = [smallest_by_hash(df.where(F.col(label) == cls), n, seed, f"balanced_sample:{cls}", key)
             for cls in (0, 1)]
    return parts[0].unionByName(parts[1])


def minority_class_size(df: DataFrame, label: str = "had_resistance") -> int:
    """Rows in the smaller of the two label classes (the largest possible balanced draw)."""
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    return min(counts.get(0, 0), counts.get(1, 0))


def train_test_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 42, key: str = "hadm_id") -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows are 'test', the rest 'train'."""
    n = df.count()
    hashed = df.withColumn("_h", seeded_hash(seed, "train_test_split", key))
    cut = _cutoff(hashed, math.ceil(round(test_fraction * n, 9)), "_h", key)
    return hashed.withColumn(
        "split", F.when(_at_or_below("_h", key, cut), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def grouped_train_test_split(df: DataFrame, group: str = "subject_id", test_fraction: float = 0.3,
                             seed: int = 42) -> DataFrame:
    """Add ``split`` so that every group (patient) lies wholly on one side.

    Exactly ceil(test_fraction * groups) groups are drawn for 'test'.
    """
    groups = df.select(group).distinct().withColumn("_h", seeded_hash(seed, "grouped_split", group))
    n = groups.count()
    cut = _cutoff(groups, math.ceil(round(test_fraction * n, 9)), "_h", group)
    hashed = df.withColumn("_h", seeded_hash(seed, "grouped_split", group))
    return hashed.withColumn(
        "split", F.when(_at_or_below("_h", group, cut), F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def sample_rows(df: DataFrame, k: int, seed: int = 42, purpose: str = "sample_rows", key: str = "hadm_id",
                exact: bool = False) -> DataFrame:
    """min(k, rows) distinct rows drawn without replacement (all rows when k exceeds them).

    With ``exact`` a short table is an error instead.
    """
    available = df.count()
    if exact and available < k:
        raise SampleSizeError(f"asked for {k} rows, only {available} available")
    return smallest_by_hash(df, min(k, available), seed, purpose, key)


def group_k_fold(df: DataFrame, k: int = 5, group: str = "hadm_id", seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that every group's rows share one fold.

    Groups are ranked by size (largest first, seeded hash breaking ties) and dealt
    round-robin, which keeps the largest fold within one group's size of the
    smallest.  The global rank is exact without a single-task window: groups of
    one size are split into hash buckets of bounded size, bucket counts (a small
    table) give each bucket its offset, and rows are numbered only inside a bucket.
    """
    spark = df.sparkSession
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_h", seeded_hash(seed, "group_k_fold", group))
    per_size = {r["_n"]: r["c"] for r in sizes.groupBy("_n").agg(F.count(F.lit(1)).alias("c")).collect()}
    bits = {n: min(20, max(0, math.ceil(math.log2(max(c, 1) / RANK_BUCKET_ROWS)))) for n, c in per_size.items()}
    shift = F.lit(HASH_BITS) - F.coalesce(
        F.try_element_at(F.create_map(*sum(([F.lit(n), F.lit(b)] for n, b in bits.items()), [])), F.col("_n")),
        F.lit(0))
    # The hash has 52 bits, so dividing as a double by a power of two is exact.
    bucketed = sizes.withColumn("_b", F.floor(F.col("_h") / F.pow(F.lit(2.0), shift)).cast("bigint"))
    counts = sorted(((r["_n"], r["_b"], r["c"]) for r in bucketed.groupBy("_n", "_b")
                     .agg(F.count(F.lit(1)).alias("c")).collect()), key=lambda t: (-t[0], t[1]))
    offsets, start = [], 0
    for n, b, c in counts:
        offsets.append((n, b, start))
        start += c
    offset_df = spark.createDataFrame(offsets, "_n bigint, _b bigint, _off bigint")
    within = Window.partitionBy("_n", "_b").orderBy("_h", group)
    folds = bucketed.join(F.broadcast(offset_df), ["_n", "_b"]).select(
        group, F.pmod(F.col("_off") + F.row_number().over(within) - 1, F.lit(k)).cast("int").alias("fold"))
    return df.join(folds, group, "inner")


def class_weights(df: DataFrame, label: str = "had_resistance", classes: int = 2) -> dict[int, float]:
    """Balanced weights n / (classes * n_c) per label value."""
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    return {c: total / (classes * n) for c, n in counts.items()}


def with_class_weights(df: DataFrame, label: str = "had_resistance", weight: str = "weight") -> DataFrame:
    """Add ``weight`` = n / (2 * n_c), so each class's weights sum to n / 2."""
    weights = class_weights(df, label)
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return df.withColumn(weight, expr)
