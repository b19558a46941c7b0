"""Column expressions shared by the jobs.  All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52  # seeded_hash draws uniformly from [0, 2**52)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours elapsed from start to end, truncated toward zero; NULL if either is NULL.

    10:50 to 12:10 is 1 hour; an end before the start gives a negative count.
    """
    return F.timestamp_diff("HOUR", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def seeded_hash(seed: int | str, purpose: str, *keys: Column | str) -> Column:
    """A reproducible uniform 52-bit integer per key.

    It is the first 13 hex digits of ``md5('<seed>:<purpose>:<key>')``, so it does
    not depend on partitioning or row order, and different purposes (sampling,
    splitting, permuting) give independent draws for the same key.
    """
    parts = [F.lit(f"{seed}:{purpose}")]
    for key in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(key) if isinstance(key, str) else key).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, purpose: str, *keys: Column | str) -> Column:
    """A reproducible uniform double in [0, 1) per key (see ``seeded_hash``)."""
    return seeded_hash(seed, purpose, *keys).cast("double") / F.lit(float(2 ** HASH_BITS))


def percent_rounded(count: Column, total: Column) -> Column:
    """100 * count / total rounded to one decimal, halves to even; NULL when total is 0."""
    return F.rint(F.try_divide(count.cast("double") * F.lit(1000.0), total.cast("double"))) / F.lit(10.0)


def null_flag(c: Column) -> Column:
    """1 where the value is NULL, else 0; never NULL."""
    return F.isnull(c).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def sorted_distinct_list(values: Column, sep: str = ", ") -> Column:
    """Aggregate: distinct non-null values joined by ``sep`` (sorted), NULL when there are none."""
    collected = F.array_sort(F.collect_set(values))
    return F.when(F.size(collected) > 0, F.array_join(collected, sep))
