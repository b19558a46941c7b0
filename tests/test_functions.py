"""Column expressions against plain Python definitions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from abxray.functions.columns import duration_hours, percent_rounded, seeded_hash


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=40))
def test_percent_rounds_like_numpy(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "n long, total long")
    got = [r[0] for r in df.select(percent_rounded(F.col("n"), F.col("total"))).collect()]
    expected = [float(np.round(n / t * 100, 1)) for n, t in pairs]
    assert got == expected


def test_duration_truncates_toward_zero(spark):
    rows = [("2160-01-01 10:50:00", "2160-01-01 12:10:00", 1), ("2160-01-01 12:10:00", "2160-01-01 10:50:00", -1),
            ("2160-01-01 10:00:00", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, want int").selectExpr(
        "cast(a as timestamp_ntz) a", "cast(b as timestamp_ntz) b", "want")
    assert all(r["got"] == r["want"] for r in df.select(duration_hours("a", "b").alias("got"), "want").collect())


def test_seeded_hash_depends_on_seed_purpose_and_key_only(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    a = [r[0] for r in df.select(seeded_hash(42, "p", "k")).collect()]
    b = [r[0] for r in df.repartition(5).orderBy("k").select(seeded_hash(42, "p", "k")).collect()]
    c = [r[0] for r in df.select(seeded_hash(42, "q", "k")).collect()]
    assert a == b and a != c and all(0 <= v < 2 ** 52 for v in a)
