from pyspark.sql import functions as F

from abxray.plans import cohort
from abxray.session import stored


def test_stored_table_keeps_its_rows_and_needs_few_tasks(spark):
    features = F.create_map(F.lit("age"), F.col("id").cast("double"), F.lit("wbc"), F.when(F.col("id") % 3 > 0, F.col("id") / 7))
    rows = spark.range(3000).select("id", features.alias("features")).repartition(150, "id")
    kept = stored(rows, "numbers")
    assert kept.schema.simpleString() == rows.schema.simpleString()
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))
    assert kept.rdd.getNumPartitions() <= max(2, spark.sparkContext.defaultParallelism + 1)


def test_matrix_and_features_are_stored_once(spark, sf0001):
    features = cohort.training_features(spark, sf0001)
    assert cohort.training_features(spark, sf0001) is features and cohort.cached_matrix(spark, sf0001) is cohort.cached_matrix(spark, sf0001)
    assert len(features.inputFiles()) > 0 and set(features.inputFiles()).isdisjoint(spark.read.parquet(f"{sf0001}/labevents.parquet").inputFiles())
