"""True risks from scores, and how reliable they are for every group of patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio

# Scores are summed up in this many steps before they are ordered within each.
SCORE_STEPS = 1024


def fit_risk(scored: DataFrame, label: str = "had_resistance") -> IsotonicRegressionModel:
    """The never-falling function of ``score`` closest to the labels; linear between scores, constant beyond them."""
    rows = scored.select(F.col("score").cast("double"), F.col(label).cast("double").alias("outcome"))
    return IsotonicRegression(featuresCol="score", labelCol="outcome", predictionCol="risk").fit(rows)


def grouped_auc(rows: DataFrame, by: Sequence[str], score: str = "score", label: str = "had_resistance") -> DataFrame:
    """``by`` and the exact area under the ROC curve of each group (ties count one half); NULL if it lacks a class.

    Rows are ordered only within a step of the score; what lies below a step comes from the
    steps' sums. So no task has to hold a large group.
    """
    step = F.floor(F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)) * SCORE_STEPS)
    scores = rows.groupBy(*by, step.alias("step"), F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) != 1).alias("zeros"))
    earlier = (Window.unboundedPreceding, -1)
    steps = scores.groupBy(*by, "step").agg(F.sum("zeros").alias("in_step")).withColumn(
        "before_step", F.coalesce(F.sum("in_step").over(Window.partitionBy(*by).orderBy("step").rowsBetween(*earlier)), F.lit(0)))
    within = F.sum("zeros").over(Window.partitionBy(*by, "step").orderBy("score").rowsBetween(*earlier))
    beaten = F.col("before_step") + F.coalesce("within", F.lit(0)) + F.col("zeros") / 2
    totals = scores.withColumn("within", within).join(steps.drop("in_step"), [*by, "step"]).groupBy(*by).agg(
        F.sum(F.col("ones") * beaten).alias("won"), F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    return totals.select(*by, F.try_divide("won", F.col("ones") * F.col("zeros")).alias("auc"))


def subgroup_audit(rows: DataFrame, attributes: Sequence[str], label: str = "had_resistance") -> DataFrame:
    """One row for each value of each attribute: rows, share resistant, mean ``risk``, and how well ``score`` does.

    Values are compared in upper case without outer spaces; missing and empty ones form the
    group UNKNOWN. Small groups are kept.
    """
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.coalesce(F.nullif(F.upper(F.trim(a)), F.lit("")), F.lit("UNKNOWN")).alias("group"))
                       for a in attributes])
    members = rows.select(F.col(label).alias("label"), "score", "risk", F.inline(values))
    chosen, resistant = F.col("score") > 0.5, F.col("label") == 1
    found = F.count_if(chosen & resistant)
    groups = members.groupBy("attribute", "group").agg(
        F.count("*").cast("bigint").alias("n_admissions"), F.avg("label").alias("resistant_rate"), F.avg("risk").alias("mean_risk"),
        safe_ratio(found, F.count_if(resistant)).alias("recall"), safe_ratio(found, F.count_if(chosen)).alias("precision"))
    return groups.join(grouped_auc(members, ["attribute", "group"], label="label"), ["attribute", "group"]).select(
        "attribute", "group", "n_admissions", "resistant_rate", "mean_risk", "auc", "recall", "precision")
