"""Jobs over a table folder (profiling, seeded draws, splits, scoring) against reference SQL."""

import os

import pytest

from abxray.plans import cohort, modeling, training
from abxray.sql import reference_sql

from oracle import assert_same, duck

JOBS = {
    "missingness_profile": cohort.missingness_profile,
    "missingness_histogram": cohort.missingness_histogram,
    "patient_grouped_split": cohort.patient_grouped_split,
    "train_test_split": training.train_test_split,
    "balanced_class_weights": training.balanced_class_weights,
    "sample_positive_rows": training.sample_positive_rows,
    "score_rows": modeling.score_rows,
    "binary_metrics": modeling.binary_metrics,
    "confusion_matrix": modeling.confusion_matrix,
    "classification_report": modeling.classification_report,
    "roc_auc": modeling.roc_auc,
    "feature_ranges": modeling.feature_ranges,
    "explain_all": modeling.explain_all,
    "explain_features": modeling.explain_features,
    "drop_empty_columns": cohort.drop_empty_columns,
    "missing_indicators": cohort.missing_indicators,
    "training_features": cohort.training_features,
    "impute_median": training.impute_median,
    "balanced_sample": training.balanced_sample,
    "one_hot_encode": cohort.one_hot_encode,
    "cohort_attrition": cohort.cohort_attrition,
}


def test_written_explanations_read_back_equal(spark, sf001, tmp_path):
    out = str(tmp_path / "explanations")
    assert_same(modeling.write_explanations(spark, sf001, out), duck(sf001), reference_sql("explain_all"), digits=9)
    again = modeling.write_explanations(spark, sf001, out)
    assert again.count() == modeling.explain_all(spark, sf001).count()
    assert sorted(os.listdir(out)) == ["version=1", "version=2"]
