"""Jobs that train, score, evaluate, rank and explain classifiers on the training set.

All of them start from P, the balanced median-imputed training set with its
seeded 70/30 split (``training.split_training_set``).  Fitted models are kept
in ``MODEL_REGISTRY`` (per session) so later jobs can reuse them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explain, importance, metrics, models, sampling, trees, vocabulary
from ..operators.common import map_keys_of
from ..session import scratch_path, stored
from ..sources.tables import read_table
from .training import explanation_set, split_training_set

MODEL_REGISTRY: dict[tuple[str, str, tuple[str, ...]], models.FittedClassifier] = {}


def check_scorer(features: Column) -> Column:
    """Fixed scorer for checking scoring and importance: clip(lactate_max / 10, 0, 1)."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), features["lactate_max"] / 10))


def explain_check_scorer(features: Column) -> Column:
    """Fixed scorer for checking explanations: clip(0.1 + 0.05 lactate_max + 0.002 wbc_max, 0, 1)."""
    score = F.lit(0.1) + F.lit(0.05) * features["lactate_max"] + F.lit(0.002) * features["wbc_max"]
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), score))


def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = split_training_set(spark, root)
    return p.where(F.col("split") == "train"), p.where(F.col("split") == "test")


def fitted(spark: SparkSession, root: str, name: str, keys: list[str] | None = None) -> models.FittedClassifier:
    """Fit (or reuse) a named model on P's training rows, optionally on a subset of features."""
    models.validate_model_names([name])
    train, _ = _split(spark, root)
    keys = keys if keys is not None else map_keys_of(train, "features")
    cache_key = (root, name, tuple(keys))
    if cache_key not in MODEL_REGISTRY:
        MODEL_REGISTRY[cache_key] = models.fit_model(name, train, keys)
    return MODEL_REGISTRY[cache_key]


def _scored_test(spark: SparkSession, root: str, scorer: models.Scorer) -> DataFrame:
    _, test = _split(spark, root)
    return models.score_rows(test.select("hadm_id", "features", "had_resistance"), scorer).select(
        "hadm_id", "had_resistance", F.col("probability").cast("double"), F.col("prediction").cast("int"))


def fit_and_score(spark: SparkSession, root: str, name: str) -> DataFrame:
    """hadm_id, had_resistance, probability, prediction for P's test rows under model ``name``."""
    return _scored_test(spark, root, fitted(spark, root, name).scorer())


def fit_majority_baseline(spark, root):
    return fit_and_score(spark, root, "dummy_classifier")


def fit_logistic(spark, root):
    return fit_and_score(spark, root, "logistic")


def fit_decision_tree(spark, root):
    return fit_and_score(spark, root, "decision_tree")


def fit_random_forest(spark, root):
    return fit_and_score(spark, root, "random_forest")


def fit_gradient_boosting(spark, root):
    return fit_and_score(spark, root, "gradient_boosting")


def fit_hist_boosting(spark, root):
    return fit_and_score(spark, root, "hist_gradient_boosting")


def score_rows(spark: SparkSession, root: str, scorer: models.Scorer | None = None) -> DataFrame:
    """P's test rows scored by ``scorer`` (default: the fixed checking scorer)."""
    return _scored_test(spark, root, scorer or models.expression_scorer(check_scorer))


def binary_metrics(spark, root):
    return metrics.binary_metrics(score_rows(spark, root))


def classification_report(spark, root):
    return metrics.classification_report(score_rows(spark, root))


def confusion_matrix(spark, root):
    return metrics.confusion_matrix(score_rows(spark, root))


def roc_auc(spark, root):
    return metrics.roc_auc(score_rows(spark, root))


DEFAULT_COMPARISON = models.MODEL_NAMES


def compare_models(spark: SparkSession, root: str, names=DEFAULT_COMPARISON) -> DataFrame:
    """model and test metrics per requested model, all on the same split (names validated first)."""
    names = models.validate_model_names(names)
    rows = [metrics.binary_metrics(fit_and_score(spark, root, n)).select(F.lit(n).alias("model"), "*")
            for n in names]
    return reduce(DataFrame.unionByName, rows)


def tree_node_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per node of the depth-4 tree with its rule and the training rows of each class."""
    model = fitted(spark, root, "decision_tree")
    train, _ = _split(spark, root)
    return trees.tree_nodes(model, train)


def permutation_importance(spark: SparkSession, root: str, scorer: models.Scorer | None = None,
                           repeats: int = 10, seed: int = 42) -> DataFrame:
    _, test = _split(spark, root)
    scorer = scorer or models.expression_scorer(check_scorer)
    return importance.permutation_importance(test.select("hadm_id", "features", "had_resistance"), scorer,
                                             repeats, seed)


def select_important_features(spark, root):
    return importance.select_important_features(permutation_importance(spark, root))


def top_k_with_others(spark, root, k: int = 8):
    return importance.top_k_with_others(permutation_importance(spark, root), k)


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _split(spark, root)
    return explain.feature_ranges(train)


def _explained_rows(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    _, test = _split(spark, root)
    positives = test.where(F.col("had_resistance") == 1)
    return sampling.sample_rows(positives, k, seed, "explain_rows").select("hadm_id", "features")


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    return stored(feature_ranges(spark, root), "ranges")


def explain_all(spark: SparkSession, root: str, scorer: models.Scorer | None = None) -> DataFrame:
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    return explain.explain_all(_explained_rows(spark, root), _ranges(spark, root), scorer)


def explain_features(spark: SparkSession, root: str, scorer: models.Scorer | None = None) -> DataFrame:
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    return explain.explain_features(_explained_rows(spark, root), _ranges(spark, root), scorer)


def concept_vocabulary_lists(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.concept_lists(read_table(spark, root, "concept_vocabulary"))


def filter_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    kept = select_important_features(spark, root)
    return vocabulary.filter_vocabulary(read_table(spark, root, "concept_vocabulary"), kept)


def _model_vocabulary(spark: SparkSession, root: str, ranges: DataFrame) -> DataFrame:
    return stored(vocabulary.filter_vocabulary(read_table(spark, root, "concept_vocabulary"), ranges), "vocabulary")


def explain_concepts(spark: SparkSession, root: str, scorer: models.Scorer | None = None) -> DataFrame:
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    rows, ranges = _explained_rows(spark, root).cache(), _ranges(spark, root)
    return explain.explain_concepts(rows, ranges, scorer, _model_vocabulary(spark, root, ranges))


def concept_influence_summary(spark: SparkSession, root: str, scorer: models.Scorer | None = None,
                              n_per_class: int | None = None) -> DataFrame:
    """Which concepts drive predictions, and which way, over a balanced set of test rows."""
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    rows = explanation_set(split_training_set(spark, root), n_per_class).select("hadm_id", "features", "had_resistance")
    ranges = _ranges(spark, root)
    explained = explain.explain_concepts(rows.select("hadm_id", "features"), ranges, scorer, _model_vocabulary(spark, root, ranges))
    return explain.concept_influence(explained, rows)


def explain_within_concept(spark: SparkSession, root: str, concept: str = "AcidBaseRespiratory",
                           scorer: models.Scorer | None = None) -> DataFrame:
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    rows, ranges = _explained_rows(spark, root).cache(), _ranges(spark, root)
    vocab = _model_vocabulary(spark, root, ranges)
    features = explain.explain_all(rows, ranges, scorer).cache()
    concepts = explain.explain_concepts(rows, ranges, scorer, vocab.where(F.col("concept") == concept), features)
    return explain.explain_within_concept(concepts, features, vocab, concept).select(
        "hadm_id", "concept", "feature", "ci", "cu", "cinfl")


def write_explanations(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store explain_all under ``output`` as a new version and return the stored rows.

    Each write adds ``version=<n>`` beside the earlier ones (nothing is deleted) and
    readers take only the newest, so a rewrite replaces the table rather than
    appending to it.
    """
    from ..sources.versions import next_version_path, read_latest

    output = output or scratch_path(spark, "explanations")
    explain_all(spark, root).write.mode("errorifexists").parquet(next_version_path(spark, output))
    return read_latest(spark, output)


# ---------------------------------------------------------------------------
# End-to-end experiments.
# ---------------------------------------------------------------------------


def _metrics_row(scored: DataFrame) -> DataFrame:
    return metrics.binary_metrics(scored)


def select_and_retrain(spark: SparkSession, root: str, model: str = "gradient_boosting",
                       drop: tuple[str, ...] = (), output: str | None = None) -> DataFrame:
    """Fit on all features, keep those with positive permutation importance, refit on them.

    When none is kept, the reduced stage is the majority baseline and is named so.
    """
    models.validate_model_names([model])
    train, test = _split(spark, root)
    keys = [k for k in map_keys_of(train, "features") if k not in drop]
    full = fitted(spark, root, model, keys)
    ranked = importance.permutation_importance(
        test.select("hadm_id", F.map_filter("features", lambda k, v: ~k.isin(list(drop))).alias("features")
                    if drop else "features", "had_resistance"), full.scorer())
    ranked = ranked.cache()
    kept_rows = importance.select_important_features(ranked).orderBy("rank").collect()
    kept = [r["feature"] for r in kept_rows]
    output = output or scratch_path(spark, "kept-features")
    ranked.join(F.broadcast(importance.select_important_features(ranked).select("feature")), "feature") \
        .write.mode("errorifexists").parquet(output)
    reduced = fitted(spark, root, model, kept) if kept else models.fit_majority_baseline(train, [])
    stages = []
    for stage, clf, n in (("full", full, len(keys)), ("reduced", reduced, len(kept))):
        scored = models.score_rows(test.select("hadm_id", "features", "had_resistance"), clf.scorer())
        stages.append(_metrics_row(scored).select(F.lit(stage).alias("stage"), F.lit(clf.name).alias("model"),
                                                  F.lit(n).cast("int").alias("n_features"), "*"))
    return stages[0].unionByName(stages[1])


def leakage_ablation(spark: SparkSession, root: str, model: str = "gradient_boosting",
                     leaking: tuple[str, ...] = ("los_hours",)) -> DataFrame:
    """select_and_retrain with all features and without the leaking ones, on one split."""
    every = select_and_retrain(spark, root, model).select(F.lit("all").alias("feature_set"), "*")
    ablated = select_and_retrain(spark, root, model, drop=tuple(leaking)).select(
        F.lit("ablated").alias("feature_set"), "*")
    return every.unionByName(ablated)


MODEL_REPORTS: dict[tuple[str, str], dict] = {}


def train_and_explain(spark: SparkSession, root: str, model: str = "hist_gradient_boosting",
                      explain_all_output: str | None = None) -> DataFrame:
    """Explain the fitted model's predictions for sampled resistant test rows, feature by feature.

    The model's test metrics are kept in ``MODEL_REPORTS``; with ``explain_all_output``
    the unpruned explanation table for the same rows is written there too.
    """
    clf = fitted(spark, root, model)
    MODEL_REPORTS[(root, model)] = metrics.binary_metrics(fit_and_score(spark, root, model)).first().asDict()
    rows, ranges = _explained_rows(spark, root).cache(), _ranges(spark, root)
    if explain_all_output is not None:
        explain.explain_all(rows, ranges, clf.scorer()).write.mode("errorifexists").parquet(explain_all_output)
    return explain.explain_features(rows, ranges, clf.scorer())


def explain_balanced_set(spark: SparkSession, root: str, scorer: models.Scorer | None = None,
                         n_per_class: int | None = None, output: str | None = None) -> DataFrame:
    """explain_all for a balanced draw of test rows, with each row's label."""
    scorer = scorer or models.expression_scorer(explain_check_scorer)
    p = split_training_set(spark, root)
    chosen = explanation_set(p, n_per_class).select("hadm_id", "features", "had_resistance").cache()
    explained = explain.explain_all(chosen.select("hadm_id", "features"), _ranges(spark, root), scorer)
    out = explained.join(chosen.select("hadm_id", "had_resistance"), "hadm_id").select(
        "hadm_id", "had_resistance", "feature", "inval", "outval", "ymin", "ymax", "ci", "cu", "cinfl", "norm_inval")
    output = output or scratch_path(spark, "balanced-explanations")
    out.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
