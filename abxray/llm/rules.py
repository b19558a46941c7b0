"""Quality rules: fixed limits on simple statistics, then boosted trees over all of them.

The trees are trained here on a bounded sample of labelled documents, with numpy, and
flattened into node arrays, so a batch of documents is scored level by level without a
loop over documents. Features that can only speak against a text are held monotone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import filter_texts, map_texts

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # percent of words inside a three-word window that occurs again
# Labelled documents the trees are fitted on, chosen by a hash of their id.
TRAINING_DOCS = 6_000
KEEP_FROM = 0.35

_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(0x41, 0x5B))
_LETTERS = _UPPER + bytes(range(0x61, 0x7B))
_DIGITS = b"0123456789"
_STOPS = b".!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "mean_word_chars", "symbols", "dup_lines", "repeat_words", "upper", "digits", "stops",
            "distinct_words", "longest_word", "lines", "beyond_ascii")
# -1: a larger value may only lower the probability of good quality.
MONOTONE = {"symbols": -1, "dup_lines": -1, "repeat_words": -1, "upper": -1}


def text_statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts and the model's features of one whole text."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    solid = raw.translate(None, _WHITE)
    chars = len(solid.decode())
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    seen, repeated_lines, lines = set(), 0, 0
    for line in raw.split(b"\n"):
        if line.strip(_WHITE):
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    first: dict[tuple, int] = {}
    inside = bytearray(n)
    for i, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        j = first.setdefault(window, i)
        if j != i:
            inside[i:i + 3] = inside[j:j + 3] = b"\1\1\1"
    repeated = inside.count(1)

    def share(characters: bytes, of: int) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / max(1, of)

    features = [np.log1p(n), chars / max(1, n), symbols / max(1, n), repeated_lines / max(1, lines),
                repeated / max(1, n), share(_UPPER, chars), share(_DIGITS, chars), share(_STOPS, n),
                len(set(words)) / max(1, n), max(map(len, words), default=0), lines / max(1, n),
                1 - share(_LETTERS, len(raw))]
    return [n, chars, symbols, repeated_lines, repeated], features


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts (long) and the model's ``features`` of every row's whole text."""
    def of(texts: list[str]) -> list:
        made = [text_statistics(t) for t in texts]
        return [*zip(*(c for c, _ in made), strict=True), [f for _, f in made]]

    return map_texts(docs, of, ", ".join(f"{c} bigint" for c in COUNTS) + ", features array<double>")


@dataclass(frozen=True)
class TreeModel:
    """Trees as arrays: row t, column k is node k of tree t; the children of k are 2k+1 and 2k+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros((len(x), len(self.feature)), np.int64)
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        inner = self.feature.shape[1]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node - inner].sum(axis=1)))


def _best_split(bins, gradient, curvature, n_bins, direction, low, high, penalty):
    """The feature and bin with the largest gain whose leaves keep the direction asked for."""
    g, h = (np.stack([np.bincount(b, w, n_bins) for b in bins.T]).cumsum(axis=1) for w in (gradient, curvature))
    gl, hl, gr, hr = g, h, g[:, -1:] - g, h[:, -1:] - h
    left, right = (np.clip(-a / (b + penalty), low, high) for a, b in ((gl, hl), (gr, hr)))

    def drop(a, b, value):
        return -(a * value + (b + penalty) * value ** 2 / 2)

    gain = drop(gl, hl, left) + drop(gr, hr, right)
    gain[(np.minimum(hl, hr) < 1) | (direction[:, None] * (right - left) < 0)] = -np.inf
    return np.unravel_index(np.argmax(gain), gain.shape), gain, left, right


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3, rate: float = 0.15,
              penalty: float = 1.0, n_bins: int = 64) -> TreeModel:
    """Boosted trees for log loss, on quantile bins, with the directions in ``MONOTONE``.

    Where a split is on a monotone feature, the midpoint of its two leaf values bounds
    everything below it, so the direction holds for whole trees.
    """
    direction = np.array([MONOTONE.get(f, 0) for f in FEATURES][:x.shape[1]])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins)[1:-1])) for c in x.T]
    bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf)
    value = np.zeros((rounds, inner + 1))
    share = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-4.0, 4.0)}
        for k in range(inner):
            rows, (low, high) = node == k, bounds[k]
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if rows.any():
                (f, b), gain, left, right = _best_split(bins[rows], gradient[rows], curvature[rows], n_bins,
                                                        direction, low, high, penalty)
                if np.isfinite(gain[f, b]) and b < len(edges[f]):
                    feature[t, k], threshold[t, k] = f, edges[f][b]
                    if direction[f]:
                        middle = (left[f, b] + right[f, b]) / 2
                        halves = (low, middle), (middle, high)
                        bounds[2 * k + 1], bounds[2 * k + 2] = halves if direction[f] > 0 else halves[::-1]
            node[rows] = 2 * k + 1 + (x[rows, feature[t, k]] > threshold[t, k])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, curvature))
        limits = np.array([bounds[inner + k] for k in range(inner + 1)])
        value[t] = rate * np.clip(-g / (h + penalty), limits[:, 0], limits[:, 1])
        score += value[t, leaf]
    return TreeModel(feature, threshold, value, base)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> TreeModel:
    """Trees fitted on at most ``sample`` documents that ``labels.quality`` marks.

    Without any labelled document the model keeps every text.
    """
    chosen = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = document_statistics(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).join(
        F.broadcast(chosen), "doc_id").select("features", "quality").toPandas()
    if rows.empty:
        return TreeModel(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), 5.0)
    return fit_trees(np.stack(rows["features"]), rows["quality"].to_numpy(float))


def fails_limits(counts: list[int]) -> bool:
    """Too few words, or more than half of them in three-word windows that occur again."""
    n_words, *_, repeated = counts
    return n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_SHARE * n_words


def judge_quality(docs: DataFrame, model: TreeModel) -> DataFrame:
    """Per row of ``docs``: the counts, the model's ``score``, ``base_failed`` and ``kept``.

    A text that fails the fixed limits is rejected, a null or empty one among them. All
    others are kept where the trees give at least ``KEEP_FROM``.
    """
    def of(texts: list[str]) -> list:
        made = [text_statistics(t) for t in texts]
        score = model.probability(np.array([f for _, f in made]))
        return [*zip(*(c for c, _ in made), strict=True), score, [fails_limits(c) for c, _ in made]]

    judged = map_texts(docs, of, ", ".join(f"{c} bigint" for c in COUNTS) + ", score double, base_failed boolean")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_FROM))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    model = fit_quality_rules(docs, labels)

    def passes(texts: list[str]) -> np.ndarray:
        made = [text_statistics(t) for t in texts]
        score = model.probability(np.array([f for _, f in made]))
        return (score >= KEEP_FROM) & ~np.array([fails_limits(c) for c, _ in made])

    return filter_texts(docs, passes)


def quality_rules_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the counts, whether it fails the fixed limits, and whether it is kept."""
    return judge_quality(docs, fit_quality_rules(docs, labels)).select("doc_id", *COUNTS, "base_failed", "kept")
