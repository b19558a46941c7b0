"""Quality classifier: a byte-level convolutional network in numpy.

A text is read as UTF-8 bytes. Learned filters slide over it; their largest responses
are pooled over overlapping chunks that cover the whole text; a small layer turns each
chunk into a logit, and the mean logit gives the document's probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts
from .fitting import Adam, in_fold, labelled_sample, sigmoid

STRIDE = 4              # bytes between two filter positions; a filter sees twice as many
HALF = 512              # bytes in half a chunk; chunks overlap by half
DEPTH, FILTERS, HIDDEN = 6, 24, 16
TRAINING_DOCS = 1_500   # of each class
EPOCHS, BATCH, RATE = 8, 64, 0.01
MIN_STEPS = 300         # a small sample is gone through more often
THRESHOLD = 0.7


def new_weights(seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def normal(*shape, scale):
        return (random.standard_normal(shape) * scale).astype(np.float32)

    return {"bytes": normal(256, DEPTH, scale=0.5), "filters": normal(2 * STRIDE * DEPTH, FILTERS, scale=0.2),
            "filter_bias": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS, HIDDEN, scale=0.3),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, scale=0.3), "out_bias": np.zeros(1, np.float32)}


def _halves(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text padded with zeros to whole half-chunks, and its number of those."""
    raw = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(r) // HALF)) for r in raw])
    joined = b"".join(r.ljust(n * HALF, b"\0") for r, n in zip(raw, counts, strict=True))
    return np.frombuffer(joined, np.uint8), counts


def _responses(w: dict, data: np.ndarray) -> np.ndarray:
    """Each filter at every position, by half-chunk; no filter reaches into the next half."""
    seen = w["bytes"][data].reshape(-1, STRIDE * DEPTH)
    left, right = (seen @ part for part in np.split(w["filters"], 2))
    shape = (-1, HALF // STRIDE, FILTERS)
    return left.reshape(shape)[:, :-1] + right.reshape(shape)[:, 1:]


def _chunks(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last half of every chunk, and the text it belongs to."""
    ends = np.cumsum(counts)
    last_half = np.zeros(ends[-1], bool)
    last_half[ends - 1] = True
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(~last_half | (counts[owner] == 1))
    return starts, np.minimum(starts + 1, ends[owner[starts]] - 1), owner[starts]


def _combine(w: dict, pooled: np.ndarray, counts: np.ndarray) -> tuple:
    first, last, owner = _chunks(counts)
    top = np.maximum(pooled[first], pooled[last])
    active = np.maximum(top + w["filter_bias"], 0)
    hidden = np.maximum(active @ w["hidden"] + w["hidden_bias"], 0)
    each = np.bincount(owner, minlength=len(counts))
    logit = np.bincount(owner, hidden @ w["out"] + w["out_bias"], len(counts)) / each
    return first, last, owner, top, active, hidden, each, logit


def probabilities(w: dict, texts: list[str], run_bytes: int = 1 << 18) -> np.ndarray:
    """One probability a text, from all of its bytes; long runs are worked off piece by piece."""
    data, counts = _halves(texts)
    pooled = np.concatenate([_responses(w, data[a:a + run_bytes]).max(axis=1) for a in range(0, len(data), run_bytes)])
    return sigmoid(_combine(w, pooled, counts)[-1])


def _gradients(w: dict, texts: list[str], target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    data, counts = _halves(texts)
    response = _responses(w, data)
    where = response.argmax(axis=1)
    pooled = np.take_along_axis(response, where[:, None], axis=1)[:, 0]
    first, last, owner, top, active, hidden, each, logit = _combine(w, pooled, counts)
    d_logit = ((sigmoid(logit) - target) * weight / len(texts) / each)[owner].astype(np.float32)
    d_hidden = np.outer(d_logit, w["out"]) * (hidden > 0)
    d_top = (d_hidden @ w["hidden"].T) * (active > 0)
    # Only the place of a chunk's largest response gets a gradient.
    half = np.where(pooled[first] >= top, first[:, None], last[:, None])
    filters = np.broadcast_to(np.arange(FILTERS), half.shape)
    start = (half * (HALF // STRIDE) + where[half, filters]) * STRIDE
    window = data[start[..., None] + np.arange(2 * STRIDE)]
    seen = w["bytes"][window]
    d_filters = np.einsum("cf,cfwd->wdf", d_top, seen).reshape(-1, FILTERS)
    back = d_top[..., None, None] * w["filters"].T.reshape(1, FILTERS, 2 * STRIDE, DEPTH)
    d_bytes = np.stack([np.bincount(window.ravel(), back[..., d].ravel(), 256) for d in range(DEPTH)], axis=1)
    return {"bytes": d_bytes.astype(np.float32), "filters": d_filters, "filter_bias": d_top.sum(axis=0),
            "hidden": active.T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0),
            "out": hidden.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}


def fit(texts: list[str], target: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted to labelled texts; good ones weigh twice as much, as losing them costs more.

    Without texts of both classes all texts score near 1.
    """
    w = new_weights(seed)
    if not len(target) or target.min() == target.max():
        w["out"][:], w["out_bias"][:] = 0, 5
        return w
    weight = 1 + target
    random, adam = np.random.default_rng(seed), Adam(w, RATE)
    epochs = max(epochs, MIN_STEPS * BATCH // len(texts))
    for epoch in range(epochs):
        adam.rate = RATE * (1 - epoch / epochs)
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            adam.apply(_gradients(w, [texts[i] for i in rows], target[rows], weight[rows]))
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """The network fitted to a bounded sample of the documents that ``labels.quality`` marks."""
    return fit(*labelled_sample(docs, labels, "quality", per_class))


def score_quality(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts are scored as no bytes."""
    return map_texts(docs, lambda texts: (probabilities(model, texts),), "score double")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a network that never saw the labels of the held-out fold."""
    held_out = in_fold(4, 2)
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
