"""Toxicity classifier: a bidirectional gated recurrent network with attention, in numpy.

Each word enters as its own embedding and as the mean embedding of its character
four-grams, so unseen forms of a known stem still count. A text is read in overlapping
windows that cover all of it; attention pools the states of a window, and the most toxic
window gives the document's probability.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts
from .fitting import Adam, in_fold, labelled_sample, sigmoid

WINDOW, STEP = 32, 24       # words in a window, and from one window to the next
BUCKETS = 1 << 14           # hashed words, and as many hashed four-grams
DEPTH, STATE = 8, 8
TRAINING_DOCS = 2_000       # of each class
EPOCHS, BATCH, RATE = 8, 128, 0.01
MIN_STEPS = 500             # a small sample is gone through more often
FEWEST_TEXTS = 5            # a word in fewer texts teaches nothing of its own, so it can't be learned by heart
HIDDEN = 0.3                # share of the words that each step leaves out, so that no single context is relied on
THRESHOLD = 0.7

# ASCII letters and everything beyond ASCII make words.
_SPACED = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def new_weights(seed: int = 11) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)

    def normal(*shape, scale):
        return (random.standard_normal(shape) * scale).astype(np.float32)

    # Embeddings start at zero, so what was never learned says nothing.
    w = {"words": np.zeros((BUCKETS, DEPTH), np.float32), "grams": np.zeros((BUCKETS, DEPTH), np.float32),
         "attention": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3),
         "out_bias": np.zeros(1, np.float32)}
    for side in ("ahead", "back"):
        w[f"{side}_in"] = normal(2 * DEPTH, 3 * STATE, scale=0.3)
        w[f"{side}_state"] = normal(STATE, 3 * STATE, scale=0.3)
        w[f"{side}_bias"] = np.zeros(3 * STATE, np.float32)
    return w


class _Words:
    """The distinct words of some texts, their hashed four-grams, and the texts' windows of word numbers."""

    def __init__(self, texts: list[str]):
        split = [t.lower().encode().translate(_SPACED).split() for t in texts]
        number = {word: n for n, word in enumerate(dict.fromkeys(chain([b""], *split)))}  # b"" is the padding
        counts = np.array([len(x) for x in split])
        flat = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        # Every word with a line end before it; its four-grams start at that line end.
        raw = np.frombuffer(b"\n" + b"\n".join(number) + b"\n\n\n\n", np.uint8).astype(np.uint64)
        edges = np.flatnonzero(raw == 10)[:len(number) + 1]
        self.start, self.size = edges[:-1], np.diff(edges)
        raw = raw[:edges[-1] + 4]
        grams = sum(raw[k:len(raw) - 3 + k] << np.uint64(8 * k) for k in range(4))
        self.grams = _bucket(grams)
        place = np.arange(edges[-1]) - np.repeat(self.start, self.size)
        powers = np.cumprod(np.full(64, 1099511628211, np.uint64))
        self.word = _bucket(np.add.reduceat(raw[:edges[-1]] * powers[place % 64], self.start))
        self.windows, self.owner = self._cut(flat, counts)

    @staticmethod
    def _cut(flat: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of word numbers, short ones filled up with 0, and the text each is from."""
        each = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
        owner = np.repeat(np.arange(len(counts)), each)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)) * STEP
        at = place[:, None] + np.arange(WINDOW)
        inside = at < counts[owner, None]
        first = (np.cumsum(counts) - counts)[owner, None]
        windows = np.zeros(at.shape, np.int64)
        windows[inside] = flat[(first + at)[inside]]
        return windows, owner

    def grams_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The four-gram buckets of these words one after another, where each word's start, and how many."""
        size = self.size[numbers]
        first = np.cumsum(size) - size
        return self.grams[np.repeat(self.start[numbers] - first, size) + np.arange(size.sum())], first, size


def _bucket(key: np.ndarray) -> np.ndarray:
    return (key * _MIX >> np.uint64(50)).astype(np.int64)


def _inputs(w: dict, words: _Words, numbers: np.ndarray) -> np.ndarray:
    """One row for each of the words: its own embedding and the mean one of its four-grams."""
    grams, first, size = words.grams_of(numbers)
    mean = np.add.reduceat(w["grams"].take(grams, axis=0), first) / size[:, None]
    return np.concatenate([w["words"][words.word[numbers]], mean], axis=1).astype(np.float32)


def _run(w: dict, side: str, projected: np.ndarray, windows: np.ndarray, states: np.ndarray, keep: bool) -> list:
    """Fill in the states of one direction after each word of each window, units first."""
    state, trace = np.zeros((STATE, len(windows)), np.float32), []
    recurrent = np.ascontiguousarray(w[f"{side}_state"].T)
    for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
        given = np.ascontiguousarray(projected.take(windows[:, t], axis=0).T)
        from_state = recurrent @ state
        gates = np.tanh(given[:2 * STATE] + from_state[:2 * STATE])
        gates += 1
        gates *= 0.5
        reset, update = gates[:STATE], gates[STATE:]
        new = np.tanh(given[2 * STATE:] + reset * from_state[2 * STATE:])
        if keep:
            trace.append((t, state, reset, update, new, from_state[2 * STATE:]))
        state = new + update * (state - new)
        states[t] = state
    return trace


def _forward(w: dict, made: np.ndarray, windows: np.ndarray, keep: bool = False) -> tuple:
    states = np.empty((WINDOW, 2 * STATE, len(windows)), np.float32)
    traces = [_run(w, side, made[k], windows, states[:, k * STATE:(k + 1) * STATE], keep)
              for k, side in enumerate(("ahead", "back"))]
    score = w["attention"] @ states
    score[1:][windows.T[1:] == 0] = -1e4
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, None] * states).sum(axis=0)
    return w["out"] @ pooled + w["out_bias"], states, share, pooled, traces


def _projected(w: dict, inputs: np.ndarray) -> list[np.ndarray]:
    return [inputs @ w[f"{side}_in"] + w[f"{side}_bias"] for side in ("ahead", "back")]


def window_logits(w: dict, words: _Words, run: int = 4096) -> np.ndarray:
    made = _projected(w, _inputs(w, words, np.arange(len(words.size))))
    return np.concatenate([_forward(w, made, words.windows[a:a + run])[0] for a in range(0, len(words.windows), run)])


def probabilities(w: dict, texts: list[str]) -> np.ndarray:
    """The probability of each text's most toxic window."""
    if not texts:
        return np.zeros(0)
    words = _Words(texts)
    first = np.flatnonzero(np.r_[True, words.owner[1:] != words.owner[:-1]])
    return sigmoid(np.maximum.reduceat(window_logits(w, words), first))


def _summed(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by ``index``."""
    return np.stack([np.bincount(index, column, n) for column in rows.T], axis=1).astype(np.float32)


def _gradients(w: dict, words: _Words, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    numbers, windows = np.unique(np.r_[0, words.windows[rows].ravel()], return_inverse=True)
    windows = windows[1:].reshape(-1, WINDOW)
    inputs = _inputs(w, words, numbers)
    logit, states, share, pooled, traces = _forward(w, _projected(w, inputs), windows, keep=True)
    d_logit = ((sigmoid(logit) - target) / len(rows)).astype(np.float32)
    d_pooled = np.outer(w["out"], d_logit)
    d_share = (d_pooled * states).sum(axis=1)
    d_score = share * (d_share - (share * d_share).sum(axis=0))
    d_states = share[:, None] * d_pooled + d_score[:, None] * w["attention"][:, None]
    grads = {"out": pooled @ d_logit, "out_bias": d_logit.sum(keepdims=True),
             "attention": (d_score[:, None] * states).sum(axis=(0, 2))}
    d_inputs = np.zeros_like(inputs)
    for k, side in enumerate(("ahead", "back")):
        own = d_states[:, k * STATE:(k + 1) * STATE]
        d_given = np.empty((WINDOW, 3 * STATE, len(rows)), np.float32)
        d_weights, d_next = np.zeros_like(w[f"{side}_state"]), 0
        for t, before, reset, update, new, from_state in reversed(traces[k]):
            d = own[t] + d_next
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = [2 * d_new * from_state * reset * (1 - reset), 2 * d * (before - new) * update * (1 - update)]
            d_given[t] = np.concatenate([*d_gates, d_new])
            d_from = np.concatenate([*d_gates, d_new * reset])
            d_weights += before @ d_from.T
            d_next = d * update + w[f"{side}_state"] @ d_from
        d_projected = _summed(windows.T.ravel(), d_given.transpose(0, 2, 1).reshape(-1, 3 * STATE), len(numbers))
        grads |= {f"{side}_state": d_weights, f"{side}_in": inputs.T @ d_projected, f"{side}_bias": d_projected.sum(axis=0)}
        d_inputs += d_projected @ w[f"{side}_in"].T
    grams, _, size = words.grams_of(numbers)
    grads["words"] = _summed(words.word[numbers], d_inputs[:, :DEPTH], BUCKETS)
    grads["grams"] = _summed(grams, np.repeat(d_inputs[:, DEPTH:] / size[:, None], size, axis=0), BUCKETS)
    return grads


def _telling_windows(words: _Words, target: np.ndarray) -> np.ndarray:
    """A first guess at each text's most toxic window: the one with the most one-sided four-gram."""
    n_words = len(words.size)
    pairs = np.unique(words.owner[:, None] * n_words + words.windows)
    owner, word = pairs // n_words, pairs % n_words
    grams, first, size = words.grams_of(np.arange(n_words))
    none, some = (np.bincount(grams, np.repeat(np.bincount(word, target[owner] == c, n_words), size), BUCKETS)
                  for c in (0, 1))
    odds = np.where(some >= 3, np.log((some + 0.5) / (none + 0.5)), -1)
    best = np.maximum.reduceat(odds[grams], first)
    best[0] = -9
    return best[words.windows].max(axis=1)


def _top(score: np.ndarray, owner: np.ndarray) -> np.ndarray:
    order = np.lexsort((-score, owner))
    return order[np.flatnonzero(np.r_[True, owner[order][1:] != owner[order][:-1]])]


def fit(texts: list[str], target: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> dict[str, np.ndarray]:
    """Weights fitted to labelled texts.

    A label holds for a whole text, so each text is learned from its most telling
    windows, which are chosen anew with the fitted network three times on the way.
    Without texts of both classes all texts score near 0.
    """
    w = new_weights(seed)
    if not len(target) or target.min() == target.max():
        w["out"][:], w["out_bias"][:] = 0, -5
        return w
    random, adam, words = np.random.default_rng(seed), Adam(w, RATE), _Words(texts)
    score, windows = _telling_windows(words, target), words.windows
    held = np.unique(words.owner[:, None] * len(words.size) + windows) % len(words.size)
    known = np.zeros(BUCKETS, bool)
    known[words.word[np.bincount(held, minlength=len(words.size)) >= FEWEST_TEXTS]] = True
    epochs = max(epochs, MIN_STEPS * BATCH // (2 * len(texts)))
    for epoch in range(epochs):
        if epoch and epoch % max(2, epochs // 4) == 0:
            score = window_logits(w, words)
        adam.rate = RATE * (1 - epoch / epochs)
        others = random.permutation(np.flatnonzero(target[words.owner] == 0))[:len(texts) // 2]
        chosen = random.permutation(np.r_[_top(score, words.owner), others])
        words.windows = np.where(random.random(windows.shape) < HIDDEN, 0, windows)
        words.windows[:, 0] = windows[:, 0]
        for start in range(0, len(chosen), BATCH):
            rows = chosen[start:start + BATCH]
            gradients = _gradients(w, words, rows, target[words.owner[rows]])
            gradients["words"][~known] = 0
            adam.apply(gradients)
        words.windows = windows
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """The network fitted to a bounded sample of the documents that ``labels.toxic`` marks."""
    return fit(*labelled_sample(docs, labels, "toxic", per_class))


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a text without words is one empty window."""
    return map_texts(docs, lambda texts: (probabilities(model, texts),), "score double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a network that never saw the labels of the held-out fold."""
    held_out = in_fold(3, 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
