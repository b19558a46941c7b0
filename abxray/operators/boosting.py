"""Gradient-boosted trees on log loss, grown level by level from binned features.

Training rows are kept as one byte for each feature. For each level of a tree, one pass
sums the gradient and the curvature of the loss by (node, feature, bin). Each task adds up
its own rows, others add up the tasks' sums of a feature and find its best split of each node,
and the driver only compares the best of each task. Scores of the rows are stored every few trees, so no pass
replays more than those. Rows that fit one task stay there after the first tree: it adds the other
trees by the same steps, without a job for each level.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .common import ordered_values

BINS = 255
ROWS_PER_PARTITION = 50_000
TREES_REPLAYED = 10     # trees whose scores are worked out again in each pass before they are stored
SUMS_AT_ONCE = 8        # tasks at most that add up the sums of the others, each for its share of the features


@dataclass
class Tree:
    """A binary tree in arrays: node i has the children 2i + 1 (value at most the cut) and 2i + 2."""

    feature: np.ndarray   # -1 at a leaf
    cut: np.ndarray       # bin of the split
    threshold: np.ndarray  # the same as a value
    value: np.ndarray     # what a leaf adds to the score

    @classmethod
    def empty(cls, depth: int) -> Tree:
        nodes = 2 ** (depth + 1) - 1
        return cls(np.full(nodes, -1), np.zeros(nodes, int), np.zeros(nodes), np.zeros(nodes))

    def nodes(self, x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The node that each row of ``x`` has come to; ``cuts`` are in the unit of ``x``."""
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        while (inner := self.feature[node] >= 0).any():
            right = x[rows, self.feature[node]] > cuts[node]  # false for a missing value
            node = np.where(inner, 2 * node + 1 + right, node)
        return node


@dataclass
class BoostedTrees:
    """A fitted model: the score is ``start`` plus what each tree adds, the log odds of class 1."""

    start: float
    trees: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)  # held-out log loss before each round

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = self.start + sum((t.value[t.nodes(x, t.threshold)] for t in self.trees), np.zeros(len(x)))
        return 1 / (1 + np.exp(-score))


def bin_edges(rows: DataFrame, keys: list[str], bins: int = BINS) -> list[np.ndarray]:
    """For each feature the largest value of every bin but the last, from quantiles of its values."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.select(F.explode("features").alias("key", "value")).where("value is not null").groupBy("key").agg(
        F.percentile_approx("value", shares, 10_000).alias("edges"), F.max("value").alias("top")).collect()
    edges = {r["key"]: np.unique([e for e in r["edges"] if e < r["top"]]) for r in found}
    return [edges.get(k, np.zeros(0)) for k in keys]


def as_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value of ``x`` (rows x features); a missing value is in the lowest bin."""
    bins = [np.searchsorted(e, np.nan_to_num(c, nan=-np.inf)) for e, c in zip(edges, x.T, strict=True)]
    return np.stack(bins, axis=1).astype(np.uint8)


def binned(rows: DataFrame, keys: list[str], edges: list[np.ndarray]) -> DataFrame:
    """``rows`` with ``bins``, one byte for each feature, in place of ``features``."""
    kept = [c for c in rows.columns if c != "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(keys))
            packed = pa.array([row.tobytes() for row in as_bins(x, edges)], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, *(batch.column(c) for c in kept)], ["bins", *kept])

    values = F.transform(ordered_values(keys), lambda v: F.coalesce(v, F.lit(float("nan"))))
    schema = T.StructType([T.StructField("bins", T.BinaryType()), *(rows.schema[c] for c in kept)])
    return rows.select(values.alias("x"), *kept).mapInArrow(run, schema)


_STATE = ["bins", "label", "weight", "held_out", "score"]


def _read(batch: pa.RecordBatch, trees: list[Tree]) -> tuple[np.ndarray, ...]:
    """Bins, label, weight, held-out flag and score of a batch, with the trees that are not stored yet."""
    bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    label, weight, held_out, score = (batch.column(c).to_numpy(zero_copy_only=False) for c in _STATE[1:])
    for tree in trees:
        score = score + tree.value[tree.nodes(bins, tree.cut)]
    return bins, label, weight, held_out, score


_SUMS = "feature int, task int, places binary, sums binary, whole binary"
# The best split of a node by one feature: gain, bin, the sums of the rows at most there, and those of all rows.
_SPLIT = np.dtype([("gain", float), ("cut", float), ("left", float, 3), ("whole", float, 3)])


def _packed(task: int, sums: np.ndarray) -> pa.RecordBatch:
    """For each feature the sums of its bins that have rows (most bins of a small node have none).

    The sums of whole nodes are the same for all features, to the last digit, so that equal splits tie.
    """
    whole = sums[0].reshape(-1, BINS + 1, 3).sum(1).tobytes()
    places = [np.flatnonzero(s[:, 2]) for s in sums]
    return pa.RecordBatch.from_arrays([
        pa.array(range(len(sums)), pa.int32()), pa.array([task] * len(sums), pa.int32()),
        pa.array([p.astype(np.int32).tobytes() for p in places], pa.binary()),
        pa.array([s[p].tobytes() for s, p in zip(sums, places, strict=True)], pa.binary()),
        pa.array([whole] * len(sums), pa.binary())], ["feature", "task", "places", "sums", "whole"])


def _level_sums(parts: Iterable[tuple[np.ndarray, ...]], width: int, tree: Tree, level: int) -> np.ndarray:
    """Gradient, curvature and number of the rows by (feature, node of the level and bin).

    In place of one more feature stand the loss, weight and number of the held-out rows.
    """
    first, size = 2 ** level - 1, 2 ** level * (BINS + 1)
    sums = np.zeros((width + 1, size, 3))
    for bins, label, weight, held_out, score in parts:
        if level == 0:
            loss = weight * (np.logaddexp(0, score) - label * score)
            sums[width, 0] += loss[held_out].sum(), weight[held_out].sum(), held_out.sum()
        node = tree.nodes(bins, tree.cut) - first
        rows = np.flatnonzero(~held_out & (node >= 0))
        p = 1 / (1 + np.exp(-score[rows]))
        amounts = weight[rows] * (p - label[rows]), weight[rows] * p * (1 - p), None
        start, by_feature = node[rows] * (BINS + 1), np.ascontiguousarray(bins[rows].T)
        for i in range(width):
            place = start + by_feature[i]
            for j, amount in enumerate(amounts):
                sums[i, :, j] += np.bincount(place, amount, size)
    return sums


def _best_splits(sums: np.ndarray, whole: np.ndarray, l2: float, least_rows: int, by_count: bool) -> np.ndarray:
    """The best split of each node by one feature, from its sums by (node, bin)."""
    def worth(part: np.ndarray) -> np.ndarray:
        return part[..., 0] ** 2 / np.maximum(part[..., 2] if by_count else part[..., 1] + l2, 1e-12)

    left = sums.cumsum(1)[:, :-1]
    right = whole[:, None] - left
    gain = worth(left) + worth(right) - worth(whole)[:, None]
    gain[(left[..., 2] < least_rows) | (right[..., 2] < least_rows)] = 0
    cut, nodes = gain.argmax(1), np.arange(len(sums))
    best = np.zeros(len(sums), _SPLIT)
    best["gain"], best["cut"], best["left"], best["whole"] = gain[nodes, cut], cut, left[nodes, cut], whole
    return best


def _level_splits(state: DataFrame, tasks: int, width: int, trees: list[Tree], tree: Tree, level: int, l2: float,
                  least_rows: int, by_count: bool) -> tuple[np.ndarray, float, float]:
    """The best split by (feature, node of the level), and the held-out loss and weight.

    Only the best of the features that a task has added up reaches the driver for each node. The others gain nothing here.
    """
    count = 2 ** level

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(TaskContext.get().partitionId(), _level_sums((_read(b, trees) for b in filter(len, batches)), width, tree, level))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        splits, chosen = np.zeros(count, _SPLIT), np.full(count, -1, np.int32)
        for feature, same in groupby(parts, lambda part: part["feature"]):
            total, whole = np.zeros((count * (BINS + 1), 3)), np.zeros((count, 3))
            for part in same:
                whole += np.frombuffer(part["whole"]).reshape(-1, 3)
                total[np.frombuffer(part["places"], np.int32)] += np.frombuffer(part["sums"]).reshape(-1, 3)
            if feature == width:
                yield pa.RecordBatch.from_pydict({"features": [b""], "found": [total[0].tobytes()]})
                continue
            found = _best_splits(total.reshape(count, BINS + 1, 3), whole, l2, least_rows, by_count)
            better = (chosen < 0) | (found["gain"] > splits["gain"])  # of equal splits the first feature's stays
            splits[better], chosen[better] = found[better], feature
        if chosen[0] >= 0:
            yield pa.RecordBatch.from_pydict({"features": [chosen.tobytes()], "found": [splits.tobytes()]})

    sums = state.mapInArrow(summed, _SUMS)
    if tasks > 1:
        sums = sums.repartition(min(tasks, SUMS_AT_ONCE), "feature").sortWithinPartitions("feature", "task")
    splits, loss, loss_weight = np.zeros((width, count), _SPLIT), 0.0, 0.0
    for r in sums.mapInArrow(best, "features binary, found binary").collect():
        if r["features"]:
            found = np.frombuffer(r["found"], _SPLIT)
            splits[np.frombuffer(r["features"], np.int32), np.arange(count)] = found
            splits["whole"] = found["whole"]
        else:
            loss, loss_weight, _ = np.frombuffer(r["found"])
    return splits, loss, loss_weight


def _grow(tree: Tree, splits: np.ndarray, level: int, edges: list[np.ndarray], rate: float, l2: float) -> bool:
    """Split the nodes of a level that gain by it and give their children values; True if one was split."""
    def step(part: np.ndarray) -> float:
        return -rate * part[0] / (part[1] + l2) if part[1] + l2 > 1e-12 else 0.0

    split = False
    for node, by_feature in enumerate(splits.T, 2 ** level - 1):
        if level == 0:
            tree.value[0] = step(by_feature[0]["whole"])
        feature = int(by_feature["gain"].argmax())
        best = by_feature[feature]
        if best["gain"] > 1e-9:
            cut = int(best["cut"])
            tree.feature[node], tree.cut[node], tree.threshold[node] = feature, cut, edges[feature][cut]
            tree.value[[node, 2 * node + 1, 2 * node + 2]] = 0.0, step(best["left"]), step(best["whole"] - best["left"])
            split = True
    return split


def stopped(losses: list[float], patience: int, tol: float = 1e-7) -> bool:
    """True once the last ``patience`` rounds all failed to beat the loss before them."""
    return len(losses) > patience and min(losses[-patience:]) >= losses[-patience - 1] - tol


def _next_tree(model: BoostedTrees, level_splits: Callable[[Tree, int], tuple[np.ndarray, float, float]], rounds: int, depth: int,
               patience: int, edges: list[np.ndarray], rate: float, l2: float) -> Tree | None:
    """The tree that ``model`` adds next, or None once it is complete."""
    tree = Tree.empty(depth)
    for level in range(depth):
        splits, loss, loss_weight = level_splits(tree, level)
        if level == 0 and loss_weight:
            model.losses.append(loss / loss_weight)
        if level == 0 and (len(model.trees) == rounds or stopped(model.losses, patience)):
            return None
        if not _grow(tree, splits, level, edges, rate, l2):
            break
    return tree


def _completed(state: DataFrame, model: BoostedTrees, width: int, l2: float, least_rows: int, by_count: bool,
               next_tree: Callable[..., Tree | None]) -> BoostedTrees:
    """``model`` with all its further trees, from rows that are few enough for one task: it needs no job for each level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_read(batch, model.trees) for batch in filter(len, batches)]
        if not parts:
            return

        def level_splits(tree: Tree, level: int) -> tuple[np.ndarray, float, float]:
            sums = _level_sums(parts, width, tree, level).reshape(width + 1, -1, BINS + 1, 3)
            whole = sums[0].sum(1)
            return np.stack([_best_splits(s, whole, l2, least_rows, by_count) for s in sums[:width]]), *sums[width, 0, 0, :2]

        while (tree := next_tree(model, level_splits)) is not None:
            model.trees.append(tree)
            parts = [(bins, *rest, score + tree.value[tree.nodes(bins, tree.cut)]) for bins, *rest, score in parts]
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    return pickle.loads(state.mapInArrow(run, "model binary").first()["model"])


def fit_boosted_trees(train: DataFrame, keys: list[str], label: str, rounds: int, depth: int, rate: float, l2: float = 0.0,
                      least_rows: int = 1, weight: Column | None = None, held_out: Column | None = None,
                      patience: int = 20, by_count: bool = False) -> BoostedTrees:
    """Boost ``rounds`` trees, each added at ``rate``, on the ``features`` map of ``train``.

    A leaf adds ``rate`` times the Newton step -G / (H + ``l2``), where G and H sum the weighted
    gradient and curvature of the loss over its rows. Splits gain most by the same sums,
    or, with ``by_count``, reduce the squared error of the gradients most. Rows that
    ``held_out`` marks are not trained on; boosting ends once their loss has not improved
    for ``patience`` rounds. Every leaf holds at least ``least_rows`` training rows.
    """
    checkpoint_dir(train.sparkSession)
    marked = train.select("features", F.col(label).cast("double").alias("label"),
                          (weight if weight is not None else F.lit(1.0)).cast("double").alias("weight"),
                          F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False)).alias("held_out"))
    of = {r["held_out"]: r for r in marked.groupBy("held_out").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("label")).alias("ones")).collect()}
    if False not in of:
        raise ValueError("no rows to train on")
    share = np.clip(of[False]["ones"] / of[False]["weight"], 1e-12, 1 - 1e-12)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    edges = bin_edges(marked.where(~F.col("held_out")), keys)
    tasks = -(-sum(r["n"] for r in of.values()) // ROWS_PER_PARTITION)
    state = binned(marked.withColumn("score", F.lit(model.start)), keys, edges).repartition(tasks).checkpoint().cache()

    def stored(trees: list[Tree]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield batch.set_column(4, "score", pa.array(_read(batch, trees)[-1]))

        new = state.mapInArrow(run, state.schema).checkpoint().cache()
        state.unpersist()
        return new

    recent: list[Tree] = []
    next_tree = partial(_next_tree, rounds=rounds, depth=depth, patience=patience, edges=edges, rate=rate, l2=l2)

    def level_splits(tree: Tree, level: int) -> tuple[np.ndarray, float, float]:
        return _level_splits(state, tasks, len(keys), recent, tree, level, l2, least_rows, by_count)

    while (tree := next_tree(model, level_splits)) is not None:
        model.trees.append(tree)
        recent.append(tree)
        if tasks == 1:
            model = _completed(state, model, len(keys), l2, least_rows, by_count, next_tree)
            break
        if len(recent) == TREES_REPLAYED:
            state, recent = stored(recent), []
    state.unpersist()
    return model
