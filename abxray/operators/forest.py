"""Random forests of unpruned trees, grown from binned features.

Training rows are kept as one byte for each feature, in blocks. A node with more rows than
``NODE_ROWS`` is split from counts by bin that tasks take of their blocks. The rows of a smaller
node go to one task, which grows all that is below it. So every task stays bounded, and the
trees of a forest grow side by side. Only finished nodes, compressed, reach the driver.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .boosting import BINS, as_bins, bin_edges, binned

BLOCK_ROWS = 50_000
LEAST_BLOCKS = 8       # so that several tasks deal out the rows of a small table
NODE_ROWS = 200_000    # rows of a node, repeated draws included, that one task takes


@dataclass
class Nodes:
    """A binary tree in arrays: the children of node i are ``child[i]`` (bin at most the cut) and the one after it."""

    feature: np.ndarray  # -1 at a leaf
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray    # of class 1 at a leaf

    @classmethod
    def empty(cls, size: int) -> Nodes:
        return cls(np.full(size, -1, np.int16), np.zeros(size, np.uint8), np.zeros(size, np.int32), np.zeros(size, np.float32))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row; ``bins`` is (features x rows)."""
        at, rows = np.zeros(bins.shape[1], np.int32), np.arange(bins.shape[1])
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = self.child[node] + (bins[self.feature[node], rows] > self.cut[node])
        return at

    def packed(self) -> bytes:
        inner, out = self.feature >= 0, io.BytesIO()
        np.savez_compressed(out, feature=self.feature, cut=self.cut[inner], step=np.diff(self.child[inner], prepend=np.int32(0)),
                            share=self.share[~inner])
        return out.getvalue()

    @classmethod
    def unpacked(cls, packed: bytes) -> Nodes:
        with np.load(io.BytesIO(packed)) as parts:
            nodes = cls.empty(len(parts["feature"]))
            nodes.feature[:] = parts["feature"]
            inner = nodes.feature >= 0
            nodes.cut[inner], nodes.child[inner], nodes.share[~inner] = parts["cut"], np.cumsum(parts["step"]), parts["share"]
        return nodes


@dataclass
class Forest:
    """A fitted forest: the share of class 1 is the mean over its trees.

    ``parts`` holds (tree, leaf, packed nodes): the top of each tree under leaf -1, and what grew below
    a leaf of the top under the number of that leaf.
    """

    edges: list[np.ndarray]
    parts: list[tuple[int, int, bytes]] = field(default_factory=list)

    @cached_property
    def _trees(self) -> dict[int, dict[int, Nodes]]:
        trees: dict[int, dict[int, Nodes]] = {}
        for tree, leaf, nodes in self.parts:
            trees.setdefault(tree, {})[leaf] = Nodes.unpacked(nodes)
        return trees

    def probability(self, x: np.ndarray) -> np.ndarray:
        bins, total = np.ascontiguousarray(as_bins(x, self.edges).T), np.zeros(len(x))
        for _, parts in sorted(self._trees.items()):
            top = parts[-1].leaves(bins)
            total += parts[-1].share[top]
            for leaf in parts.keys() - {-1}:
                rows = np.flatnonzero(top == leaf)
                total[rows] += parts[leaf].share[parts[leaf].leaves(bins[:, rows])]
        return total / len(self._trees)


def _blocks(rows: DataFrame, width: int, count: int) -> DataFrame:
    """``rows`` (bins, label) in ``count`` blocks or fewer, each a matrix of (features x rows) and its labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [batch for batch in batches if len(batch)]
        if whole:
            bins = np.frombuffer(b"".join(b for batch in whole for b in batch.column("bins").to_pylist()), np.uint8).reshape(-1, width)
            label = np.concatenate([batch.column("label").to_numpy() for batch in whole]).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"bins": [bins.T.tobytes()], "label": [label.tobytes()]})

    # Rows are sorted, so that the draws do not depend on the order in which they arrive.
    dealt = rows.repartition(count).sortWithinPartitions("bins", "label").mapInArrow(run, "bins binary, label binary")
    return dealt.select(F.spark_partition_id().alias("block"), "*")


def _drawn(batches: Iterator[pa.RecordBatch], tops: list[Nodes], seed: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    """For each block and tree: its number, and bins, label, times drawn and leaf of the rows in its bootstrap sample."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        label = np.frombuffer(block["label"], np.uint8)
        bins = np.frombuffer(block["bins"], np.uint8).reshape(-1, len(label))
        for tree, top in enumerate(tops):
            times = np.random.default_rng([seed, tree, block["block"]]).poisson(1.0, len(label)).astype(np.uint8)
            rows = np.flatnonzero(times)
            mine = bins[:, rows]
            yield tree, mine, label[rows], times[rows], top.leaves(mine)


def _worth(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What a side of a split adds; the largest sum leaves the least Gini impurity."""
    return ones ** 2 / np.maximum(total, 1)


def _grown(bins: np.ndarray, label: np.ndarray, times: np.ndarray, tries: int, random: np.random.Generator) -> Nodes:
    """Split until the rows of every leaf share one class or the bins of all features.

    All nodes of a level are split at once. Each draws ``tries`` features, and again
    if its rows are the same in these.
    """
    width, n = bins.shape
    nodes, used = Nodes.empty(2 * n), 1
    rows, slot, at = np.arange(n), np.zeros(n, int), np.zeros(1, int)  # the open nodes are at[0], at[1], ...
    while len(at):
        total = np.bincount(slot, times[rows], len(at))
        ones = np.bincount(slot, times[rows] * label[rows], len(at))
        nodes.share[at] = ones / total
        mixed = (ones > 0) & (ones < total)
        kept = mixed[slot]
        rows, slot = rows[kept], (np.cumsum(mixed) - 1)[slot[kept]]
        at, total, ones = at[mixed], total[mixed], ones[mixed]

        tried = random.random((len(at), width), np.float32).argpartition(tries - 1, axis=1)[:, :tries]
        # One number for each row and tried feature, sorted by node and bin, with its draws and class in the last bits.
        code = np.sort((((slot << 8) + bins[tried[slot].T, rows]) << 9) + (times[rows].astype(int) << 1) + label[rows], axis=1)
        place, draws = code >> 9, code >> 1 & 255
        one, row = np.nonzero((place[:, 1:] != place[:, :-1]) & (place[:, 1:] >> 8 == place[:, :-1] >> 8))
        node = place[one, row] >> 8
        left = np.cumsum(draws, axis=1)[one, row] - (np.cumsum(total) - total)[node]
        left_ones = np.cumsum(draws * (code & 1), axis=1)[one, row] - (np.cumsum(ones) - ones)[node]
        gain = _worth(left_ones, left) + _worth(ones[node] - left_ones, total[node] - left)
        best = np.zeros(len(at))
        np.maximum.at(best, node, gain)
        first = np.flatnonzero(gain == best[node])[::-1]  # of equal splits the first one stays
        feature, cut = np.zeros(len(at), int), np.zeros(len(at), int)
        feature[node[first]], cut[node[first]] = tried[node[first], one[first]], place[one[first], row[first]] & 255

        split = best > 0
        new = 2 * np.count_nonzero(split)
        nodes.feature[at[split]], nodes.cut[at[split]], nodes.child[at[split]] = feature[split], cut[split], used + np.arange(0, new, 2)
        again = np.zeros(len(at), bool)
        rest = ~split[slot]
        if rest.any():
            other, sample = slot[rest], np.zeros(len(at), int)
            sample[other] = rows[rest]
            again[other[(bins[:, rows[rest]] != bins[:, sample[other]]).any(0)]] = True
        right = bins[feature[slot], rows] > cut[slot]
        start = np.where(split, 2 * (np.cumsum(split) - 1), new + np.cumsum(again) - 1)
        kept = (split | again)[slot]
        rows, slot = rows[kept], (start[slot] + (right & split[slot]))[kept]
        at, used = np.concatenate([used + np.arange(new), at[again]]), used + new
    return Nodes(nodes.feature[:used], nodes.cut[:used], nodes.child[:used], nodes.share[:used])


_BEST = np.dtype([("gain", float), ("one", int), ("cut", int), ("left", float, 2), ("whole", float, 2)])


def _best_splits(blocks: DataFrame, tops: list[Nodes], tried: list[dict[int, np.ndarray]], seed: int) -> dict[int, np.ndarray]:
    """By tree, the best split of each node in ``tried`` by one of its features; sums are (draws, those of class 1)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, bins, label, times, leaf in _drawn(batches, tops, seed):
            sums = []
            for node, features in tried[tree].items():
                rows = np.flatnonzero(leaf == node)
                sums += [np.bincount(bins[f, rows], amount, BINS + 1) for f in features for amount in (times[rows], times[rows] * label[rows])]
            if sums:
                yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "sums": [np.stack(sums).astype(np.int32).tobytes()]})

    def best(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        total = sum(np.frombuffer(s, np.int32).astype(float) for part in parts for s in part.column("sums").to_pylist())
        sums = total.reshape(len(tried[tree]), -1, 2, BINS + 1)
        left, whole = sums.cumsum(3)[..., :-1], sums.sum(3, keepdims=True)
        right = whole - left
        gain = np.where((left[:, :, 0] > 0) & (right[:, :, 0] > 0), _worth(left[:, :, 1], left[:, :, 0]) + _worth(right[:, :, 1], right[:, :, 0]), 0)
        found = np.zeros(len(sums), _BEST)
        for node, gains in enumerate(gain):
            one, cut = np.unravel_index(gains.argmax(), gains.shape)
            found[node] = gains[one, cut], one, cut, left[node, one, :, cut], whole[node, one, :, 0]
        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "found": [found.tobytes()]})

    sums = blocks.mapInArrow(count, "tree int, sums binary")
    return {r["tree"]: np.frombuffer(r["found"], _BEST) for r in sums.groupBy("tree").applyInArrow(best, "tree int, found binary").collect()}


def _tops(blocks: DataFrame, trees: int, width: int, tries: int, n: int, seed: int) -> tuple[list[Nodes], list[tuple[int, int]]]:
    """The top of each tree, split until no open node is large, and (tree, leaf) of the nodes still to grow."""
    tops = [Nodes.empty(1) for _ in range(trees)]
    small = [] if n > NODE_ROWS else [(t, 0) for t in range(trees)]
    large = {(t, 0): 0 for t in range(trees)} if n > NODE_ROWS else {}  # features that were tried in vain
    while large:
        tried: list[dict[int, np.ndarray]] = [{} for _ in tops]
        for (t, node), vain in large.items():
            tried[t][node] = np.roll(np.random.default_rng([seed, t, node]).permutation(width), -vain)[:tries]
        found, after = _best_splits(blocks, tops, tried, seed), {}
        for t, splits in found.items():
            for (node, features), best in zip(tried[t].items(), splits, strict=True):
                top, (draws, ones) = tops[t], best["whole"]
                if 0 < ones < draws and best["gain"] > 0:
                    child = len(top.feature)
                    more = Nodes.empty(2)
                    tops[t] = top = Nodes(*(np.concatenate([getattr(top, a), getattr(more, a)]) for a in ("feature", "cut", "child", "share")))
                    top.feature[node], top.cut[node], top.child[node] = features[best["one"]], best["cut"], child
                    for new, size in ((child, best["left"][0]), (child + 1, draws - best["left"][0])):
                        if size > NODE_ROWS:
                            after[t, new] = 0
                        else:
                            small.append((t, new))
                elif 0 < ones < draws and large[t, node] + tries < width:
                    after[t, node] = large[t, node] + tries
                else:
                    top.share[node] = ones / draws
        large = after
    return tops, small


def fit_forest(train: DataFrame, keys: list[str], label: str, trees: int = 100, seed: int = 42) -> Forest:
    """Grow ``trees`` Gini trees on the ``features`` map of ``train``, without a limit of depth.

    Each learns from a bootstrap sample of the rows. A split is the best by one of sqrt(features)
    features drawn for its node; others are drawn if the rows are the same in all of these.
    """
    checkpoint_dir(train.sparkSession)
    marked = train.select("features", F.col(label).cast("double").alias("label"))
    n = marked.count()
    if n == 0:
        raise ValueError("no rows to train on")
    edges, width = bin_edges(marked, keys), len(keys)
    tries = int(np.ceil(np.sqrt(width)))
    blocks = _blocks(binned(marked, keys, edges), width, max(LEAST_BLOCKS, -(-n // BLOCK_ROWS))).checkpoint().cache()
    tops, small = _tops(blocks, trees, width, tries, n, seed)
    wanted: dict[int, list[tuple[int, int]]] = {}
    for number, (tree, leaf) in enumerate(small):
        wanted.setdefault(tree, []).append((number, leaf))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, bins, label, times, at in _drawn(batches, tops, seed):
            for number, leaf in wanted.get(tree, []):
                if len(rows := np.flatnonzero(at == leaf)):
                    yield pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int32()), "bins": [bins[:, rows].tobytes()],
                                                      "label": [label[rows].tobytes()], "times": [times[rows].tobytes()]})

    def grow(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for part in parts for r in part.to_pylist()]
        label, times = (np.frombuffer(b"".join(r[c] for r in rows), np.uint8) for c in ("label", "times"))
        bins = np.concatenate([np.frombuffer(r["bins"], np.uint8).reshape(width, -1) for r in rows], axis=1)
        tree, leaf = small[key[0].as_py()]
        nodes = _grown(bins, label, times, tries, np.random.default_rng([seed, tree, leaf, 1]))
        yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "leaf": pa.array([leaf], pa.int32()), "nodes": [nodes.packed()]})

    # An explicit number of tasks, as few bytes would else be merged into one, whatever the work on them.
    dealt = blocks.mapInArrow(deal, "number int, bins binary, label binary, times binary").repartition(max(1, len(small)), "number")
    below = dealt.groupBy("number").applyInArrow(grow, "tree int, leaf int, nodes binary").collect()
    blocks.unpersist()
    return Forest(edges, [(t, -1, top.packed()) for t, top in enumerate(tops)] + sorted((r["tree"], r["leaf"], bytes(r["nodes"])) for r in below))
