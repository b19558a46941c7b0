"""Approximate nearest neighbours over balanced posting lists.

A bounded sample of the vectors is halved again and again, which gives centroids that
each stand for about as many vectors. Every vector is put on the posting list of its
nearest centroid, and on those of the next ones if it lies near the boundary. Centroids
are found by walking a graph that links near ones, small enough to keep in memory.

A query reads the lists whose centroids are at most ``ratio`` times as far away as the
nearest one. The ratio is measured: among the sampled vectors, it would have led to all but
a small share of the true neighbours. In a sample neighbours lie further apart than in the
whole table, so the share found there is larger. Lists are dealt to parts, long ones in
blocks over several, and distances on the lists are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vectors import Search, finite, matrix, part_count, sampled, search_parts, usual_length

SAMPLE = 32_768         # vectors that the centroids and the ratio are fitted on
LIST_ROWS = 256         # vectors of the table for each centroid, up to one for each 16 sampled vectors
TRIALS = 256            # sampled vectors whose true neighbours set the ratio
MISSED = 0.02           # share of the true neighbours in the sample that the ratio may miss
BOUNDARY = 1.02         # a vector is also listed under centroids at most this much further than its nearest
COPIES = 3              # lists that one vector may be on
LINKS = 16              # near centroids that each one is linked to
WALK = 16               # nearest centroids from which a walk goes on
PART_ROWS = 131_072     # listed vectors that one task holds


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` and ``y``, up to rounding."""
    return np.maximum(0, (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T))


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` groups (a power of two) of almost equal size; near groups stand near each other."""
    groups = [sample]
    while len(groups) < count:
        halves = []
        for rows in groups:
            ends = rows[[0, np.argmax(((rows - rows[0]) ** 2).sum(1))]]
            for _ in range(4):
                first = np.diff(squared_distances(rows, ends))[:, 0] > 0
                if first.all() or not first.any():
                    break
                ends = np.stack([rows[first].mean(0), rows[~first].mean(0)])
            order = np.argsort(rows @ (ends[1] - ends[0]), kind="stable")
            halves += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        groups = halves
    return np.stack([g.mean(0) for g in groups])


@dataclass
class CentroidGraph:
    """Centroids and, for each one, the numbers of those that it is linked to."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> CentroidGraph:
        n = len(centroids)
        near = np.argsort(squared_distances(centroids, centroids), axis=1, kind="stable")[:, :LINKS + 1]
        beside = np.arange(n)[:, None] + [-1, 1]  # keeps the graph connected
        return cls(centroids, np.concatenate([near, beside % n], axis=1))

    def found(self, x: np.ndarray, ratio: float = 1.0) -> np.ndarray:
        """Distances of ``x`` to the centroids that a walk comes by, infinite for all others.

        The walk starts from centroids spread over the graph and goes on from the nearest
        ``WALK`` and from all within ``ratio`` times the least distance.
        """
        n = len(self.centroids)
        starts = np.arange(0, n, max(1, int(n ** 0.5)))
        distance = np.full((len(x), n), np.inf)
        distance[:, starts] = np.sqrt(squared_distances(x, self.centroids[starts]))
        left = np.zeros((len(x), n), bool)
        while True:
            reach = np.maximum(ratio * distance.min(1), np.partition(distance, min(WALK, n) - 1, axis=1)[:, min(WALK, n) - 1])
            row, node = np.nonzero((distance <= reach[:, None]) & np.isfinite(distance) & ~left)
            if not len(row):
                return distance
            left[row, node] = True
            new = np.zeros((len(x), n), bool)
            new[row[:, None], self.links[node]] = True
            row, node = np.nonzero(new & np.isinf(distance))
            distance[row, node] = np.sqrt(((x[row] - self.centroids[node]) ** 2).sum(1))

    def lists(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the posting lists that each is put on."""
        def chosen(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            nearest = np.argsort(distance, axis=1, kind="stable")[:, :COPIES]
            far = np.take_along_axis(distance, nearest, 1)
            row, place = np.nonzero(far <= BOUNDARY * far[:, :1])
            return row, nearest[row, place]

        return self._in_slices(x, 1.0, chosen)

    def wanted(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of ``x`` and the posting lists that each has to read."""
        return self._in_slices(x, ratio, lambda d: np.nonzero(d <= ratio * d.min(1, keepdims=True)))

    def _in_slices(self, x: np.ndarray, ratio: float, choose) -> tuple[np.ndarray, np.ndarray]:
        chosen = [(start + row, number) for start in range(0, len(x), 512)
                  for row, number in [choose(self.found(x[start:start + 512], ratio))]]
        return tuple(np.concatenate(c) for c in zip(*chosen, strict=True))


def measured_ratio(graph: CentroidGraph, sample: np.ndarray, k: int) -> float:
    """The pruning ratio under which sampled vectors miss at most ``MISSED`` of their true neighbours."""
    trials = sample[:: max(1, len(sample) // TRIALS)]
    k = min(k + 1, len(sample))  # the first is the vector itself
    near = np.argpartition(squared_distances(trials, sample), k - 1, axis=1)[:, :k]
    to_lists = np.sqrt(squared_distances(trials, graph.centroids))
    to_lists /= np.maximum(to_lists.min(1, keepdims=True), 1e-300)
    needed = np.full((len(trials), len(sample)), np.inf)
    row, chosen = graph.lists(sample)
    for copy in range(COPIES):
        first = np.unique(row, return_index=True)[1]
        needed[:, row[first]] = np.minimum(needed[:, row[first]], to_lists[:, chosen[first]])
        row, chosen = np.delete(row, first), np.delete(chosen, first)
        if not len(row):
            break
    return float(np.quantile(np.take_along_axis(needed, near, 1), 1 - MISSED)) * (1 + 1e-9)


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, row numbers and exact distances of all pairs that can be among a query's nearest ``k``."""
    rough = squared_distances(queries, rows)
    if len(rows) > k:
        slack = 1e-12 * ((queries * queries).sum(1) + (rows * rows).sum(1).max())
        rough = rough <= (np.partition(rough, k - 1, axis=1)[:, k - 1] + slack)[:, None]
        q, r = np.nonzero(rough)
    else:
        q, r = (i.ravel() for i in np.indices(rough.shape))
    return q, r, np.sqrt(((queries[q] - rows[r]) ** 2).sum(1))


def dealt(sizes: np.ndarray, part_rows: float) -> tuple[np.ndarray, np.ndarray]:
    """The first part of each list and the number of parts it is dealt to, in blocks; short lists share one."""
    blocks = np.maximum(1, np.ceil(sizes / part_rows)).astype(np.int64)
    first, part, room = [], -1, 0.0
    for size, n in zip(sizes, blocks, strict=True):
        if size > room or part < 0:
            first.append(part + 1)
            part, room = part + n, part_rows if n == 1 else size
        else:
            first.append(part)
        room -= size
    return np.array(first), blocks


def _searched(k: int):
    def prepare(held: pa.Table) -> Search:
        lists, ids = (held.column(c).to_numpy() for c in ("list", "vec_id"))
        numbers, starts = np.unique(lists, return_index=True)
        ends = [*starts[1:], len(lists)]
        rows = matrix(held.column("values"), np.float64)

        def search(asked: pa.Table) -> pa.Table:
            queries, query_ids = matrix(asked.column("values"), np.float64), asked.column("vec_id").to_numpy()
            wanted = asked.column("lists").combine_chunks()
            asking = np.repeat(np.arange(len(queries)), wanted.value_lengths().to_numpy())
            wanted = wanted.flatten().to_numpy()
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for number, start, end in zip(numbers, starts, ends, strict=True):
                who = asking[wanted == number]
                if len(who):
                    q, r, distance = nearest(queries[who], rows[start:end], k + 1)
                    found.append((who[q], ids[start:end][r], distance))
            q, vec, distance = (np.concatenate(c) for c in zip(*found, strict=True))
            q, vec, distance = (c[vec != query_ids[q]] for c in (q, vec, distance))
            order = np.lexsort((distance, vec, q))  # a vector may be on several of the lists
            order = order[np.r_[True, (np.diff(q[order]) != 0) | (np.diff(vec[order]) != 0)][:len(order)]]
            order = order[np.lexsort((vec[order], distance[order], q[order]))]
            place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
            order = order[place < k]
            return pa.table({"query_id": query_ids[q[order]], "vec_id": vec[order], "score": distance[order]})

        return search

    return prepare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id: str = "vec_id", vector: str = "embedding",
                       sample: int = SAMPLE, list_rows: int = LIST_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest.

    Both tables hold ``id`` and ``vector``. A row is never a neighbour of a query with its
    own id; equal distances go by the smaller id. Rows take no part, on either side, if the
    id or vector is null, if the vector is zero, holds a null or non-finite component, or has
    another length than most vectors of the table. An id in several rows stands for all of
    its vectors, and the nearest counts. Without usable rows the result is empty.
    """
    spark = vectors.sparkSession
    length = usual_length(vectors, vector)
    usable, asked = (
        df.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("values"))
        .where((F.size("values") == length) & F.col("vec_id").isNotNull() & finite("values")
               & F.exists("values", lambda x: x != 0)) for df in (vectors, queries))
    total = usable.count()
    drawn = sampled(usable, total, sample, "vec_id", "values")
    if not len(drawn):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = 2 ** int(np.log2(max(1, min(total // list_rows, len(drawn) // 16))))
    graph = CentroidGraph.of(balanced_centroids(drawn, count))
    ratio = measured_ratio(graph, drawn, k)

    sizes = np.bincount(graph.lists(drawn)[1], minlength=count) * (total / len(drawn))
    first, blocks = dealt(sizes, sizes.sum() / part_count(spark, int(sizes.sum()), PART_ROWS, 2048))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row, number = graph.lists(matrix(batch.column("values"), np.float64))
            block = batch.column("vec_id").to_numpy()[row] % blocks[number]
            yield pa.RecordBatch.from_arrays([
                pa.array(first[number] + block, pa.int32()), pa.array(number, pa.int32()),
                *(batch.column(c).take(pa.array(row)) for c in ("vec_id", "values"))], ["part", "list", "vec_id", "values"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row, number = graph.wanted(matrix(batch.column("values"), np.float64), ratio)
            again = np.repeat(np.arange(len(row)), blocks[number])  # once for each block of a long list
            part = first[number][again] + np.arange(len(again)) - np.searchsorted(again, again)
            order = np.lexsort((number[again], part, row[again]))
            row, number, part = row[again][order], number[again][order], part[order]
            cuts = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(part) != 0)])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(row)], pa.int32()), pa.array(number, pa.int32()))
            yield pa.RecordBatch.from_arrays([
                pa.array(part[cuts], pa.int32()), lists,
                *(batch.column(c).take(pa.array(row[cuts])) for c in ("vec_id", "values"))], ["part", "lists", "vec_id", "values"])

    # No query can need more than k + 1 copies of a vector, so large groups of copies shrink before they are dealt.
    copies = F.dense_rank().over(Window.partitionBy("values").orderBy("vec_id"))
    kept = usable.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    element = usable.schema["values"].dataType.simpleString()
    held = kept.mapInArrow(listed, f"part int, list int, vec_id long, values {element}")
    routes = asked.select("vec_id", F.col("values").cast(element)).mapInArrow(
        routed, f"part int, lists array<int>, vec_id long, values {element}")
    found = search_parts(held, routes, int((first + blocks).max()), _searched(k), "query_id long, vec_id long, score double", ("list",))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
