"""Exact integer k-means, with an N-simplex projection to skip most distances.

The distances of a vector to some pivots fix where it stands over the simplex that the
pivots span: its coordinates within their hull, and its height above it. For two points with
such coordinates, the straight line between them is a lower bound of their true distance,
and the line to the other's mirror image below the hull an upper bound. The coordinates are
worked out once and kept with the vectors. In each round only the centroids whose lower
bound is not above the least upper bound are compared exactly, in integers.

The pivots are the first centroids and those at which a bounded sample of the vectors
settles. The real centroids move near the hull of these, so their bounds are tight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .vectors import finite, matrix, sampled, scaled

SAMPLE = 8192           # vectors that help to choose the pivots
LIMIT = 1 << 27         # integer components stay within this, so that squared distances fit in a long


def exact_nearest(points: np.ndarray, centroids: np.ndarray, open_pairs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid (the first of equal ones) and the squared distance, in integers."""
    distance = np.full((len(points), len(centroids)), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = slice(None) if open_pairs is None else np.flatnonzero(open_pairs[:, number])
        apart = points[rows] - centroid
        distance[rows, number] = np.einsum("ij,ij->i", apart, apart)
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(len(points)), nearest]


class SimplexProjection:
    """Coordinates over the simplex of some pivots, worked out from distances to them."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.base = pivots[:1].astype(float), np.zeros((0, 0))
        for pivot in pivots[1:].astype(float):
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > 1e-3 * max(1000.0, np.abs(pivots).max()):  # else it adds no direction of its own
                self.base = np.block([[self.base, np.zeros((len(self.base), 1))], [apex[None]]])
                self.pivots = np.vstack([self.pivots, pivot])

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """For each point its coordinates within the pivots' hull and, last, its height above it."""
        squares = np.stack([((points - p) ** 2).sum(1) for p in self.pivots], axis=1)
        within = np.zeros((len(points), len(self.base)))
        for i, corner in enumerate(self.base):
            known = within[:, :i] @ corner[:i]
            within[:, i] = ((squares[:, 0] + corner @ corner - squares[:, i + 1]) / 2 - known) / corner[i]
        height = np.sqrt(np.maximum(0, squares[:, 0] - (within ** 2).sum(1)))
        return np.column_stack([within, height])

    @staticmethod
    def possible(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For the apexes of points and centroids, which centroids can be a point's nearest."""
        flat = ((points[:, None, :-1] - centroids[None, :, :-1]) ** 2).sum(2)
        low = flat + (points[:, -1:] - centroids[:, -1]) ** 2
        high = flat + (points[:, -1:] + centroids[:, -1]) ** 2
        least = high.min(1, keepdims=True)
        return low <= least + 1e-6 * (1 + least + (points ** 2).sum(1, keepdims=True))


def _moved(centroids: np.ndarray, sums: dict[tuple[int, int], int]) -> np.ndarray:
    """Each centroid that has vectors at the rounded-down mean of them; position -1 holds their number."""
    return np.array([[sums[i, j] // sums[i, -1] for j in range(len(c))] if (i, -1) in sums else c.tolist()
                     for i, c in enumerate(centroids)])


def _settled(sample: np.ndarray, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Where the centroids end up on the sample alone."""
    for _ in range(rounds):
        nearest = exact_nearest(sample, centroids)[0]
        centroids = np.stack([sample[nearest == i].sum(0) // n if (n := (nearest == i).sum()) else c
                              for i, c in enumerate(centroids)])
    return centroids


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024,
                      seed: int = 3, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` per vector.

    Each component times ``scale`` is rounded down to an integer, and all else is exact. The
    centroids start at the vectors whose SHA-256 of ``seed:id`` is smallest, in that order.
    In every round each vector goes to its nearest centroid (the first of equal ones), and
    each centroid that has vectors moves to their mean, rounded down.

    Rows without an id, and vectors that are null, have another ``length`` or hold a null or
    non-finite component, take no part. Repeated rows count as often as they occur. With
    fewer vectors than clusters each starts one; without any, the result is empty. Scaled
    components beyond 2^27 count as 2^27.
    """
    kept = vectors.where((F.size(vector) == length) & F.col(id).isNotNull() & finite(vector)).select(
        F.col(id).cast("long").alias("vec_id"), scaled(vector, scale, LIMIT).alias("point"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.point for r in kept.orderBy(order, "point").limit(clusters).collect()], np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], (
            "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"))
    sample = sampled(kept, kept.count(), SAMPLE, "vec_id", "point").astype(np.int64)
    projection = SimplexProjection(np.vstack([centroids, _settled(sample, centroids, rounds)]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            apexes = projection.apexes(matrix(batch.column("point"), np.float64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1])
            yield batch.append_column("apex", lists.cast(pa.list_(pa.float64())))

    points = stored(kept.mapInArrow(project, "vec_id long, point array<int>, apex array<double>"), "points")

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        point = matrix(batch.column("point"), np.int64)
        possible = projection.possible(matrix(batch.column("apex"), np.float64), projection.apexes(centroids.astype(float)))
        return point, *exact_nearest(point, centroids, possible)

    def summed(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), length + 1), np.int64)
            for batch in filter(len, batches):
                point, number, _ = nearest(batch, centroids)
                for i in range(len(centroids)):
                    mine = point[number == i]
                    total[i] += [len(mine), *mine.sum(0)]
            number, position = np.nonzero(np.broadcast_to(total[:, :1] > 0, total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(position - 1), pa.array(total[number, position])],
                                             ["cluster", "position", "total"])
        return run

    for _ in range(rounds):
        sums = points.mapInArrow(summed(centroids), "cluster long, position long, total long")
        sums = sums.groupBy("cluster", "position").agg(F.sum("total").alias("total")).collect()
        centroids = _moved(centroids, {(r.cluster, r.position): r.total for r in sums})

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, number, distance = nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    result = stored(points.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in result.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist()) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
