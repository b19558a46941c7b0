"""Hard negatives: for anchors and their best positives, the most alike vectors of other labels.

A vertical scan finds them exactly. A task holds its vectors by dimension and reads the
dimensions in the order in which the anchor's components are largest. After each few of them
the least and most that the remaining dimensions can add bound every score, and the
candidates that can no longer be among the best, or within a wanted window of scores, go.
Soon few are left, whose scores are then complete.

Each task holds one part of the table, and all anchors pass through every part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import Search, finite, matrix, part_count, scaled, search_parts, usual_length

STEP = 8                # dimensions read between two looks at the bounds
PART_ROWS = 262_144     # vectors that one task holds
LIMIT = 1 << 20         # integer components stay within this, so that scores of 4096 of them are exact

# Given the least and most that each candidate can score, which ones to keep.
Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """Vectors by dimension, with the least and the greatest value in each."""

    def __init__(self, points: np.ndarray):
        self.values = np.ascontiguousarray(points.T)
        self.low, self.high = self.values.min(1), self.values.max(1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, choose: Choice) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the bitmap ``alive`` that ``choose`` never ruled out, and their inner products with ``anchor``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(0), ends.max(0)))
        rows = np.flatnonzero(alive)
        score = np.zeros(len(rows), self.values.dtype)
        for start in range(0, len(order), STEP):
            read = order[start:start + STEP]
            score += anchor[read] @ (self.values[read] if len(rows) == len(alive) else self.values[np.ix_(read, rows)])
            at = min(start + STEP, len(order))
            keep = choose(score + least[at], score + most[at])
            rows, score = rows[keep], score[keep]
        return rows, score.astype(np.int64)


def _among_best(k: int) -> Choice:
    def choose(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

    return choose


def _in_windows(windows: list[tuple[int, int]], k: int) -> Choice:
    """Keep what can be among the ``k`` best within one of the windows of scores."""
    def choose(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for bottom, top in windows:
            inside = low[(low >= bottom) & (high <= top)]
            floor = np.partition(inside, -k)[-k] if len(inside) > k else bottom
            keep |= (high >= floor) & (low <= top)
        return keep

    return choose


def _best(rows: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ``rows`` are in order of id, so ties go by the smaller one."""
    return np.lexsort((rows, -score))[:k]


def _holding(dtype: type, answer) -> Callable[[pa.Table], Search]:
    """A search that hands ``answer`` each anchor and the part's vectors, one row for each id."""
    def prepare(held: pa.Table) -> Search:
        ids = held.column("vec_id").to_numpy()
        once = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        ids, labels = ids[once], held.column("label").to_numpy()[once]
        columns = Columns(matrix(held.column("point"), dtype)[once])

        def search(asked: pa.Table) -> pa.Table:
            anchors = matrix(asked.column("point"), dtype)
            return pa.concat_tables([answer(anchor, row, ids, labels, columns) for anchor, row in zip(
                anchors, asked.drop_columns(["point"]).to_pylist(), strict=True)])

        return search

    return prepare


def _positives(k: int):
    def answer(anchor: np.ndarray, row: dict, ids: np.ndarray, labels: np.ndarray, columns: Columns) -> pa.Table:
        rows, score = columns.scan(anchor, (labels == row["label"]) & (ids != row["vec_id"]), _among_best(k))
        best = _best(rows, score, k)
        return pa.table({"anchor_id": np.full(len(best), row["vec_id"]), "positive_id": ids[rows[best]], "positive_score": score[best]})

    return answer


def _negatives(k: int, lowest: int, highest: int):
    def answer(anchor: np.ndarray, row: dict, ids: np.ndarray, labels: np.ndarray, columns: Columns) -> pa.Table:
        windows = {s: (-(-lowest * s // 100), highest * s // 100) for s in (p["positive_score"] for p in row["positives"])}
        rows, score = columns.scan(anchor, labels != row["label"], _in_windows(list(set(windows.values())), k))
        found = [(np.zeros(0, np.int64),) * 4]
        for positive in row["positives"]:
            bottom, top = windows[positive["positive_score"]]
            inside = np.flatnonzero((score >= bottom) & (score <= top))
            inside = inside[_best(rows[inside], score[inside], k)]
            found.append((np.full(len(inside), positive["positive_id"]), np.full(len(inside), positive["positive_score"]),
                          ids[rows[inside]], score[inside]))
        positive_id, positive_score, negative_id, negative_score = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"anchor_id": np.full(len(positive_id), row["vec_id"]), "positive_id": positive_id,
                         "positive_score": positive_score, "negative_id": negative_id, "negative_score": negative_score})

    return answer


def _ranked(found: DataFrame, by: tuple[str, ...], score: str, tie: str, k: int) -> DataFrame:
    """The first ``k`` rows for each ``by``, by descending ``score``, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), tie))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, lowest: int = 30,
                   highest: int = 90, scale: int = 256, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on the id that picks the anchors among the rows. A score is the inner
    product of two vectors whose components times ``scale`` are rounded down to integers. An
    anchor's positives are the best ``positives`` other rows of its label. For each of them
    the best ``negatives`` rows of other labels are returned whose scores lie between
    ``lowest`` and ``highest`` percent of the positive's; equal scores go by the smaller id.

    Rows take no part without id, label or vector, with a null or non-finite component, or
    with another length than most vectors have. Of rows that share an id, only the first by
    label and components takes part. An anchor without positives, or a positive without such
    negatives, has no rows. Scaled components beyond 2^20 count as 2^20.
    """
    length = usual_length(vectors, vector)
    usable = vectors.where((F.size(vector) == length) & F.col(id).isNotNull() & F.col(label).isNotNull() & finite(vector))
    rows = usable.select(F.col(id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                         scaled(vector, scale, LIMIT).alias("point"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    total, peak = rows.agg(F.count("*"), F.max(F.greatest(F.array_max("point"), -F.array_min("point")))).first()
    dtype = np.float32 if length * (peak or 0) ** 2 < 1 << 24 else np.float64  # either way sums are exact
    parts = part_count(vectors.sparkSession, total, PART_ROWS, 2048)
    held = rows.drop("anchor").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    asked = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "point")).alias("one"))
    asked = asked.select("vec_id", "one.label", "one.point")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    order = ("vec_id", "label", "point")

    best = search_parts(held, asked.select("*", everywhere), parts, _holding(dtype, _positives(positives)),
                        "anchor_id long, positive_id long, positive_score long", order)
    best = _ranked(best, ("anchor_id",), "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(asked.join(best, "vec_id"), "anchors")
    found = search_parts(held, asked.select("*", everywhere), parts, _holding(dtype, _negatives(negatives, lowest, highest)),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", order)
    return _ranked(found, ("anchor_id", "positive_id"), "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
