"""The vector operators against brute-force versions on small rows built here."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from abxray.llm import centroids, hard_negatives, neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, part string"  # the last two clash on purpose
LENGTH = 12


@pytest.fixture(scope="module")
def table():
    """Clustered vectors, a group of copies, ties, and rows that no operator can use."""
    random = np.random.default_rng(5)
    middles = random.normal(size=(9, LENGTH))
    points = middles[random.integers(0, 9, 700)] + 0.4 * random.normal(size=(700, LENGTH))
    points[100:300] = points[100]
    points[301:310] = np.round(points[301:310], 1)
    rows = [(i, p.astype("f4").tolist(), int(i) % 5, "x", "y") for i, p in enumerate(points)]
    odd = [None, [], [0.0] * LENGTH, [1.0] * (LENGTH - 1), [None] + [1.0] * (LENGTH - 1), [float("nan")] * LENGTH,
           [float("inf")] + [0.0] * (LENGTH - 1)]
    rows += [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*rows, (None, [1.0] * LENGTH, 1, None, None), (2000, points[5].astype("f4").tolist(), None, None, None), rows[7], rows[7]]


@pytest.fixture(scope="module")
def frame(spark, table):
    return spark.createDataFrame(table, SCHEMA).repartition(4)


def usable(table, labelled=False, zero=True):
    """Ids, vectors and labels that take part, one row for each id."""
    rows = {r[0]: r for r in table if r[0] is not None and r[1] and len(r[1]) == LENGTH and None not in r[1]
            and np.isfinite(r[1]).all() and (zero or any(r[1])) and not (labelled and r[2] is None)}
    return np.array(list(rows)), np.array([r[1] for r in rows.values()], np.float32).astype(float), [r[2] for r in rows.values()]


@pytest.mark.parametrize("list_rows", [64, 10_000])
def test_nearest_neighbours(frame, table, list_rows):
    ids, points, _ = usable(table, zero=False)
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=6, list_rows=list_rows).toPandas()
    hits = 0
    for query in ids[ids % 20 == 0]:
        distance = np.sqrt(((points - points[ids == query]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:6]
        got = found[found.query_id == query].sort_values("rank")
        assert got["rank"].tolist() == [1, 2, 3, 4, 5, 6]
        assert got.score.tolist() == pytest.approx([distance[ids == v][0] for v in got.vec_id], abs=1e-12)
        assert sorted(zip(got.score, got.vec_id, strict=True)) == list(zip(got.score, got.vec_id, strict=True))
        hits += len(set(got.vec_id) & set(ids[order]))
    assert len(found) == 6 * (ids % 20 == 0).sum()
    assert hits >= (0.9 if list_rows == 64 else 1) * len(found)


def test_long_lists_are_read_in_blocks(frame, monkeypatch):
    whole = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), list_rows=300)
    monkeypatch.setattr(neighbours, "PART_ROWS", 60)
    assert sorted(neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), list_rows=300).collect()) == sorted(whole.collect())


def test_long_lists_get_parts_of_their_own():
    first, blocks = neighbours.dealt(np.array([3, 4, 25, 2, 9, 1]), 10)
    assert (first.tolist(), blocks.tolist()) == ([0, 0, 1, 4, 5, 5], [1, 1, 3, 1, 1, 1])


def test_walk_finds_the_nearest_centroids():
    points = np.random.default_rng(1).normal(size=(4000, 8))
    graph = neighbours.CentroidGraph.of(neighbours.balanced_centroids(points, 256))
    exact = neighbours.squared_distances(points, graph.centroids).argmin(1)
    assert (graph.found(points[:500]).argmin(1) == exact[:500]).mean() > 0.98
    assert np.bincount(exact, minlength=256).max() < 100


def test_clusters_match_plain_integer_k_means(frame, table):
    rows = [(r[0], r[1]) for r in table if r[0] is not None and r[1] and len(r[1]) == LENGTH and None not in r[1] and np.isfinite(r[1]).all()]
    points = [[int(np.floor(float(np.float32(x)) * 1024)) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), points[i]))
    middles = [points[i] for i in order[:8]]
    for turn in range(6):
        squares = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in middles] for p in points]
        chosen = [s.index(min(s)) for s in squares]
        if turn < 5:
            groups = [[p for p, c in zip(points, chosen, strict=True) if c == i] for i in range(8)]
            middles = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else m for g, m in zip(groups, middles, strict=True)]
    distance = [min(s) for s in squares]
    expected = sorted((r[0], c, d, sum(e for e, o in zip(distance, chosen, strict=True) if o == c), sum(distance),
                       hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest())
                      for r, c, d in zip(rows, chosen, distance, strict=True))
    assert sorted(map(tuple, centroids.centroid_clusters(frame, rounds=5, length=LENGTH).collect())) == expected


def test_projection_bounds_hold_and_rule_centroids_out():
    random = np.random.default_rng(2)
    middles = random.integers(-900, 900, (8, LENGTH))
    points = middles[random.integers(0, 8, 3000)] + random.integers(-150, 150, (3000, LENGTH))
    for pivots in (middles[:3], np.vstack([middles, middles, middles[:1] * 0])):
        projection = centroids.SimplexProjection(pivots)
        possible = projection.possible(projection.apexes(points.astype(float)), projection.apexes(middles.astype(float)))
        assert possible[np.arange(3000), centroids.exact_nearest(points, middles)[0]].all()
    assert possible.sum() < 1.5 * len(points)


def test_hard_negatives_match_all_scores(frame, table):
    first = {}
    for r in sorted((r for r in table if r[0] is not None and r[2] is not None), key=lambda r: r[0]):
        first.setdefault(r[0], r)
    ids, points, labels = usable(list(first.values()), labelled=True)
    points, labels = np.floor(points * 256).astype(np.int64), np.array(labels)
    expected = []
    for a in np.flatnonzero(ids % 20 == 0):
        score = points @ points[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            expected += [(ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(near)]
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_vertical_scan_drops_candidates_early():
    points = np.random.default_rng(3).normal(size=(5000, 32)) * np.geomspace(200, 1, 32)
    seen = []

    def choose(low, high):
        seen.append(len(low))
        return hard_negatives._among_best(5)(low, high)

    columns = hard_negatives.Columns(np.floor(points))
    rows, score = columns.scan(np.floor(points[0]), np.ones(5000, bool), choose)
    assert seen[0] == 5000 and seen[-1] < 500 and set(np.argsort(-(np.floor(points) @ np.floor(points[0])))[:5]) <= set(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    unusable = spark.createDataFrame([(1, None, 1, "", ""), (2, [0.0], None, "", "")], SCHEMA)
    for df in (empty, unusable):
        assert neighbours.nearest_neighbours(df, df).count() == 0
        assert centroids.centroid_clusters(df).count() == 0
        assert hard_negatives.hard_negatives(df, F.lit(True)).count() == 0


def test_scaling_rounds_down_and_stays_within_the_limit(spark):
    df = spark.createDataFrame([([0.5, -0.001, 1e30, -1e30],)], "v array<float>")
    assert df.select(vectors.scaled("v", 256, 1000)).first()[0] == [128, -1, 1000, -1000]
