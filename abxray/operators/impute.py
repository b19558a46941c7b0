"""Fill missing feature values: exact median, approximate median, and chained regressions.

Feature rows carry a ``features`` map of doubles.  Each imputer is fitted on
one table (returning per-key state: a median, or regression coefficients) and
applied as column expressions, so fitting on training rows and applying to
other rows is the same call.  Keys with no observed value are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from .common import map_keys_of, ordered_values


def _long_values(df: DataFrame, column: str = "features") -> DataFrame:
    """(key, value) for every observed (non-NULL) cell of the map column."""
    return df.select(F.explode(column).alias("key", "value")).where(F.col("value").isNotNull())


def _literal_map(values: dict[str, float]) -> Column:
    entries: list[Column] = []
    for k, v in values.items():
        entries += [F.lit(k), F.lit(float(v))]
    return (F.create_map(*entries) if entries else F.create_map()).cast("map<string,double>")


@dataclass(frozen=True)
class FillValues:
    """Per-key fill values; keys missing here had no observed value and are removed."""

    keys: tuple[str, ...]
    values: dict[str, float] = field(hash=False)

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Fill NULL values of known keys and drop keys that had no observed value.

        A map that then holds just the known keys in their order is filled by position; looking
        up every key would take time with the square of their number.
        """
        names = F.array(*[F.lit(k) for k in self.keys]).cast("array<string>")
        fills = F.array(*[F.lit(self.values.get(k)) for k in self.keys]).cast("array<double>")
        kept = df.withColumn(column, F.map_filter(column, lambda k, v: k.isin(list(self.keys))).cast("map<string,double>"))
        in_order = F.map_from_arrays(names, F.zip_with(F.map_values(column), fills, lambda v, f: F.coalesce(v, f)))
        fill = _literal_map(self.values)
        looked_up = F.transform_values(column, lambda k, v: F.coalesce(v, F.try_element_at(fill, k)))
        return kept.withColumn(column, F.when(F.col(column).isNull(), None).when(F.map_keys(column) == names, in_order).otherwise(looked_up))


def _fit_fill(df: DataFrame, agg, column: str = "features") -> FillValues:
    order = map_keys_of(df, column)
    rows = _long_values(df, column).groupBy("key").agg(agg(F.col("value")).alias("fill")).collect()
    values = {r["key"]: r["fill"] for r in rows if r["fill"] is not None}
    return FillValues(tuple(k for k in order if k in values), values)


def fit_median(df: DataFrame, column: str = "features") -> FillValues:
    """Exact median per key (mean of the two middle values for an even count).

    Values are regrouped by key, so each key's median is computed by one task.
    """
    return _fit_fill(df, F.median, column)


def fit_median_approx(df: DataFrame, column: str = "features", accuracy: int = 10_000) -> FillValues:
    """Approximate median per key from a mergeable quantile sketch (rank error below 1/accuracy)."""
    return _fit_fill(df, lambda c: F.percentile_approx(c, 0.5, accuracy), column)


def impute_median(df: DataFrame) -> DataFrame:
    return fit_median(df).transform(df)


def impute_median_approx(df: DataFrame) -> DataFrame:
    return fit_median_approx(df).transform(df)


# ---------------------------------------------------------------------------
# Iterative (chained-equation) imputation with Bayesian ridge regressions.
# ---------------------------------------------------------------------------


def bayesian_ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, x_mean: np.ndarray, y_mean: float, n: int,
                   max_iter: int = 300, tol: float = 1e-3, prior: float = 1e-6) -> tuple[np.ndarray, float]:
    """Bayesian ridge regression with intercept from centred sufficient statistics.

    ``xtx``, ``xty`` and ``yty`` are the centred Gram blocks.  The noise precision
    alpha and weight precision lambda get Gamma(prior, prior) priors and are set by
    evidence maximisation (MacKay's fixed-point updates); returns (coef, intercept).
    """
    p = xtx.shape[0]
    if p == 0:
        return np.zeros(0), y_mean
    eigen_vals, eigen_vecs = np.linalg.eigh(xtx)
    # Directions with (numerically) zero variance carry no signal: X^T y has no
    # component there in exact arithmetic, so drop them instead of dividing noise.
    top = float(eigen_vals.max()) if eigen_vals.size else 0.0
    keep = eigen_vals > max(top, 0.0) * 1e-14
    eigen_vals = np.where(keep, eigen_vals, 0.0)
    proj = np.where(keep, eigen_vecs.T @ xty, 0.0)
    var_y = yty / n if n else 0.0
    alpha = 1.0 / (var_y + np.finfo(np.float64).eps)
    lam = 1.0
    coef_old = None

    def solve(alpha, lam):
        coef = eigen_vecs @ (proj / (eigen_vals + lam / alpha))
        rmse = max(yty - 2.0 * coef @ xty + coef @ xtx @ coef, 0.0)
        return coef, rmse

    for _ in range(max_iter):
        coef, rmse = solve(alpha, lam)
        gamma = float(np.sum((alpha * eigen_vals) / (lam + alpha * eigen_vals)))
        lam = (gamma + 2 * prior) / (float(coef @ coef) + 2 * prior)
        alpha = (n - gamma + 2 * prior) / (rmse + 2 * prior)
        if coef_old is not None and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef
    coef, _ = solve(alpha, lam)
    return coef, float(y_mean - x_mean @ coef)


# Tasks that add up the matrices of the others, each a piece of them, so that one whole matrix reaches the driver.
PIECES = 8
ROWS_PER_PARTITION = 50_000
# Visits after which the current values are stored; no scan replays more than these.
VISITS_REPLAYED = 32
# Groups of keys missing in the same rows that one scan serves. Its sums are kept apart by which of them a row lacks.
GROUPS_AT_ONCE = 4

Visit = tuple  # (target index, a weight for every key, 0 for the target itself, intercept)


@dataclass
class Cells:
    """Rows whose features are packed in two columns: ``_cur`` (doubles) and ``_miss`` (one byte a flag)."""

    rows: DataFrame
    tasks: int


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Current values and missing flags of a batch, (rows x keys) each, without a copy."""
    parts = []
    for name, kind in (("_cur", np.float64), ("_miss", np.bool_)):
        column = batch.column(name)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        cells = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        parts.append(cells.view(kind).reshape(len(column), -1))
    return parts[0], parts[1]


def _packed(cells: np.ndarray) -> pa.Array:
    ends = np.arange(len(cells) + 1, dtype=np.int32) * (cells.shape[1] * cells.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cells))])


def _replay(cur: np.ndarray, miss: np.ndarray, visits: list[Visit]) -> np.ndarray:
    """A block of rows after the fitted visits, in order: each overwrites its key's missing cells."""
    if visits:
        cur = cur.copy()
    for j, weights, intercept in visits:
        rows = np.flatnonzero(miss[:, j])
        cur[rows, j] = intercept + cur[rows] @ weights
    return cur


def _summed(cells: Cells, visits: list[Visit], product: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int,
            count: int = 1) -> np.ndarray:
    """The sum of ``product(values, missing flags)``, ``count`` symmetric matrices of ``size`` rows, over all rows.

    Values are the stored ones with the few ``visits`` since then replayed in the task, so
    the plan stays one scan of the stored rows.
    """
    upper = (slice(None), *np.triu_indices(size))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, size, size))
        for batch in filter(len, batches):
            cur, miss = _unpacked(batch)
            total += product(_replay(cur, miss, visits), miss)
        pieces = np.array_split(total[upper].ravel(), PIECES)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                                         ["piece", "sums"])

    def added(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(sums) for part in parts for sums in part.column("sums").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["piece", "sums"])

    sums = cells.rows.select("_cur", "_miss").mapInArrow(partial, "piece int, sums binary")
    if cells.tasks > 1:
        sums = sums.groupBy("piece").applyInArrow(added, "piece int, sums binary")
    found = np.zeros((count, size, size))
    found[upper] = np.concatenate([np.frombuffer(r["sums"]) for r in sorted(sums.collect(), key=lambda r: r["piece"])]).reshape(count, -1)
    return found + np.triu(found, 1).transpose(0, 2, 1)


def _gram(state: Cells, centre: np.ndarray, targets: list[int], visits: list[Visit]) -> np.ndarray:
    """Sums of z z^T, z = (1, current values - ``centre``), one for each set of ``targets`` that a row may lack.

    Bit i of a sum's place stands for the i-th target. Centring first keeps small-valued keys
    exact beside huge ones.
    """
    count, size = 2 ** len(targets), len(centre) + 1

    def product(cur: np.ndarray, miss: np.ndarray) -> np.ndarray:
        lacking = miss[:, targets] @ (1 << np.arange(len(targets)))
        sums = np.zeros((count, size, size))
        for place in np.unique(lacking):
            rows = cur[lacking == place]
            z = np.ones((len(rows), size))
            np.subtract(rows, centre, out=z[:, 1:])
            sums[place] = z.T @ z
        return sums

    return _summed(state, visits, product, size, count)


def _visited(gram: np.ndarray, centre: np.ndarray, visit: Visit) -> np.ndarray:
    """What the sum of z z^T of some rows (see ``_gram``) becomes when a visit overwrites its key in all of them."""
    j, weights, intercept = visit
    line = np.insert(weights, 0, intercept + weights @ centre - centre[j])  # the new value is line @ z
    new, across = gram.copy(), line @ gram
    new[j + 1], new[:, j + 1], new[j + 1, j + 1] = across, across, across @ line
    return new


def _missing_together(state: Cells, width: int) -> np.ndarray:
    """True for each pair of keys that are missing in exactly the same rows."""
    def product(cur: np.ndarray, miss: np.ndarray) -> np.ndarray:
        flags = miss.astype(float)
        return (flags.T @ flags)[None]

    both = _summed(state, [], product, width)[0]
    alone = both.diagonal()
    return (both == alone) & (both == alone[:, None])


def _apply(state: DataFrame, visits: list[Visit]) -> DataFrame:
    """Apply visits to every row; ``_delta`` grows to the row's largest change so far, if ``state`` has it."""
    names = state.columns

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            before, miss = _unpacked(batch)
            cur = _replay(before, miss, visits)
            new = {"_cur": _packed(cur)}
            if "_delta" in names:
                change = np.abs(cur - before).max(axis=1)
                new["_delta"] = pa.array(np.maximum(batch.column("_delta").to_numpy(zero_copy_only=False), change))
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return state.mapInArrow(apply, state.schema)


@dataclass
class IterativeImputer:
    """Fitted chained-equation imputer: start means and the fitted visits of every round."""

    keys: list[str]
    means: dict[str, float]
    rounds: list[list[Visit]]

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Replay the fitted rounds on ``df``; observed cells never change."""
        state = _apply(_as_cells(df, column, self.keys, self.means), [visit for visits in self.rounds for visit in visits])
        return _back_to_map(state, column, self.keys)


def _as_cells(df: DataFrame, column: str, keys: list[str], means: dict[str, float]) -> DataFrame:
    """Replace the map by _cur (values, missing cells at the mean) and _miss (missing flags), packed (see ``Cells``)."""
    start = F.array(*[F.lit(float(means[k])) for k in keys]).cast("array<double>")
    kept = [f for f in df.schema if f.name != column]
    schema = T.StructType([*kept, T.StructField("_cur", T.BinaryType()), T.StructField("_miss", T.BinaryType())])
    names = schema.names
    arrays = df.withColumn("_cur", ordered_values(keys, column)).withColumns({
        "_miss": F.transform("_cur", lambda v: F.isnull(v)), "_cur": F.zip_with("_cur", start, lambda v, mean: F.coalesce(v, mean))}).select(*names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            new = {n: _packed(batch.column(n).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(keys)))
                   for n in ("_cur", "_miss")}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names)

    return arrays.mapInArrow(pack, schema)


def _back_to_map(state: DataFrame, column: str, keys: list[str]) -> DataFrame:
    key_array = F.array(*[F.lit(k) for k in keys]) if keys else F.array().cast("array<string>")
    kept = [n for n in state.columns if n not in ("_cur", "_miss", "_delta")]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cur, _ = _unpacked(batch)
            ends = np.arange(len(cur) + 1, dtype=np.int32) * cur.shape[1]
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(cur.ravel()))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], values], [*kept, "_cur"])

    schema = T.StructType([*[state.schema[n] for n in kept], T.StructField("_cur", T.ArrayType(T.DoubleType()))])
    arrays = state.mapInArrow(unpack, schema)
    return arrays.withColumn(column, F.map_from_arrays(key_array, "_cur").cast("map<string,double>")).drop("_cur")


def _fit_visit(gram: np.ndarray, centre: np.ndarray, j: int) -> Visit:
    """Regress key ``j`` on all others, from the sum of z z^T (see ``_gram``) over the rows where it is observed."""
    n = gram[0, 0]
    mean = gram[0, 1:] / n
    centred = gram[1:, 1:] - n * np.outer(mean, mean)
    others = np.delete(np.arange(len(centre)), j)
    coef, intercept = bayesian_ridge(
        centred[np.ix_(others, others)], centred[others, j], float(centred[j, j]),
        (centre + mean)[others], float(centre[j] + mean[j]), int(round(n)),
    )
    return j, np.insert(coef, j, 0.0), intercept


def fit_transform_iterative(df: DataFrame, column: str = "features", max_rounds: int = 10,
                            tol: float = 1e-3) -> tuple[IterativeImputer, DataFrame]:
    """Fit chained Bayesian ridge regressions on ``df``; return (imputer, imputed rows).

    Start from observed means; each round visits incomplete keys from fewest to
    most missing (ties in the map's key order), regresses each on the current
    values of all other keys over rows where it is observed, and overwrites only
    its missing cells.  Stops after ``max_rounds`` or once a round's largest
    change is below ``tol`` times the largest absolute observed value.  One scan
    serves several visits: it sums rows apart by which of the visited keys they lack, and a
    visit changes the sums of rows that lack its key as it changes the rows.  Every few visits the
    values are stored anew and the old ones freed, so a late visit costs no more than an early one.
    """
    checkpoint_dir(df.sparkSession)
    order = map_keys_of(df, column)
    stats = {
        r["key"]: r for r in _long_values(df, column).groupBy("key").agg(
            F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"), F.max(F.abs("value")).alias("absmax")
        ).collect()
    }
    keys = [k for k in order if k in stats]
    means = {k: float(stats[k]["mean"]) for k in keys}
    total = df.count()
    missing = {k: total - int(stats[k]["n"]) for k in keys}
    visit_order = sorted((k for k in keys if missing[k] > 0), key=lambda k: (missing[k], keys.index(k)))
    threshold = tol * max((float(stats[k]["absmax"]) for k in keys), default=0.0)
    if not visit_order:
        whole = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]).cast("array<string>"), ordered_values(keys, column))
        return IterativeImputer(keys, means, []), df.withColumn(column, whole.cast("map<string,double>"))

    parts = max(1, -(-total // ROWS_PER_PARTITION))
    centre = np.array([means[k] for k in keys])
    packed = _as_cells(df, column, keys, means).repartition(parts).checkpoint(eager=True)
    state = Cells(packed.withColumn("_delta", F.lit(0.0)).cache(), parts)
    alike = _missing_together(state, len(keys))
    groups: list[list[int]] = []  # keys visited in a row that are missing in the same rows
    for j in (keys.index(name) for name in visit_order):
        if groups and alike[groups[-1][0], j]:
            groups[-1].append(j)
        else:
            groups.append([j])
    # A short scan comes first, which leaves the others fewer visits to replay.
    scans = [groups[max(0, end - GROUPS_AT_ONCE):end] for end in range(len(groups), 0, -GROUPS_AT_ONCE)][::-1]
    rounds: list[list[Visit]] = []
    for _ in range(max_rounds):
        visits: list[Visit] = []
        recent: list[Visit] = []
        for served in scans:
            grams = _gram(state, centre, [group[0] for group in served], recent)
            lacks = np.arange(len(grams))[:, None] >> np.arange(len(served)) & 1 > 0
            for i, group in enumerate(served):
                fitted = [_fit_visit(grams[~lacks[:, i]].sum(0), centre, j) for j in group]
                for place in np.flatnonzero(lacks[:, i]):
                    for visit in fitted:
                        grams[place] = _visited(grams[place], centre, visit)
                recent += fitted
            if len(recent) >= VISITS_REPLAYED or served is scans[-1]:
                delta = _store(state, recent, first=not visits)
                visits, recent = visits + recent, []
        rounds.append(visits)
        if delta is None or delta < threshold:
            break
    result = state.rows.drop("_delta").checkpoint(eager=True)
    state.rows.unpersist()
    return IterativeImputer(keys, means, rounds), _back_to_map(result, column, keys).select(*df.columns)


def _store(state: Cells, visits: list[Visit], first: bool) -> float | None:
    """Store the rows after ``visits``, the ``first`` of a round or later ones, in place of the former rows.

    Returns the largest change of a value in this round so far.
    """
    former = state.rows
    start = former.withColumn("_delta", F.lit(0.0)) if first else former
    state.rows = _apply(start, visits).cache()
    delta = state.rows.agg(F.max("_delta")).first()[0]
    former.unpersist()
    return delta


def impute_iterative(df: DataFrame, max_rounds: int = 10) -> DataFrame:
    """Chained-equation imputation (up to ``max_rounds`` rounds) of the features map."""
    return fit_transform_iterative(df, max_rounds=max_rounds)[1]
