"""What the vector operators share: usable vectors, numpy views of them, and searches in parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An answer to the queries of one Arrow table, made from the rows that a part holds.
Search = Callable[[pa.Table], pa.Table]


def finite(vector: str | Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def usual_length(df: DataFrame, vector: str) -> int:
    """The number of components that most vectors have (the larger one on a tie), 0 if there are none."""
    lengths = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def scaled(vector: str | Column, scale: int, limit: int) -> Column:
    """Each component times ``scale``, rounded down to an integer from -``limit`` to ``limit``."""
    return F.transform(vector, lambda x: F.greatest(
        F.lit(-limit), F.least(F.lit(limit), F.floor(F.greatest(F.lit(-2.0 * limit), F.least(
            F.lit(2.0 * limit), x.cast("double") * scale)))))).cast("array<int>")


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    """Rows of equally long lists as a two-dimensional array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(lists), -1)


def sampled(vectors: DataFrame, total: int, size: int, id: str, vector: str) -> np.ndarray:
    """About ``size`` of the ``total`` vectors, chosen by a hash of their id and never over twice as many."""
    chosen = vectors.where(F.pmod(F.xxhash64(id, F.lit("sample")), F.lit(max(total, 1))) < size)
    column = chosen.select(vector).limit(2 * size).toArrow().column(vector)
    rows = matrix(column, np.float64) if len(column) else np.zeros((0, 1))
    return rows[np.lexsort(rows.T)]


def part_count(spark, rows: int, most: int, least: int) -> int:
    """Parts of at most ``most`` rows; more of them while cores are idle and parts hold over ``least`` rows."""
    return max(1, -(-rows // most), min(spark.sparkContext.defaultParallelism, rows // least))


def search_parts(rows: DataFrame, queries: DataFrame, parts: int, prepare: Callable[[pa.Table], Search], schema: str,
                 order: tuple[str, ...] = ()) -> DataFrame:
    """What the queries find among the rows of the same ``part`` (an integer from 0 to ``parts`` - 1).

    A task holds the rows of one part, in ``order``, and ``prepare`` makes a search of
    them; the queries follow in slices, so any number of them takes no more memory.
    """
    met = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), True)
    dealt = met.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", "asks", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, search = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[0, start] != part:
                    part, held, search = keys[0, start], [], None
                if not keys[1, start]:
                    held.append(batch.slice(start, end - start))
                elif held or search:
                    search = search or prepare(pa.Table.from_batches(held))
                    held = []
                    yield from search(pa.Table.from_batches([batch.slice(start, end - start)])).to_batches()

    return dealt.mapInArrow(run, schema)
