"""Helpers shared by the text operators: Arrow batches of texts, stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import scratch_path

# Texts handed to one call of a batch function, in bytes; one text may be longer.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, through Spark's reader, so any store Spark reaches will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    It cuts the lineage, so later jobs neither repeat the work nor depend on the
    executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells its rows apart.

    That is ``doc_id``, unless some rows share one or have none. Then it is a row number,
    stored with the rows so that every later scan sees the same one.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    key = free_name(docs, "row_number")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered"), key


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``limit`` bytes."""
    start = size = 0
    for row, value in enumerate(batch.column(column)):
        size += len(value.as_buffer()) if value.is_valid else 0
        if size >= limit:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, fn: Callable[[list[str]], Sequence], added: str | T.StructType,
              keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the columns that ``fn`` makes of the whole texts.

    ``fn`` gets the texts of a run of rows (a null text as an empty one) and returns
    one sequence of values for each column of ``added``.
    """
    made = added if isinstance(added, T.StructType) else T._parse_datatype_string(added)
    schema = T.StructType([docs.schema[c] for c in keep] + list(made))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                columns = fn([t or "" for t in rows.column(text).to_pylist()])
                kept = [rows.column(c).cast(arrow.field(c).type) for c in keep]
                values = [pa.array(v, type=f.type) for v, f in zip(columns, list(arrow)[len(keep):], strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *values], schema=arrow)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[str]], Sequence[bool]], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose whole text passes ``keep``, unchanged and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                passed = keep([t or "" for t in rows.column(text).to_pylist()])
                yield rows.filter(pa.array(passed, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
