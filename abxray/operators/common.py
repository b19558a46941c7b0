"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; larger ones are
# joined with a shuffle.  The clinical dictionaries hold a few hundred rows.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count is a cheap job on a dimension table; when the table has grown
    past ``limit`` it is returned unmarked and the planner picks a shuffled join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")


def map_keys_of(df: DataFrame, column: str) -> list[str]:
    """Keys of a map column that carries the same keys on every row (read from one row)."""
    row = df.select(F.map_keys(column).alias("k")).limit(1).collect()
    return list(row[0]["k"]) if row else []


def ordered_values(keys: list[str], column: str = "features") -> Column:
    """The map's values in the order of ``keys``, NULL for a key that it lacks.

    A map that holds just these keys in this order, as in a feature table, gives its values
    as they are; looking up every key would take time with the square of their number.
    """
    names = F.array(*[F.lit(k) for k in keys]).cast("array<string>")
    found = F.transform(names, lambda k: F.try_element_at(column, k))
    return F.when(F.map_keys(column) == names, F.map_values(column)).otherwise(found).cast("array<double>")
