"""Compare Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "admissions", "d_labitems", "labevents", "microbiologyevents", "prescriptions",
          "lab_panel", "concept_vocabulary", "antibiotic_names")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def spark_rows(df):
    out = []
    for row in df.collect():
        values = []
        for v in row:
            if hasattr(v, "asDict"):
                v = tuple(v)
            values.append(v)
        out.append(tuple(values))
    return out


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, con, sql, digits=9):
    left = normalize(spark_rows(df), digits)
    right = normalize(duck_rows(con, sql), digits)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"\nspark: {a}\nduck:  {b}"
