"""Comparing a query's rows with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, sql_rows):
    a, b = rows_key(spark_rows), rows_key(sql_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
