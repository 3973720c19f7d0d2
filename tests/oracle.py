"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``data_dir`` registered as a view by name."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(data_dir)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            path = os.path.join(data_dir, entry)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_rows, duck_rows, ordered: bool = False) -> str | None:
    """``None`` when the row multisets (or sequences) agree, else a short description."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"row {i} differs: spark {x} vs sql {y}"
    return None


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str):
    return con.execute(sql).fetchall()
