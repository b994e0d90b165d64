"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "observations",
    "indicators",
    "areas",
    "scenarios",
    "api_responses",
    "orders",
    "customer",
    "nation",
]


def duckdb_for(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _approx_equal(a: Counter, b: Counter) -> bool:
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(b.elements(), key=_sort_key)
    if len(left) != len(right):
        return False
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(left, right))


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    """Empty when equal (floats to a relative 1e-9); otherwise a short description."""
    if spark_counter == duck_counter or _approx_equal(spark_counter, duck_counter):
        return ""
    only_s = list((spark_counter - duck_counter).elements())[:limit]
    only_d = list((duck_counter - spark_counter).elements())[:limit]
    return (
        f"spark rows={sum(spark_counter.values())} duckdb rows={sum(duck_counter.values())}\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )
