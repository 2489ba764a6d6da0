"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form: numbers as floats, structs and maps as sorted (key, value) pairs."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, norm(x)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def coarse(v):
    """Sort key that ignores the last digits of floats."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v) or v == int(v):
            return v + 0.0
        return float(f"{v:.6g}") + 0.0
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: repr(coarse(r)))


def rows_of_spark(df) -> list[tuple]:
    return _sorted(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return _sorted(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def assert_same(spark_df, con, sql: str, name: str) -> None:
    a = rows_of_spark(spark_df)
    b = rows_of_duck(con, sql)
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    if len(a) != len(b) or bad:
        raise AssertionError(f"{name}: spark {len(a)} rows, sql {len(b)} rows; first differences: "
                             f"{bad[:3]}")
