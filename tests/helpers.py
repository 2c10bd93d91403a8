"""Comparing DataFrames with each other and with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("points", "raw_lines", "k_lines", "center_sets")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 4}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_close(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9, path: str = "") -> None:
    """Element-wise equality with a float tolerance, through nested sequences."""
    if isinstance(expected, float) or isinstance(actual, float):
        assert actual is not None and expected is not None, f"{path}: {actual} != {expected}"
        assert math.isclose(float(actual), float(expected), rel_tol=rel, abs_tol=abs_tol), (
            f"{path}: {actual} != {expected}"
        )
        return
    if isinstance(expected, (list, tuple)) and not isinstance(expected, str):
        assert len(actual) == len(expected), f"{path}: length {len(actual)} != {len(expected)}"
        for i, (a, e) in enumerate(zip(actual, expected, strict=True)):
            assert_close(a, e, rel, abs_tol, f"{path}[{i}]")
        return
    assert _naive(actual) == _naive(expected), f"{path}: {actual!r} != {expected!r}"


def _naive(v):
    """Timestamps as naive UTC (the test session's time zone is UTC)."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, sql_cols, sql_rows_, key_digits: int = 6, rel: float = 1e-9) -> None:
    """Same multiset of rows, compared column by column in the SQL's order."""
    actual = [tuple(r[c] for c in sql_cols) for r in spark_df.collect()]
    assert len(actual) == len(sql_rows_), f"row count {len(actual)} != {len(sql_rows_)}"
    a = sorted(actual, key=lambda r: repr(_norm(r, key_digits)))
    e = sorted(sql_rows_, key=lambda r: repr(_norm(r, key_digits)))
    for i, (x, y) in enumerate(zip(a, e, strict=True)):
        assert_close(list(x), list(y), rel=rel, abs_tol=1e-9, path=f"row {i}")
