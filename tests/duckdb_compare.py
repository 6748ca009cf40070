"""Comparing a Spark result with a DuckDB statement over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["landing_files", "batch_runs", "landing_sales", "fact_sales_base"]


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row):
    def part(x):
        if isinstance(x, float):
            if math.isnan(x):
                return (1, "nan")
            return (1, f"{x:.17g}") if x.is_integer() else (1, f"{x:.5g}")
        return (0 if x is not None else 2, repr(x))

    return tuple(part(x) for x in row)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same(df, sql: str, source_dir: str) -> None:
    """Same column names, same number of rows and the same multiset of rows (doubles to a relative 1e-9)."""
    names, expected = duckdb_rows(sql, source_dir)
    actual = [tuple(r) for r in df.collect()]
    assert df.columns == names, (df.columns, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalized(actual), normalized(expected)
    diffs = [(x, y) for x, y in zip(a, e) if not _same(x, y)]
    assert not diffs, diffs[:5]
