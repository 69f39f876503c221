"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("section_lines", "enrollment_feed", "rooms", "lineitem")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v) is float and round(v, 6) or v)) for v in row)


def close(a, b, rel=1e-6, abs_tol=1e-4) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def rows_of(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, got = rows_of(df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert all(close(x, y) for x, y in zip(g, w)), (g, w)
