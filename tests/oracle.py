"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["shot_events", "fixtures", "match_forecasts", "bookmaker_odds", "competitions"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    exact = tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    approx = tuple((x is None, round(x, 3) if x is not None and not math.isnan(x) else 0.0) for x in row if isinstance(x, float))
    return exact + approx


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str, tol: float = 1e-9) -> int:
    """Asserts equal column names and equal multisets of rows (floats within ``tol``)."""
    names, expected = duckdb_rows(data_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    want = sorted((tuple(r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(x, y, tol) for x, y in zip(g, w)), (g, w)
    return len(got)
