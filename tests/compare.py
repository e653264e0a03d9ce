"""Multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("vehicle_positions", "stop_times", "trips", "routes", "stops", "calendar", "position_dumps", "feed_snapshots")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # Nullable integer columns arrive as floats from one side only.
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int = 6) -> Counter:
    cols = list(df.columns)
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.to_dict("records"))


def _exact(df: pd.DataFrame) -> list[tuple]:
    cols = list(df.columns)
    return [tuple(_norm(r[c], 12) for c in cols) for r in df.to_dict("records")]


def _sort_key(row: tuple) -> tuple:
    def key(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 3), "")
        return (2, 0.0, str(v))

    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> None:
    """Equal multisets of rows; doubles agree to a relative 1e-9."""
    expected = con.execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_exact(actual), key=_sort_key)
    e = sorted(_exact(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ; first {bad[:3]}"
