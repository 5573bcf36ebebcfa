"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("locations", "weather_obs", "weather_responses", "crime_reports", "crime_codes")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            import datetime as _dt

            if isinstance(v, _dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm_value(x) for x in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return _rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return _rows(rel.fetchall()), rel.columns


def assert_same(df, con, sql: str, check_columns: bool = True) -> int:
    expected, cols = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert list(df.columns) == list(cols), (df.columns, cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for i, (a, b) in enumerate(zip(got, expected)):
        assert a == b, f"first difference at {i}:\n spark {a}\n duck  {b}"
    return len(got)
