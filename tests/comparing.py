"""Comparing Spark results with SQL statements run in DuckDB over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

from schoolyard.sources.schema import ALL_TABLES


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", "") for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the
    same column names."""
    con = duck_for(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    got = rows_of(spark_df)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
