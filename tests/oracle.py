"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.sql(sql).df()


def _cell(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_cell(v) for v in value)
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and np.isnan(value):
        return None
    if isinstance(value, (pd.Timestamp, np.datetime64, datetime.date)):
        return pd.Timestamp(value).to_datetime64().astype("datetime64[us]")
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, float, np.integer, np.floating)):
        # Nullable integer columns arrive as floats from one side and as
        # integers from the other; compare numbers by value.
        return float(value)
    return value


def canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        got.columns, want.columns)
    cols = list(got.columns)
    a, b = canonical(got, cols), canonical(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
