"""Comparing a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            path = os.path.join(data_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, (list, tuple)) and value and isinstance(value[0], tuple):
        return tuple(sorted(value))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (v if not isinstance(v, float) else round(v, 6))) for v in row)


def rows_of(frame: pd.DataFrame, columns: list[str]):
    rows = [tuple(_norm(v) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def same_value(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9):
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    columns = list(got.columns)
    left, right = rows_of(got, columns), rows_of(expected, columns)
    for a, b in zip(left, right):
        assert all(same_value(x, y, rel) for x, y in zip(a, b)), (a, b)
