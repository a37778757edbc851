"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("plays", "rosters", "teams", "game_logs", "defense", "woba_constants",
          "team_franchise")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _sort_key(row, float_cols):
    key = []
    for i, v in enumerate(row):
        if v is None:
            key.append((0, ""))
        elif i in float_cols:
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((1, str(v)))
    return key


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in df.astype(object).itertuples(index=False)]


def assert_same(spark_df, sql: str, con, rel_tol: float = 1e-9, abs_tol: float = 1e-7):
    """Spark DataFrame equals the SQL result as a multiset (floats within tolerance)."""
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    float_cols = {i for i, c in enumerate(got.columns)
                  if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(expected[c])}
    g = sorted(rows_of(got), key=lambda r: _sort_key(r, float_cols))
    e = sorted(rows_of(expected), key=lambda r: _sort_key(r, float_cols))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for i, (x, y) in enumerate(zip(a, b)):
            if x is None or y is None:
                assert x is None and y is None, (a, b)
            elif i in float_cols:
                assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), (a, b)
            else:
                if isinstance(x, (pd.Timestamp, np.datetime64)) or isinstance(y, (pd.Timestamp,)):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                assert x == y, (a, b)
