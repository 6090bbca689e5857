"""Helpers shared by the tests: data folders, DuckDB oracles, frame comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["ledger_rows", "borrowers", "risk_scores", "clv_models", "segment_models", "tree_models"]


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return pd.Timestamp(value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return pd.Timestamp(value).tz_convert("UTC").tz_localize(None)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, sql: str, root: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Compare a Spark result with DuckDB over the same tables, ignoring row order."""
    got = spark_df.toPandas()
    want = duck(root).sql(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    assert len(got) == len(want), (len(got), len(want))
    order = key or cols

    def sort_key(row):
        return tuple((v is None, str(v)) for v in row)

    g = sorted(rows_of(got, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    w = sorted(rows_of(want, cols), key=lambda r: sort_key([r[cols.index(k)] for k in order]))
    for a, b in zip(g, w):
        for name, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), (name, a, b)
