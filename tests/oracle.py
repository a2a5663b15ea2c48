"""Runs reference SQL in DuckDB over a table folder and compares results with Spark's."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, root: str, digits: int = 6) -> None:
    """The Spark result and the DuckDB result hold the same bag of rows (floats rounded)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, list(got.columns), digits), rows(want, list(want.columns), digits)
    assert len(g) == len(w), (len(g), len(w))
    mismatch = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatch, mismatch[:5]
