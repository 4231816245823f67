"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = ["price_bars", "index_pages", "issue_sheet", "weight_sheet", "series_payloads",
                 "index_bars", "feed_polls", "lexicon", "shock_events", "sector_map", "index_catalog"]


def duckdb_frame(sql: str, landed_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(landed_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """Plain Python values: NULL/NaN as None, dates and times as naive Timestamps."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0:
        return [_norm(x) for x in v.tolist()]
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, landed_dir: str, keys: list[str], tol: float = 1e-9) -> int:
    """Assert equal row count, columns and values (floats within ``tol``)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, landed_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    want = want.sort_values(keys, kind="mergesort").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col], want[col])):
            if not _same(a, b, tol):
                bad.append((col, i, a, b))
                if len(bad) > 5:
                    break
    assert not bad, f"differences (column, row, spark, sql): {bad[:5]}"
    return len(got)
