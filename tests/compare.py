"""Helpers that compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("user_balances", "reserve_snapshots", "reserve_symbols", "emode_snapshots", "protocol_events")


def duckdb_over(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.isoformat()
    if isinstance(v, (dt.datetime,)):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = sorted(_rows(got), key=_sort_key)
    e = sorted(_rows(expected), key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        ok = all(_close(a, b, rel, abs_) for a, b in zip(rg, re_))
        assert ok, f"row {i} differs: {rg} != {re_}"


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert_same_rows(df.toPandas(), con.execute(sql).df(), rel, abs_)
