"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["shop_orders", "order_exports", "readings", "run_logs", "run_manifest"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _sortable(v):
    return float(f"{v:.9g}") if isinstance(v, float) else v


def sort_key(row):
    return tuple((v is None, str(type(v)), _sortable(v) if v is not None else 0) for v in row)


def assert_same(spark_df, con, sql, ordered=False):
    got = normalize(spark_rows(spark_df))
    want = normalize(con.execute(sql).fetchall())
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(g, w):
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif a != b:
            return False
    return True
