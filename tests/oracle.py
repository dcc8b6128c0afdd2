"""Compare a Spark result with DuckDB SQL over the same Parquet feeds."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLES = ("retail_sales", "search_volume", "social_posts", "product_vendor", "product_theme", "theme_list")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, folder: str, sql: str, digits: int = 6, rel: float = 1e-7):
    """Same column names and the same multiset of rows; doubles agree to a relative ``rel``."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, 17) for v in r) for r in expected]
    got.sort(key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    want.sort(key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
