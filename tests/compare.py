"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "ratings", "titles", "stays", "mail", "mail_index", "news_lines", "doc_lines", "edge_lines",
    "nodes", "arcs", "rentals", "site_lines", "embeddings", "pages",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.6g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple(("~",) if x is None else (type(x).__name__ if not isinstance(x, (int, float)) else "n", x)
                 for x in (_norm(v) for v in row))


def assert_same(spark_df, con, sql: str):
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    want = [tuple(r) for r in rel.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        assert all(_close(_norm_plain(a), _norm_plain(b)) for a, b in zip(g, w)), f"{g} != {w}"


def _norm_plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    if isinstance(v, list):
        return [_norm_plain(x) for x in v]
    return v
