"""Comparison helpers: Spark and DuckDB results as sorted, normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["actor_films", "games", "game_details", "teams", "web_events"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, json_columns=()):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=False)
        vals = []
        for k in df.columns:
            x = d[k]
            if k in json_columns and x is not None:
                x = json.loads(x)
            vals.append(norm(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def duck_rows(con, sql, json_columns=()):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    out = []
    for r in cur.fetchall():
        vals = []
        for k, x in zip(cols, r):
            if k in json_columns and x is not None:
                x = json.loads(x)
            vals.append(norm(x))
        out.append(tuple(vals))
    return cols, sorted(out, key=repr)


def assert_same(actual, expected, label=""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{label}: {a} != {e}"
