"""Comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("users", "products", "campaigns", "ad_events", "conversions", "load_markers")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets, after rounding doubles to 6 places."""
    a, b = normalised(spark_rows), normalised(duck_rows)
    if a == b:
        return []
    out = [f"rows: spark {len(a)} vs duckdb {len(b)}"]
    sa, sb = set(a), set(b)
    out += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    out += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
    return out
