"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 4)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def rows(records) -> list[tuple]:
    """Rows as sorted, normalized tuples (order-insensitive comparison)."""
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=_key)


def duck(tables_dir: str):
    """A DuckDB connection (UTC) with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con
