"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from propflow.schemas import FEEDS


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _raw(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_raw(x) for x in v)
    return v


def assert_same_rows(spark_rows: list[tuple], duck: list[tuple], label: str = "") -> None:
    """Same multiset of rows; floats equal to a relative 1e-9 (sorted on rounded values)."""
    a = sorted((tuple(_raw(v) for v in r) for r in spark_rows), key=lambda r: _key(tuple(map(_norm, r))))
    b = sorted((tuple(_raw(v) for v in r) for r in duck), key=lambda r: _key(tuple(map(_norm, r))))
    assert len(a) == len(b), f"{label}: {len(a)} rows in Spark, {len(b)} in DuckDB"
    for x, y in zip(a, b):
        for i, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, float):
                if math.isnan(u) and math.isnan(w):
                    continue
                assert math.isclose(u, w, rel_tol=1e-9, abs_tol=1e-9), f"{label}: {x} != {y} at {i}"
            else:
                assert u == w, f"{label}: {x} != {y} at column {i}"
