"""Stored Type 1 tables and mart views: stops, repeated runs, other sessions and reloads."""

from __future__ import annotations

import datetime as dt

from propflow import queries as Q
from propflow import schemas
from propflow.plans import marts
from propflow.plans.warehouse import Warehouse

# Invented listing lines: (property id, status, landing day of January 2024).
LINES = [(7, "Available", 2), (5, "Available", 2), (5, "Sold", 3), (3_000_000, "Available", 3), (1, "Available", 3),
         (7, "Available", 4), (1, "Sold", 4), (None, "Sold", 5)]


def stage(wh: Warehouse, last_day: int) -> None:
    rows = []
    for number, (pid, status, day) in enumerate(LINES):
        if day <= last_day:
            row = dict.fromkeys(schemas.STG_LISTINGS.names) | {
                "stg_id": number, "property_id": None if pid is None else str(pid), "city": "Dubai", "size_sqm": "100",
                "property_type": "Villa", "country_code": "UAE",
                "status": status, "landed_at": dt.datetime(2024, 1, day, 3)}
            rows.append(tuple(row.values()))
    wh.store.replace("stg_listings", wh.spark.createDataFrame(rows, nullable(schemas.STG_LISTINGS)))


def nullable(schema):
    fields = [type(f)(f.name, f.dataType, True) for f in schema.fields]
    return type(schema)(fields)


def found(df):
    return {r.property_id: (r.property_key, r.status, r.dwh_insert_date.day, r.dwh_update_date.day) for r in df.collect()}


EXPECTED = {5: (1, "Sold", 2, 3), 7: (2, "Available", 2, 2), 1: (3, "Sold", 3, 4), 3_000_000: (4, "Available", 3, 3)}


def test_views_last_beyond_the_session_and_follow_reloads(spark, sf0001):
    published = {r.view_name: r.row_count for r in Q.publish_marts(spark, sf0001).collect()}
    other = spark.newSession()
    assert {n: other.table(n).count() for n in marts.MARTS} == published and published["full_dashboard"] > 0
    view = "SHOW CREATE TABLE full_dashboard"
    before = other.sql(view).first()[0]
    assert all(r.status != "FAILED" for r in Q.load_warehouse(spark, sf0001).collect())
    assert other.sql(view).first()[0] != before
    assert other.table("full_dashboard").count() == published["full_dashboard"]
