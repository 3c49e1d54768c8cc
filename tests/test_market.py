"""Market reports on small tables made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from propflow.plans import dimensions, market

DEALS = "property_id long, property_key long, transaction_id long, date_key int, transaction_type string, sale_price_local double, price_per_sqm_local double"
PROPERTY = "property_key long, property_id long, country_code string, property_type string, listing_date date"


def deals(spark, *rows):
    """(property, transaction, day, price) sales; a price below 0 makes it a rental."""
    return spark.createDataFrame([(p, p, t, day, "Sale" if price > 0 else "Rent", abs(float(price)), 1.0) for p, t, day, price in rows], DEALS)


def properties(spark, *rows):
    return spark.createDataFrame([(p, p, c, k, day) for p, c, k, day in rows], PROPERTY)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_index_of_two_unconnected_groups_of_quarters(spark):
    sold = deals(spark, (1, 1, 20200110, 100), (1, 2, 20200401, 110), (1, 3, 20200630, 150), (1, 4, 20200801, 121 * 150 / 110),
                 (2, 5, 20200215, 200), (2, 6, 20200715, 242), (3, 7, 20210105, 50), (3, 8, 20210405, 100),
                 (4, 9, 20210106, 50), (4, 10, 20210406, 200), (5, 11, 20210101, 7), (5, 12, 20210102, 9), (1, 13, 20200501, -5))
    known = properties(spark, *[(p, "eg", "Villa", None) for p in range(1, 6)])
    found = {r.quarter: r for r in market.repeat_sales_index(sold, known).collect()}
    # Each step and the two-quarter pair agree on +10 % a quarter; 2021 takes the mean of ln 2 and ln 4.
    want = {"2020-Q1": ("2020-Q1", 2, 100), "2020-Q2": ("2020-Q1", 2, 110), "2020-Q3": ("2020-Q1", 2, 121),
            "2021-Q1": ("2021-Q1", 2, 100), "2021-Q2": ("2021-Q1", 2, 100 * math.sqrt(8))}
    assert {q: (r.base_quarter, r.pairs) for q, r in found.items()} == {q: w[:2] for q, w in want.items()}
    assert all(found[q].index_value == pytest.approx(w[2]) and found[q].country_code == "EG" for q, w in want.items())


def test_totals_are_restated_by_late_and_corrected_versions(spark):
    schema = "stg_id long, transaction_id long, transaction_date date, country_code string, sale_price_local double, commission_pct double, landed_at timestamp_ntz"

    def line(n, t, on, country, price, landed, pct=2.0):
        return n, t, day(on) if on else None, country, price, pct, dt.datetime.fromisoformat(landed)

    lines = spark.createDataFrame([
        line(1, 1, "2024-01-05", "EG", 100.0, "2024-01-06"), line(2, 1, "2024-01-05", "EG", 100.0, "2024-01-06"),
        line(3, 2, "2024-01-07", "EG", 50.1, "2024-03-01"), line(4, 1, "2024-02-05", "EG", 120.0, "2024-04-30T23:59:59"),
        line(5, 3, "2024-01-08", None, 10.0, "2024-04-01"), line(6, 2, "2024-01-07", "EG", -1.0, "2024-05-01"),
        line(7, 4, None, "EG", 10.0, "2024-06-01"), line(8, 2, "2024-01-07", "EG", 60.0, "2024-05-02", None)], schema)
    found = {tuple(r) for r in market.monthly_totals_as_known(lines).collect()}
    assert found == {("2024-01", "EG", "2024-01", 1, 100.0, 100.0), ("2024-01", "EG", "2024-02", 1, 100.0, 0.0),
                     ("2024-01", "EG", "2024-03", 2, 150.1, 50.1), ("2024-01", "EG", "2024-04", 1, 50.1, -100.0),
                     ("2024-02", "EG", "2024-04", 1, 120.0, 120.0), ("2024-01", None, "2024-04", 1, 10.0, 10.0)}
    assert market.monthly_totals_as_known(lines.limit(0)).count() == 0


def test_share_without_a_deal_counts_open_listings(spark):
    listed = properties(spark, (1, "EG", "Villa", day("2024-01-01")), (2, "EG", "Villa", day("2024-01-01")),
                        (3, "EG", "Villa", day("2024-01-02")), (4, "EG", "Villa", day("2024-01-29")),
                        (5, None, "Villa", day("2024-01-11")), (6, "EG", "Villa", day("1900-01-01")), (7, "EG", "Villa", day("2024-02-01")))
    sold = deals(spark, (1, 1, 20240111, 5), (1, 2, 20240109, -5), (2, 3, 20231231, 5), (2, 4, 20240121, 5), (5, 5, 20240111, 5),
                 (6, 6, 20240131, 5))
    found = [tuple(r) for r in market.unsold_share_curve(sold, listed).orderBy("country_code", "day").collect()]
    # Day 8: one of the three that lasted as long closes (property 4 is only two days old); day 20: one of the two left.
    assert [r[:5] for r in found] == [(None, "Villa", 0, 1, 1), ("EG", "Villa", 8, 3, 1), ("EG", "Villa", 20, 2, 1)]
    assert [r[5] for r in found] == pytest.approx([0, 2 / 3, 1 / 3])


def test_comparables_are_the_latest_sales_of_the_cell_without_the_listing_itself(spark):
    stock = spark.createDataFrame(
        [(p, "EG", "Cairo", "Villa", None, 100.0 + p, "Available" if p < 3 else "Sold") for p in range(1, 9)]
        + [(9, "EG", "Cairo", "Villa", None, 110.0, "Available"), (10, "EG", "Cairo", "Villa", 2, 105.0, "Available")],
        "property_id long, country_code string, city string, property_type string, bedrooms short, size_sqm double, status string")
    sold = deals(spark, *[(p, p, 20240100 + p, 10 * p) for p in range(2, 9)], (3, 20, 20240209, 7), (2, 21, 20240301, 8), (9, 22, 20240302, 1),
                 (4, 23, 20240401, -1))
    found = {(r.property_id, r.rank): (r.comparable_property_id, r.transaction_id, str(r.sale_date), r.sale_price_local)
             for r in market.comparable_sales(stock, sold).collect()}
    latest = [(2, 21, "2024-03-01", 8.0), (3, 20, "2024-02-09", 7.0), (8, 8, "2024-01-08", 80.0), (7, 7, "2024-01-07", 70.0),
              (6, 6, "2024-01-06", 60.0), (5, 5, "2024-01-05", 50.0)]
    assert found == {(1, n + 1): s for n, s in enumerate(latest[:5])} | {(2, n + 1): s for n, s in enumerate(latest[1:])}


def test_supply_counts_open_spans_at_month_ends(spark):
    known = properties(spark, (1, "EG", "Villa", None), (2, "EG", "Villa", None), (3, "EG", None, None))
    stamp = dt.datetime.fromisoformat
    status = spark.createDataFrame([
        (1, 1, "Available", stamp("2026-08-05"), stamp("2026-11-02")), (1, 2, "Sold", stamp("2026-11-02"), None),
        (2, 1, "Available", stamp("2026-09-10"), None), (3, 1, "Available", stamp("2026-12-01"), stamp("2026-12-09")),
        (3, 2, "Sold", stamp("2026-12-09"), None)], "property_id long, version int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    sold = deals(spark, (2, 1, 20260909, 1), (2, 2, 20261130, -1), (1, 3, 20261101, 1), (3, 4, 20200131, 1))
    found = {tuple(r) for r in market.months_of_supply(sold, known, status).collect()}
    assert found == {("EG", "Villa", "2026-08", 1, 0, None), ("EG", "Villa", "2026-09", 2, 1, 2.0), ("EG", "Villa", "2026-10", 2, 0, None),
                     ("EG", "Villa", "2026-11", 0, 2, 0.0), ("EG", None, "2020-01", 0, 1, 0.0)}


def test_calendar_has_every_day_and_rolling_totals(spark):
    listed = properties(spark, (1, "EG", "Villa", day("2020-01-01")), (2, "EG", "Villa", day("2020-01-28")), (3, "EG", "Villa", day("1900-01-01")))
    rows = market.daily_market_calendar(dimensions.build_dim_date(spark), listed, deals(spark, (1, 1, 20200229, 1), (1, 2, 20200229, 1))).collect()
    days = {r.date_key: r for r in rows}
    assert len(rows) == len(days) == 2557
    assert [days[d].new_listings_28d for d in (20200101, 20200128, 20200129, 20200224, 20200225)] == [1, 2, 1, 1, 0]
    assert [days[d].deals_28d for d in (20200228, 20200229, 20200327, 20200328)] == [0, 2, 2, 0] and days[20200229].deals == 2
    # Weeks start on Sunday, and 1 January (a Wednesday in 2020, a Friday in 2021) is in week 1.
    assert [days[d].week_of_year for d in (20200101, 20200104, 20200105, 20201231, 20210101, 20210102, 20210103)] == [1, 1, 2, 53, 1, 1, 2]
