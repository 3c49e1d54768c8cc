"""The load jobs end to end on a tiny invented feed folder, and their invariants."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from propflow import queries as Q
from propflow import schemas
from propflow.plans.warehouse import LoadFailed, Warehouse, daily_refresh, load_staging, load_warehouse

T0 = dt.datetime(2024, 1, 2, 3, 0, 0)
T1 = dt.datetime(2024, 1, 3, 3, 0, 0)


def listing(pid, ptype="Apartment", city="Dubai", cc="UAE", size="100", date="2024-01-01",
            status="Available", file="listings_20240102_000.csv", line=2, landed=T0, price="500000"):
    return (pid, ptype, city, cc, "AED", price, size, "2", "1", "3", "2010", "Pool|Gym", date, status,
            "1", file, line, landed)


def deal(tid, pid, agent="1", ttype="Sale", price="400000", pct="2", amount="8000", date="2024-01-20",
         nat="Emirati", pay="Cash", cc="UAE", file="transactions_20240103_000.csv", line=2, landed=T1):
    return (tid, pid, agent, ttype, price, "AED", pct, amount, date, nat, pay, cc, file, line, landed)


AGENT_HEADER = "agent_id|agent_name|agency|specialization|country|phone|email|hire_date|active|experience_years"


def write_feeds(spark, listings, deals, agent_lines):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(listings, schemas.LISTING_FEED).write.parquet(f"{folder}/listing_feed.parquet")
    spark.createDataFrame(deals, schemas.DEAL_FEED).write.parquet(f"{folder}/deal_feed.parquet")
    spark.createDataFrame(agent_lines, schemas.AGENT_LINES).write.parquet(f"{folder}/agent_lines.parquet")
    spark.createDataFrame(
        [("USD", "2024-01-01", {"USD": 1.0, "AED": 3.6725}, T0, "rates_202401.jsonl"),
         ("usd", "2024-01-15", {"AED": 3.5, "EGP": 0.0}, T0, "rates_202401.jsonl")],
        schemas.RATE_FEED).write.parquet(f"{folder}/rate_feed.parquet")
    spark.createDataFrame(
        [("AED", "UAE Dirham", "UAE", "United Arab Emirates"), ("USD", "US Dollar", "US", "United States"),
         ("EUR", "Euro", None, None)], schemas.CURRENCY_REF).write.parquet(f"{folder}/currency_ref.parquet")
    return folder


@pytest.fixture(scope="module")
def tiny(spark):
    # Invented feed lines covering the dirt the rules must handle.
    listings = [
        listing("1001"),
        listing("1001", status="SOLD", line=3),                       # later copy: duplicate
        listing("1002", city=None, line=4),                           # invalid first line ...
        listing("1002", line=2, file="listings_20240103_000.csv", landed=T1),  # ... valid later copy
        listing("1003", ptype="Vlla", size="0", date="2024/01/01", line=5),
        listing("  ", line=6),                                        # blank id
        listing("1004", city="Dubai ", line=7),                       # trailing space: own location
    ]
    deals = [
        deal("5001", "1001"),
        deal("5002", "1002", line=3),                                 # property rejected: no_property
        deal("5003", "9999", line=4),                                 # orphan
        deal("5004", "1001", price="-5", line=5),                     # invalid
        deal("5005", "1003", cc=" UAE ", pay="INSTALMENT", line=6),   # padded country, zero size
        deal("5006", "1001", cc="US", line=7),                        # no_location
        deal("5007", None, line=8),                                   # missing_key
        deal("5001", "1001", price="410000", line=9),                 # re-sent with a new price
        deal("5008", "1004", date="2023-12-25", line=10),             # sold before listing
    ]
    agents = [
        ("agents_20240101_000.txt", 1, AGENT_HEADER, T0),
        ("agents_20240101_000.txt", 2, "1|Ana Test|Acme & Co|Luxury|UAE|N/A|ana@example.test|2019/05/01|yes|7\r", T0),
        ("agents_20240101_000.txt", 3, "", T0),
        ("agents_20240101_000.txt", 4, "2|Bo Test|Acme|Rental|UAE|+1|bo@example.test||0", T0),
        ("agents_20240101_000.txt", 5, " 1 |Ana Test|Acme & Co|Luxury|UAE|N/A|ana@example.test|2019/05/01|yes|7", T0),
    ]
    return write_feeds(spark, listings, deals, agents)


def test_staging_numbers_lines_in_arrival_order(spark, tiny):
    rows = Q.stage_listings(spark, tiny).orderBy("stg_id").collect()
    assert [r.stg_id for r in rows] == list(range(1, 8))
    assert rows[-1].property_id == "1002" and rows[-1].source_file == "listings_20240103_000.csv"
    assert rows[4].property_id == "  "
    agents = Q.stage_agents(spark, tiny).orderBy("stg_id").collect()
    assert [r.agent_id for r in agents] == ["1", " 1 "]
    assert agents[0].experience_years == "7"
    q = Q.agent_line_quarantine(spark, tiny).collect()
    assert [(r.line_no, r.field_count, r.reason) for r in q] == [(4, 9, "short_row")]


def test_property_dimension_and_rejects(spark, tiny):
    dim = {r.property_id: r for r in Q.build_dim_property(spark, tiny).collect()}
    assert sorted(dim) == [1001, 1003, 1004]
    assert [dim[p].property_key for p in (1001, 1003, 1004)] == [1, 2, 3]
    assert dim[1001].status == "Available"
    assert dim[1003].property_type == "Villa" and dim[1003].listing_date == dt.date(2024, 1, 1)
    rej = {r.stg_id: r.reject_reason for r in Q.property_rejects(spark, tiny).collect()}
    assert sorted(rej.values()) == ["duplicate", "duplicate", "missing_city", "missing_id"]


def test_agent_dimension_keeps_distinct_raw_rows(spark, tiny):
    rows = Q.build_dim_agent(spark, tiny).orderBy("agent_key").collect()
    assert [(r.agent_key, r.agent_id) for r in rows] == [(1, 1), (2, 1)]
    assert rows[0].phone == "" and rows[0].active is True and rows[0].hire_date == dt.date(2019, 5, 1)


def test_fact_and_rejects(spark, tiny):
    fact_rows = Q.build_fact_sales(spark, tiny).collect()
    fact = {r.transaction_id: r for r in fact_rows}
    rejected = {r.transaction_id: r.reject_reason for r in Q.fact_rejects(spark, tiny).collect()}
    assert rejected == {5002: "no_property", 5003: "orphan", 5004: "invalid", 5006: "no_location",
                        5007: "missing_key"}
    assert sorted(r.fact_id for r in fact_rows) == [1, 2, 3, 4]
    assert fact[5005].payment_method == "Installment" and fact[5005].price_per_sqm_local == 0.0
    assert fact[5008].days_on_market == -7
    assert fact[5001].price_per_sqm_local in (4000.0, 4100.0)
    latest = {r.transaction_id: r for r in Q.upsert_fact_latest_version(spark, tiny).collect()}
    assert latest[5001].sale_price_local == 410000.0 and latest[5001].fact_id == 1


def test_usd_conversion_uses_latest_rate_on_or_before(spark, tiny):
    wh_fact = Q.convert_fact_to_usd(spark, tiny).collect()
    by_id = {r.fact_id: r for r in wh_fact}
    assert [by_id[i].currency_key is not None for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert by_id[1].sale_price_usd == pytest.approx(400000 / 3.5)
    assert by_id[4].sale_price_usd is None and by_id[4].price_per_sqm_usd is None


def test_reconcile_and_key_checks(spark, tiny):
    assert all(r.balanced for r in Q.reconcile_loads(spark, tiny).collect())
    assert all(r.violations == 0 for r in Q.check_warehouse_keys(spark, tiny).collect())


def test_long_field_fails_staging_and_keeps_previous_table(spark, tiny):
    folder = write_feeds(spark, [listing("1001", city="x" * 51)], [deal("1", "1001")],
                         [("agents_1_000.txt", 1, AGENT_HEADER, T0)])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    ids, ok = load_staging(spark, folder, wh)
    assert not ok
    log = {(r.table_name, r.status) for r in wh.log.rows(ids).collect()}
    assert ("stg_listings", "FAILED") in log and ("stg_transactions", "SUCCESS") in log
    assert wh.table("stg_listings").count() == 0


def test_unknown_agent_fails_the_fact_and_stops(spark, tiny):
    folder = write_feeds(spark, [listing("1001")], [deal("1", "1001", agent="77")],
                         [("agents_1_000.txt", 1, AGENT_HEADER, T0),
                          ("agents_1_000.txt", 2, "1|A|B|C|UAE|1|e|2020-01-01|Y|1", T0)])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    load_staging(spark, folder, wh)
    ids, ok, err = load_warehouse(spark, folder, wh)
    assert not ok and "fact_sales" in err
    statuses = [(r.table_name, r.status) for r in wh.log.rows(ids).collect()]
    assert statuses[-1] == ("fact_sales", "FAILED")
    assert wh.table("fact_sales").count() == 0  # still the empty table made at the start


def test_daily_refresh_twice_gives_the_same_tables(spark, tiny):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    _, ok = daily_refresh(spark, tiny, wh)
    first = {t: sorted(map(tuple, wh.table(t).drop("dwh_insert_date", "dwh_update_date", "load_date")
                           .collect()), key=str)
             for t in ["dim_property", "dim_agent", "dim_location", "property_rejects"]}
    ids, ok2 = daily_refresh(spark, tiny, wh)
    assert ok and ok2
    for t, rows in first.items():
        again = sorted(map(tuple, wh.table(t).drop("dwh_insert_date", "dwh_update_date", "load_date")
                           .collect()), key=str)
        assert again == rows, t
    final = wh.log.rows(ids).collect()[-1]
    assert (final.package_name, final.table_name, final.status) == ("daily_refresh", "all", "SUCCESS")


def test_marts_add_up_to_the_fact(spark, sf001):
    n = Q.build_fact_sales(spark, sf001).count()
    for name in ["sales_by_location", "sales_by_property_type", "monthly_trends"]:
        total = getattr(Q, name)(spark, sf001).agg(F.sum("total_transactions")).first()[0]
        assert total == n, name
    cube = Q.dashboard_slicer_cube(spark, sf001)
    per_set = cube.groupBy("grouping_id").agg(F.sum("total_transactions").alias("t")).collect()
    assert len(per_set) == 8 and all(r.t == n for r in per_set)


def test_queries_on_odd_tables_fail_only_where_the_rules_say(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert Q.stage_listings(spark, odd).count() == spark.read.parquet(f"{odd}/listing_feed.parquet").count()
    with pytest.raises(LoadFailed):
        Q.build_fact_sales(spark, odd)


def test_without_dedupe_a_deal_matches_every_listing_line(spark, tiny):
    from propflow.plans import facts
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    load_staging(spark, tiny, wh)
    load_warehouse(spark, tiny, wh)
    tagged = facts.tag_deals(wh.table("stg_transactions"), wh.table("stg_listings"),
                             wh.table("dim_property"), wh.table("dim_location"), dedupe=False)
    loaded = tagged.filter(F.col("reject_reason").isNull())
    # property 1001 has two listing lines, so each of its two loaded deals counts twice
    assert loaded.filter(F.col("property_id") == 1001).count() == 4


def test_table_append_keeps_earlier_parts(spark):
    from propflow.sources.tables import Store
    store = Store(spark, tempfile.mkdtemp(prefix="run-"))
    store.replace("t", spark.range(2))
    store.append("t", spark.range(3))
    assert store.read("t").count() == 5
    store.ensure_empty("t", "id long", recreate=True)
    assert store.read("t").count() == 0


def test_only_one_trailing_carriage_return_is_removed(spark):
    from propflow.plans.staging import split_agent_lines
    lines = spark.createDataFrame(
        [("a.txt", 2, "1|x\r\r", T0), ("a.txt", 3, "\r", T0), ("a.txt", 4, "2|y\r", T0)],
        schemas.AGENT_LINES)
    got = sorted((r.line_no, r.text) for r in split_agent_lines(lines).collect())
    assert got == [(2, "1|x\r"), (4, "2|y")]


def test_a_dimension_loads_without_the_others(spark, sf0001, monkeypatch, tmp_path):
    """A failure in the property dimension doesn't stop queries that only need agents."""
    from propflow import queries
    from propflow.plans import dimensions, warehouse

    def fail(*_):
        raise ValueError("made to fail by the test")

    monkeypatch.setattr(dimensions, "build_dim_property", fail)
    monkeypatch.setattr(warehouse, "warehouse_root", lambda *_: str(tmp_path))
    with pytest.raises(warehouse.LoadFailed):
        queries.build_dim_property(spark, sf0001)
    assert queries.build_dim_agent(spark, sf0001).count() > 0
    assert queries.build_dim_currency(spark, sf0001).count() > 0
