"""Named queries over a feed folder: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the landed feed tables (listing_feed, deal_feed,
agent_lines, rate_feed, currency_ref).  Queries over staging or warehouse
tables read the warehouse built from that folder; it is loaded once by
the daily refresh and then shared (see ``warehouse_for``).  Load-job
queries run their job and return the load-log rows it appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow import schemas
from propflow.plans import checks, dimensions, facts, market, marts, reports, staging
from propflow.plans.warehouse import (
    LoadFailed, Warehouse, daily_refresh as _daily_refresh, dimension_for, load_staging as _load_staging,
    load_warehouse as _load_warehouse, warehouse_for,
)
from propflow.session import tune_session
from propflow.sources.feeds import read_feed


def _wh(spark: SparkSession, source_dir: str, need: str = "warehouse") -> Warehouse:
    return warehouse_for(spark, source_dir, need)


# ---------------------------------------------------------------- staging


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing file line, unchanged, numbered in arrival order."""
    return _wh(spark, source_dir, "staging").table("stg_listings").select(
        *schemas.STG_LISTINGS.names[:-2])


def stage_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction file line, unchanged, numbered in arrival order."""
    return _wh(spark, source_dir, "staging").table("stg_transactions").select(
        *schemas.STG_TRANSACTIONS.names[:-2])


def stage_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-formed agent lines split into ten string fields."""
    return _wh(spark, source_dir, "staging").table("stg_agents").select(
        *schemas.STG_AGENTS.names[:-2])


def agent_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent lines whose field count is not ten."""
    return _wh(spark, source_dir, "staging").table("stg_agent_quarantine")


def stage_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One staged row per exchange-rate fetch and currency."""
    return _wh(spark, source_dir, "staging").table("stg_currency")


def field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and widths of every raw business column."""
    tune_session(spark)
    return staging.field_profile(read_feed(spark, source_dir, "listing_feed"),
                                 read_feed(spark, source_dir, "deal_feed"))


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the files-to-staging refresh; returns the load-log rows it appended."""
    wh = Warehouse(spark, _root(spark, source_dir))
    ids, _ = _load_staging(spark, source_dir, wh)
    return wh.log.rows(ids)


def _root(spark: SparkSession, source_dir: str) -> str:
    from propflow.plans.warehouse import warehouse_root
    return warehouse_root(spark, source_dir)


# ------------------------------------------------------------- dimensions


def build_dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """The property dimension from each property's first staged line."""
    return dimension_for(spark, source_dir, "dim_property").table("dim_property").select(*schemas.DIM_PROPERTY_COLUMNS)


def property_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged listing lines the property dimension does not use, with the reason."""
    lines = _wh(spark, source_dir, "staging").table("stg_listings")
    return dimensions.property_rejects(dimensions.tag_listing_lines(lines))


def build_dim_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The agent dimension: distinct raw agent rows, cleaned."""
    return dimension_for(spark, source_dir, "dim_agent").table("dim_agent").select(*schemas.DIM_AGENT_COLUMNS)


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension: distinct city and country pairs."""
    return dimension_for(spark, source_dir, "dim_location").table("dim_location").select(*schemas.DIM_LOCATION_COLUMNS)


def build_dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """One USD rate per currency and effective date."""
    return dimension_for(spark, source_dir, "dim_currency").table("dim_currency").select(*schemas.DIM_CURRENCY_COLUMNS)


def rate_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of calendar days on which a currency has no usable rate."""
    wh = dimension_for(spark, source_dir, "dim_currency")
    return dimensions.rate_gaps(wh.table("dim_currency"), read_feed(spark, source_dir, "currency_ref"))


# ------------------------------------------------------------------- fact


def clean_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed and cleaned staged transaction lines."""
    return facts.clean_deals(_wh(spark, source_dir, "staging").table("stg_transactions"))


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact as loaded (before currency conversion)."""
    fact = _wh(spark, source_dir).fact()
    unconverted = {"currency_key": F.lit(None).cast("long"),
                   "sale_price_usd": F.lit(None).cast("double"),
                   "price_per_sqm_usd": F.lit(None).cast("double")}
    return fact.select(*[unconverted[c].alias(c) if c in unconverted else F.col(c)
                         for c in schemas.FACT_COLUMNS])


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transaction lines the fact does not load, with the first failed check."""
    return _wh(spark, source_dir).table("fact_rejects")


def convert_fact_to_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's currency key and USD prices."""
    return _wh(spark, source_dir).fact().select("fact_id", "currency_key", "sale_price_usd",
                                                "price_per_sqm_usd")


def upsert_fact_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fact row per transaction: its latest-arriving loaded version."""
    merged = facts.latest_versions(_wh(spark, source_dir).fact())
    unconverted = {"currency_key": F.lit(None).cast("long"),
                   "sale_price_usd": F.lit(None).cast("double"),
                   "price_per_sqm_usd": F.lit(None).cast("double")}
    return merged.select(*[unconverted[c].alias(c) if c in unconverted else F.col(c)
                           for c in schemas.FACT_COLUMNS])


def check_warehouse_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key and foreign-key checks of the warehouse, or of a fact that failed them."""
    try:
        wh = _wh(spark, source_dir)
    except LoadFailed:
        store = Warehouse(spark, _root(spark, source_dir)).store
        if not store.exists("key_checks") or store.read("key_checks").filter("violations > 0").isEmpty():
            raise  # the load failed for another reason
        return store.read("key_checks")
    return checks.check_warehouse_keys(
        wh.table("dim_date"), wh.table("dim_property"), wh.table("dim_agent"),
        wh.table("dim_location"), wh.table("dim_currency"), wh.fact())


def target_schema_misfits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse values that the declared target columns can't hold: too long, or missing where required."""
    wh = _wh(spark, source_dir)
    return reduce(DataFrame.unionByName, (checks.schema_misfits(wh.table(name), name) for name in schemas.TARGET_WIDTHS))


def reconcile_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged = loaded + rejected, per flow."""
    wh = _wh(spark, source_dir)
    lines = read_feed(spark, source_dir, "agent_lines")
    return (checks.reconcile("listings", wh.table("stg_listings"), wh.table("dim_property"),
                             wh.table("property_rejects"))
            .unionByName(checks.reconcile("deals", wh.table("stg_transactions"), wh.fact(),
                                          wh.table("fact_rejects")))
            .unionByName(checks.reconcile("agent_lines", staging.agent_data_lines(lines),
                                          wh.table("stg_agents"), wh.table("stg_agent_quarantine"))))


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the staging-to-warehouse load; returns the load-log rows it appended."""
    wh = _wh(spark, source_dir, "staging")
    ids, _, _ = _load_warehouse(spark, source_dir, wh)
    return wh.log.rows(ids)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run staging, warehouse and marts; returns the load-log rows appended."""
    wh = Warehouse(spark, _root(spark, source_dir))
    ids, _ = _daily_refresh(spark, source_dir, wh)
    return wh.log.rows(ids)


# ------------------------------------------------------------------ marts


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and rentals per city, country, region and transaction type."""
    return marts.mart(spark, _wh(spark, source_dir).store, "sales_by_location")


def sales_by_property_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals per property type, country and transaction type."""
    return marts.mart(spark, _wh(spark, source_dir).store, "sales_by_property_type")


def agent_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per agent: deals, value, commission, rate and time on market."""
    return marts.mart(spark, _wh(spark, source_dir).store, "agent_performance")


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deal statistics per country, region and transaction type."""
    return marts.mart(spark, _wh(spark, source_dir).store, "monthly_trends")


def buyer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals by buyer nationality, payment method, location and property type."""
    return marts.mart(spark, _wh(spark, source_dir).store, "buyer_analysis")


def full_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per fact for dashboards."""
    return marts.mart(spark, _wh(spark, source_dir).store, "full_dashboard")


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the six marts as catalog views; one row per view with its row count."""
    return marts.publish_marts(spark, _wh(spark, source_dir).store)


# ---------------------------------------------------------------- reports


def _fact_dims(spark: SparkSession, source_dir: str):
    wh = _wh(spark, source_dir)
    return wh, wh.fact()


def city_price_per_sqm_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sale price per square metre per city, local currency."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.city_price_per_sqm_monthly(fact, wh.table("dim_location"))


def median_price_per_sqm_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median sale price per square metre per city and property type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.median_price_per_sqm_by_city(fact, wh.table("dim_location"), wh.table("dim_property"))


def approx_median_price_per_sqm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median sale price per square metre per city and property type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.approx_median_price_per_sqm(fact, wh.table("dim_location"), wh.table("dim_property"))


def sale_to_list_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale price over asking price per country, property type and year."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.sale_to_list_ratio(fact, facts.first_listing_lines(wh.table("stg_listings"), values=["list_price"]),
                                      wh.table("dim_property"))


def days_on_market_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of time on market per transaction type."""
    return reports.days_on_market_buckets(_wh(spark, source_dir).fact())


def top_agents_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten agents by commission per country and year."""
    return reports.top_agents_by_country_year(_wh(spark, source_dir).fact())


def agent_running_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and cumulative commission per agent."""
    return reports.agent_running_commission(_wh(spark, source_dir).fact())


def yoy_growth_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year growth of deal value per country and transaction type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.yoy_growth_by_country(fact, wh.table("dim_location"))


def payment_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of deals and value by payment method within each country."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.payment_method_share(fact, wh.table("dim_location"))


def buyer_nationality_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of deals by buyer nationality within each country."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.buyer_nationality_share(fact, wh.table("dim_location"))


def property_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal activity and turnover rank per property."""
    return reports.property_turnover(_wh(spark, source_dir).fact())


def agent_hire_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Productivity of agents grouped by hire year."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.agent_hire_cohorts(wh.table("dim_agent"), fact)


def dashboard_slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal totals by region, year and property type with every subtotal."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.dashboard_slicer_cube(fact, wh.table("dim_location"), wh.table("dim_date"),
                                         wh.table("dim_property"))


def usd_sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deal value in US dollars per country and transaction type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.usd_sales_by_country_month(fact, wh.table("dim_date"))


def commission_mismatch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded deals whose commission does not match price times rate."""
    return reports.commission_mismatch_audit(_wh(spark, source_dir).fact())


def duplicate_listing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties whose listing lines repeat, and how many versions differ."""
    return reports.duplicate_listing_lines(_wh(spark, source_dir, "staging").table("stg_listings"))


def conflicting_agent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents with several dimension rows and the fields that disagree."""
    return reports.conflicting_agent_rows(dimension_for(spark, source_dir, "dim_agent").table("dim_agent"))


def country_mismatch_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction lines whose country differs from the listing's."""
    wh = _wh(spark, source_dir, "staging")
    return reports.country_mismatch_deals(facts.clean_deals(wh.table("stg_transactions")),
                                          facts.first_listing_lines(wh.table("stg_listings"), values=["listing_country"]))


def sales_before_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded deals dated before their property's listing date."""
    return reports.sales_before_listing(_wh(spark, source_dir).fact())


def resent_deal_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions delivered more than once."""
    return reports.resent_deal_versions(read_feed(spark, source_dir, "deal_feed"),
                                        _wh(spark, source_dir).fact())


def price_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales far outside the usual price per square metre of their segment."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.price_outlier_flags(fact, wh.table("dim_property"))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late transaction lines land after the deal date."""
    stg = _wh(spark, source_dir, "staging").table("stg_transactions")
    return reports.late_arrivals_report(facts.clean_deals(stg), stg.select("stg_id", "landed_at"))


def unmapped_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category values left outside the canonical lists after cleaning."""
    wh = _wh(spark, source_dir)
    return reports.unmapped_category_values(wh.table("dim_property"),
                                            facts.clean_deals(wh.table("stg_transactions")))


def approx_distinct_properties_per_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct properties per agent and year."""
    return reports.approx_distinct_properties_per_agent(_wh(spark, source_dir).fact())


def rental_yield_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross rental yield per city and property type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.rental_yield_by_city(fact, wh.table("dim_location"), wh.table("dim_property"))


# -------------------------------------------------------------- histories


def amenity_price_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much more per square metre properties with an amenity sell for, per country and type."""
    wh, fact = _fact_dims(spark, source_dir)
    return reports.amenity_price_premium(facts.latest_versions(fact), wh.table("dim_property"))


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected listing and deal lines per reason, landing month and country."""
    wh = _wh(spark, source_dir)
    return (reports.reject_summary(wh.table("property_rejects"), wh.table("stg_listings"), "listings")
            .unionByName(reports.reject_summary(wh.table("fact_rejects"), wh.table("stg_transactions"),
                                                "deals")))


def agent_commission_rate_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean commission rate per agent and year, and its change from the previous year."""
    return reports.agent_commission_rate_drift(_wh(spark, source_dir).fact())


def listing_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Properties whose asking price changed between their listing lines."""
    return reports.listing_price_changes(_wh(spark, source_dir, "staging").table("stg_listings"))


# ----------------------------------------------------------------- market


def _latest_deals(wh: Warehouse) -> DataFrame:
    return facts.latest_versions(wh.fact())


def repeat_sales_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly price index per country from properties sold more than once."""
    wh = _wh(spark, source_dir)
    return market.repeat_sales_index(_latest_deals(wh), wh.table("dim_property"))


def monthly_totals_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each deal month's totals as known at every later month end."""
    lines = _wh(spark, source_dir, "staging").table("stg_transactions")
    return market.monthly_totals_as_known(facts.clean_deals(lines, "landed_at"))


def unsold_share_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of listed properties still without a deal after each number of days."""
    wh = _wh(spark, source_dir)
    return market.unsold_share_curve(_latest_deals(wh), wh.table("dim_property"))


def daily_market_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full calendar with each day's new listings and deals and their four-week totals."""
    wh = _wh(spark, source_dir)
    return market.daily_market_calendar(wh.table("dim_date"), wh.table("dim_property"), _latest_deals(wh))
