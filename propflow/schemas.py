"""Declared schemas of the feeds, staging tables and warehouse tables.

Schemas are never inferred: every business column of a feed is a string so
that dirty values survive staging, and gets its type on the way into the
warehouse.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
SH, B, DT, TS = T.ShortType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()

LISTING_COLUMNS = [
    "property_id", "property_type", "city", "country_code", "currency_code",
    "price_local", "size_sqm", "bedrooms", "bathrooms", "floor_number",
    "year_built", "amenities", "listing_date", "status", "agent_id",
]
DEAL_COLUMNS = [
    "transaction_id", "property_id", "agent_id", "transaction_type",
    "sale_price_local", "currency_code", "commission_pct", "commission_amount",
    "transaction_date", "buyer_nationality", "payment_method", "country_code",
]
AGENT_COLUMNS = [
    "agent_id", "agent_name", "agency", "specialization", "country", "phone",
    "email", "hire_date", "active", "experience_years",
]
LINEAGE = [("source_file", S), ("line_no", L), ("landed_at", TS)]


def struct(fields, nullable=True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


LISTING_FEED = struct([(c, S) for c in LISTING_COLUMNS] + LINEAGE)
DEAL_FEED = struct([(c, S) for c in DEAL_COLUMNS] + LINEAGE)
AGENT_LINES = struct([("source_file", S), ("line_no", L), ("line", S), ("landed_at", TS)])
RATE_FEED = struct([("base", S), ("date", S), ("rates", T.MapType(S, D)),
                    ("fetched_at", TS), ("source_file", S)])
CURRENCY_REF = struct([("currency_code", S), ("currency_name", S),
                       ("country_code", S), ("country_name", S)])

FEEDS = {
    "listing_feed": LISTING_FEED,
    "deal_feed": DEAL_FEED,
    "agent_lines": AGENT_LINES,
    "rate_feed": RATE_FEED,
    "currency_ref": CURRENCY_REF,
}

STAGE_TAIL = [("load_date", TS), ("source_file", S)]
# Staged tables also keep the feed line's position and landing time.
STAGE_LINEAGE = [("line_no", L), ("landed_at", TS)]
STG_LISTINGS = struct([("stg_id", L)] + [(c, S) for c in LISTING_COLUMNS] + STAGE_TAIL + STAGE_LINEAGE)
STG_TRANSACTIONS = struct([("stg_id", L)] + [(c, S) for c in DEAL_COLUMNS] + STAGE_TAIL + STAGE_LINEAGE)
STG_AGENTS = struct([("stg_id", L)] + [(c, S) for c in AGENT_COLUMNS] + STAGE_TAIL + STAGE_LINEAGE)
STG_AGENT_QUARANTINE = struct([("source_file", S), ("line_no", L), ("line", S), ("field_count", I),
                               ("reason", S)])
STG_CURRENCY = struct([("base_currency", S), ("target_currency", S), ("rate_to_base", D),
                       ("fetch_date", DT), ("fetched_at", TS), ("source_file", S)])

LOAD_LOG = struct([
    ("log_id", L), ("package_name", S), ("table_name", S), ("run_start", TS),
    ("run_end", TS), ("rows_loaded", L), ("status", S), ("error_message", S),
])

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "day_of_week", "day_name", "day_of_month", "day_of_year",
    "week_of_year", "month_number", "month_name", "quarter_number", "quarter_name",
    "year_number", "is_weekend", "is_weekday",
]
DIM_PROPERTY_COLUMNS = [
    "property_key", "property_id", "property_type", "city", "country_code", "size_sqm",
    "bedrooms", "bathrooms", "floor_number", "year_built", "amenities", "listing_date",
    "status", "dwh_insert_date", "dwh_update_date", "is_active",
]
DIM_AGENT_COLUMNS = [
    "agent_key", "agent_id", "agent_name", "agency", "specialization", "country", "phone",
    "email", "hire_date", "active", "experience_years", "dwh_insert_date", "dwh_update_date",
]
DIM_LOCATION_COLUMNS = ["location_key", "city", "country_code", "country_name", "region",
                        "dwh_insert_date"]
DIM_CURRENCY_COLUMNS = ["currency_key", "currency_code", "currency_name", "country_name",
                        "rate_to_usd", "effective_date", "dwh_insert_date"]
FACT_COLUMNS = [
    "fact_id", "property_key", "agent_key", "date_key", "listing_date_key", "currency_key",
    "location_key", "property_id", "transaction_id", "agent_id", "sale_price_local",
    "sale_price_usd", "commission_pct", "commission_amount", "days_on_market", "size_sqm",
    "price_per_sqm_local", "price_per_sqm_usd", "transaction_type", "payment_method",
    "buyer_nationality", "country_code", "currency_code", "dwh_insert_date",
]


def _table(fields) -> T.StructType:
    """Fields as (name, type, nullable)."""
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


DIM_PROPERTY = _table([
    ("property_key", L, False), ("property_id", L, False), ("property_type", S, False),
    ("city", S, False), ("country_code", S, False), ("size_sqm", D, True), ("bedrooms", SH, True),
    ("bathrooms", SH, True), ("floor_number", SH, True), ("year_built", SH, True),
    ("amenities", S, True), ("listing_date", DT, True), ("status", S, True),
    ("dwh_insert_date", TS, True), ("dwh_update_date", TS, True), ("is_active", B, True),
])
DIM_AGENT = _table([
    ("agent_key", L, False), ("agent_id", L, False), ("agent_name", S, False), ("agency", S, True),
    ("specialization", S, True), ("country", S, True), ("phone", S, True), ("email", S, True),
    ("hire_date", DT, True), ("active", B, False), ("experience_years", SH, True),
    ("dwh_insert_date", TS, True), ("dwh_update_date", TS, True),
])
DIM_LOCATION = _table([
    ("location_key", L, False), ("city", S, False), ("country_code", S, False),
    ("country_name", S, True), ("region", S, True), ("dwh_insert_date", TS, True),
])
DIM_CURRENCY = _table([
    ("currency_key", L, False), ("currency_code", S, False), ("currency_name", S, True),
    ("country_name", S, True), ("rate_to_usd", D, False), ("effective_date", DT, False),
    ("dwh_insert_date", TS, True),
])

#: Greatest lengths, in characters, that the warehouse's text columns are declared with.
TARGET_WIDTHS = {
    "dim_property": {"property_type": 50, "city": 100, "country_code": 2, "amenities": 500, "status": 30},
    "dim_agent": {"agent_name": 200, "agency": 200, "specialization": 100, "country": 2, "phone": 50, "email": 200},
    "dim_location": {"city": 100, "country_code": 2, "country_name": 100, "region": 100},
    "dim_currency": {"currency_code": 3, "currency_name": 100, "country_name": 100},
    "fact_sales": {"transaction_type": 20, "payment_method": 50, "buyer_nationality": 100, "country_code": 2, "currency_code": 3},
}
#: Columns that are declared as required, beyond those that a load enforces.
TARGET_REQUIRED = {"dim_property": ["country_code"], "fact_sales": ["currency_key"]}
