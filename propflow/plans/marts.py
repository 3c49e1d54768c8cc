"""The six reporting marts, published as lasting catalog views.

Each mart is a star join of the fact to one to four dimensions followed by a grouped aggregate
(or, for the dashboard, a wide select).  A view names the exact table versions it reads, and the
warehouse load renews all six with every new fact.  So a load that stops halfway never mixes new
dimensions with an old fact, and every session that shares the catalog sees the same rows.

Small dimensions are broadcast by Spark's own size check; adaptive execution splits properties
that hold a large share of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DAYS = "CAST(sum(f.days_on_market) div nullif(count(f.days_on_market), 0) AS int) AS avg_days_on_market"

# The tables stand in braces; publishing fills in the folders of their current versions.
MARTS = {
    "sales_by_location": f"""
SELECT l.city, l.country_name, l.region, f.transaction_type, count(*) AS total_transactions,
       avg(f.sale_price_local) AS avg_price, min(f.sale_price_local) AS min_price, max(f.sale_price_local) AS max_price,
       avg(f.size_sqm) AS avg_size_sqm, avg(f.price_per_sqm_local) AS avg_price_per_sqm, {_DAYS}
FROM {{fact_sales}} f JOIN {{dim_location}} l ON f.location_key = l.location_key
GROUP BY l.city, l.country_name, l.region, f.transaction_type""",
    "sales_by_property_type": f"""
SELECT p.property_type, l.country_name, f.transaction_type, count(*) AS total_transactions,
       avg(f.sale_price_local) AS avg_price, avg(f.size_sqm) AS avg_size_sqm,
       avg(f.price_per_sqm_local) AS avg_price_per_sqm, avg(CAST(p.bedrooms AS double)) AS avg_bedrooms, {_DAYS},
       sum(f.commission_amount) AS total_commission
FROM {{fact_sales}} f JOIN {{dim_property}} p ON f.property_key = p.property_key
JOIN {{dim_location}} l ON f.location_key = l.location_key
GROUP BY p.property_type, l.country_name, f.transaction_type""",
    "agent_performance": f"""
SELECT a.agent_id, a.agent_name, a.agency, a.specialization, a.country, a.experience_years, count(*) AS total_deals,
       sum(f.sale_price_local) AS total_sales_value, avg(f.sale_price_local) AS avg_deal_value,
       sum(f.commission_amount) AS total_commission_earned, avg(f.commission_pct) AS avg_commission_pct, {_DAYS},
       count_if(f.transaction_type = 'Sale') AS total_sales, count_if(f.transaction_type = 'Rent') AS total_rentals
FROM {{fact_sales}} f JOIN {{dim_agent}} a ON f.agent_key = a.agent_key
GROUP BY a.agent_id, a.agent_name, a.agency, a.specialization, a.country, a.experience_years""",
    "monthly_trends": f"""
SELECT d.year_number, d.month_number, d.month_name, d.quarter_name, l.country_name, l.region, f.transaction_type,
       count(*) AS total_transactions, avg(f.sale_price_local) AS avg_price, sum(f.sale_price_local) AS total_sales_value,
       sum(f.commission_amount) AS total_commission, {_DAYS}, avg(f.size_sqm) AS avg_size_sqm
FROM {{fact_sales}} f JOIN {{dim_date}} d ON f.date_key = d.date_key
JOIN {{dim_location}} l ON f.location_key = l.location_key
GROUP BY d.year_number, d.month_number, d.month_name, d.quarter_name, l.country_name, l.region, f.transaction_type""",
    "buyer_analysis": f"""
SELECT f.buyer_nationality, f.payment_method, l.country_name, l.region, p.property_type, f.transaction_type,
       count(*) AS total_transactions, avg(f.sale_price_local) AS avg_price, sum(f.sale_price_local) AS total_value, {_DAYS}
FROM {{fact_sales}} f JOIN {{dim_location}} l ON f.location_key = l.location_key
JOIN {{dim_property}} p ON f.property_key = p.property_key
WHERE trim(f.buyer_nationality) <> ''
GROUP BY f.buyer_nationality, f.payment_method, l.country_name, l.region, p.property_type, f.transaction_type""",
    "full_dashboard": """
SELECT f.fact_id, f.transaction_id, f.transaction_type, f.payment_method, f.buyer_nationality, p.property_id,
       p.property_type, p.bedrooms, p.bathrooms, p.size_sqm, p.year_built, p.status, l.city, l.country_code,
       l.country_name, l.region, a.agent_name, a.agency, a.specialization, d.full_date AS transaction_date,
       d.year_number, d.month_name, d.quarter_name, d.is_weekend, f.sale_price_local, f.commission_pct,
       f.commission_amount, f.days_on_market, f.price_per_sqm_local, f.currency_code
FROM {fact_sales} f JOIN {dim_property} p ON f.property_key = p.property_key
JOIN {dim_agent} a ON f.agent_key = a.agent_key
JOIN {dim_date} d ON f.date_key = d.date_key
JOIN {dim_location} l ON f.location_key = l.location_key""",
}


def publish(spark: SparkSession, store, names=tuple(MARTS)) -> None:
    """Create or renew the views ``names`` over the current table versions of ``store``."""
    tables = {t: f"parquet.`{store.current_path(t)}`"
              for t in ("fact_sales", "dim_property", "dim_agent", "dim_date", "dim_location")}
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {MARTS[name].format_map(tables)}")


def mart(spark: SparkSession, store, name: str) -> DataFrame:
    """The mart ``name`` over the current table versions, through its renewed view."""
    publish(spark, store, [name])
    return spark.table(name)


def publish_marts(spark: SparkSession, store) -> DataFrame:
    """Publish all six; one row per view with the number of rows it returns."""
    publish(spark, store)
    return reduce(DataFrame.unionByName, (
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in MARTS))
