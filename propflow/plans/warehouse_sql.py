"""The warehouse's results stated in plain SQL (DuckDB dialect), as tests.

Each constant is one SELECT over the raw feed tables (listing_feed,
deal_feed, agent_lines, rate_feed, currency_ref registered as views).  A
shared chain of CTEs restates staging, the dimensions and the fact with
the same rules as the DataFrame plans, written independently: windows
over whole tables, no buckets, and integer arithmetic for rounding to
cents.  The test suite runs both and compares them.
"""

from __future__ import annotations

from propflow import schemas


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _whole(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END)"


def _lenient(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+([.][0-9]+)?') "
            f"THEN CAST(trim({c}) AS DOUBLE) END)")


def _date_lenient(c: str) -> str:
    s = f"replace(split_part(trim({c}), ' ', 1), '/', '-')"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
            f"TRY_CAST(split_part({s}, '-', 1) || '-' || lpad(split_part({s}, '-', 2), 2, '0') || '-' "
            f"|| lpad(split_part({s}, '-', 3), 2, '0') AS DATE) END)")


def _date_positional(c: str) -> str:
    s = f"(substr({c}, 1, 4) || '-' || substr({c}, 6, 2) || '-' || substr({c}, 9, 2))"
    return (f"(CASE WHEN {c} IS NULL THEN DATE '1900-01-01' "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)")


def _map(c: str, pairs: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"(CASE upper(trim({c})) {whens} ELSE trim({c}) END)"


def _exact(c: str, pairs: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"(CASE {whens} ELSE '{default}' END)"


def _cents(num: str, den: str) -> str:
    """num / den rounded half up (away from zero) to cents, exactly; 0 for 0 or NULL den."""
    p = f"CAST(round({num} * 100) AS BIGINT)"
    s = f"CAST(round({den} * 100) AS BIGINT)"
    q = f"((200 * abs({p}) + abs({s})) // (2 * abs({s})))"
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 THEN 0.0 "
            f"ELSE sign({p}) * sign({s}) * {q} / 100.0 END)")


def _date_key(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))"


def _avg_int(c: str) -> str:
    return f"CAST(trunc(sum({c}) / count({c})) AS INTEGER)"


_PTYPE = {"APARTMNT": "Apartment", "AVAILBLE": "Apartment", "VLLA": "Villa"}
_STATUS = {"SOLD": "Sold", "AVAILBLE": "Available"}
_PAY = {"BANK TRANSFER": "Bank Transfer", "INSTALMENT": "Installment"}
_NAMES = {"US": "United States", "UK": "United Kingdom", "UAE": "UAE", "SA": "Saudi Arabia", "EG": "Egypt"}
_REGIONS = {"US": "North America", "UK": "Europe", "UAE": "Middle East", "SA": "Middle East",
            "EG": "Middle East"}


def _nulls_first(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_ARRIVAL = "landed_at NULLS FIRST, source_file NULLS FIRST, line_no NULLS FIRST"

_listing_order = f"{_ARRIVAL}, {_nulls_first(schemas.LISTING_COLUMNS)}"
_deal_order = f"{_ARRIVAL}, {_nulls_first(schemas.DEAL_COLUMNS)}"
_agent_fields = ", ".join(f"nullif(fields[{i + 1}], '') AS {c}" for i, c in enumerate(schemas.AGENT_COLUMNS))

WAREHOUSE_CTES = f"""
WITH stg_listings AS (
  SELECT row_number() OVER (ORDER BY {_listing_order}) AS stg_id, * FROM listing_feed
), stg_transactions AS (
  SELECT row_number() OVER (ORDER BY {_deal_order}) AS stg_id, * FROM deal_feed
), agent_text AS (
  SELECT source_file, line_no, landed_at,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM agent_lines WHERE line_no <> 1
), agent_split AS (
  SELECT *, string_split(text, '|') AS fields, len(string_split(text, '|')) AS field_count
  FROM agent_text WHERE text <> ''
), stg_agents AS (
  SELECT row_number() OVER (ORDER BY {_ARRIVAL}, text NULLS FIRST) AS stg_id, {_agent_fields},
         source_file, line_no, landed_at
  FROM agent_split WHERE field_count = 10
), agent_quarantine AS (
  SELECT source_file, line_no, text AS line, CAST(field_count AS INTEGER) AS field_count,
         CASE WHEN field_count < 10 THEN 'short_row' ELSE 'long_row' END AS reason
  FROM agent_split WHERE field_count <> 10
), listing_ids AS (
  SELECT *, CASE WHEN NOT {_blank('property_id')} THEN TRY_CAST(trim(property_id) AS BIGINT) END AS pid
  FROM stg_listings
), listing_firsts AS (
  SELECT min(stg_id) AS first_id FROM listing_ids WHERE pid IS NOT NULL GROUP BY pid
), listing_tagged AS (
  SELECT l.*, CASE WHEN pid IS NULL THEN 'missing_id'
                   WHEN f.first_id IS NULL THEN 'duplicate'
                   WHEN {_blank('city')} THEN 'missing_city'
                   WHEN {_blank('size_sqm')} THEN 'missing_size' END AS reject_reason
  FROM listing_ids l LEFT JOIN listing_firsts f ON l.stg_id = f.first_id
), dim_property AS (
  SELECT row_number() OVER (ORDER BY pid) AS property_key, pid AS property_id,
         {_map('property_type', _PTYPE)} AS property_type, city, trim(country_code) AS country_code,
         CAST(trim(size_sqm) AS DOUBLE) AS size_sqm,
         TRY_CAST(trim(bedrooms) AS SMALLINT) AS bedrooms, TRY_CAST(trim(bathrooms) AS SMALLINT) AS bathrooms,
         TRY_CAST(trim(floor_number) AS SMALLINT) AS floor_number,
         TRY_CAST(trim(year_built) AS SMALLINT) AS year_built, amenities,
         {_date_positional('listing_date')} AS listing_date, {_map('status', _STATUS)} AS status,
         TRUE AS is_active
  FROM listing_tagged WHERE reject_reason IS NULL
), agent_distinct AS (
  SELECT DISTINCT {", ".join(f"{c} AS raw_{c}" for c in schemas.AGENT_COLUMNS)}
  FROM stg_agents WHERE NOT {_blank('agent_id')}
), dim_agent AS (
  SELECT row_number() OVER (ORDER BY TRY_CAST(trim(raw_agent_id) AS BIGINT),
                            {_nulls_first(f"raw_{c}" for c in schemas.AGENT_COLUMNS)}) AS agent_key,
         TRY_CAST(trim(raw_agent_id) AS BIGINT) AS agent_id, raw_agent_name AS agent_name,
         raw_agency AS agency, raw_specialization AS specialization, raw_country AS country,
         CASE WHEN raw_phone IS NULL OR trim(raw_phone) = 'N/A' THEN '' ELSE raw_phone END AS phone,
         raw_email AS email, {_date_positional('raw_hire_date')} AS hire_date,
         coalesce(upper(trim(raw_active)) IN ('Y', 'YES', '1', 'TRUE'), FALSE) AS active,
         TRY_CAST(trim(raw_experience_years) AS SMALLINT) AS experience_years
  FROM agent_distinct
), location_pairs AS (
  SELECT DISTINCT city, trim(country_code) AS country_code
  FROM stg_listings WHERE NOT {_blank('city')} AND country_code IS NOT NULL
), dim_location AS (
  SELECT row_number() OVER (ORDER BY city, country_code) AS location_key, city, country_code,
         {_exact('country_code', _NAMES, 'Unknown')} AS country_name,
         {_exact('country_code', _REGIONS, 'Unknown')} AS region
  FROM location_pairs
), dim_date AS (
  SELECT {_date_key('d')} AS date_key, d AS full_date,
         CAST(dayofweek(d) + 1 AS SMALLINT) AS day_of_week,
         CAST(year(d) AS SMALLINT) AS year_number, CAST(month(d) AS SMALLINT) AS month_number,
         monthname(d) AS month_name, 'Q' || quarter(d) AS quarter_name,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '2020-01-01', DATE '2026-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY))
), clean_deals AS (
  SELECT stg_id, {_whole('transaction_id')} AS transaction_id, {_whole('property_id')} AS property_id,
         {_whole('agent_id')} AS agent_id, transaction_type,
         {_lenient('sale_price_local')} AS sale_price_local, currency_code,
         {_lenient('commission_pct')} AS commission_pct, {_lenient('commission_amount')} AS commission_amount,
         {_date_lenient('transaction_date')} AS transaction_date, buyer_nationality,
         {_map('payment_method', _PAY)} AS payment_method, trim(country_code) AS country_code,
         {_blank('transaction_date')} AS date_blank
  FROM stg_transactions
), first_listing AS (
  SELECT lpid AS property_id, city AS listing_city, trim(country_code) AS listing_country,
         {_lenient('size_sqm')} AS listing_size, {_date_lenient('listing_date')} AS listing_date,
         {_lenient('price_local')} AS list_price
  FROM (SELECT *, row_number() OVER (PARTITION BY lpid ORDER BY stg_id) AS rn
        FROM (SELECT *, {_whole('property_id')} AS lpid FROM stg_listings) WHERE lpid IS NOT NULL)
  WHERE rn = 1
), deal_tagged AS (
  SELECT d.*, fl.listing_city, fl.listing_size, fl.listing_date, fl.list_price, fl.listing_country,
         dp.property_key, dl.location_key,
         CASE WHEN d.transaction_id IS NULL OR d.property_id IS NULL OR d.date_blank THEN 'missing_key'
              WHEN fl.property_id IS NULL THEN 'orphan'
              WHEN NOT coalesce(d.sale_price_local > 0 AND d.commission_pct > 0
                                AND d.transaction_date IS NOT NULL AND fl.listing_date IS NOT NULL, FALSE)
                THEN 'invalid'
              WHEN dp.property_key IS NULL THEN 'no_property'
              WHEN dl.location_key IS NULL THEN 'no_location' END AS reject_reason
  FROM clean_deals d
  LEFT JOIN first_listing fl ON d.property_id = fl.property_id
  LEFT JOIN dim_property dp ON fl.property_id = dp.property_id
  LEFT JOIN dim_location dl ON fl.listing_city = dl.city AND d.country_code = dl.country_code
), agent_keys AS (
  SELECT agent_id, min(agent_key) AS agent_key FROM dim_agent GROUP BY agent_id
), fact_sales AS (
  SELECT row_number() OVER (ORDER BY t.transaction_id, t.stg_id) AS fact_id, t.property_key,
         ak.agent_key, {_date_key('t.transaction_date')} AS date_key,
         {_date_key('t.listing_date')} AS listing_date_key, CAST(NULL AS BIGINT) AS currency_key,
         t.location_key, t.property_id, t.transaction_id, t.agent_id, t.sale_price_local,
         CAST(NULL AS DOUBLE) AS sale_price_usd, t.commission_pct, t.commission_amount,
         CAST(date_diff('day', t.listing_date, t.transaction_date) AS INTEGER) AS days_on_market,
         t.listing_size AS size_sqm, {_cents('t.sale_price_local', 't.listing_size')} AS price_per_sqm_local,
         CAST(NULL AS DOUBLE) AS price_per_sqm_usd, t.transaction_type, t.payment_method,
         t.buyer_nationality, t.country_code, t.currency_code, t.stg_id
  FROM deal_tagged t LEFT JOIN agent_keys ak ON t.agent_id = ak.agent_id
  WHERE t.reject_reason IS NULL
), stg_currency AS (
  SELECT base AS base_currency, e.key AS target_currency, e.value AS rate_to_base,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END
           AS fetch_date, fetched_at, source_file
  FROM (SELECT *, unnest(map_entries(rates)) AS e FROM rate_feed)
), counting_rates AS (
  SELECT upper(trim(target_currency)) AS currency_code, fetch_date AS effective_date, fetched_at,
         rate_to_base AS rate_to_usd
  FROM stg_currency
  WHERE upper(trim(base_currency)) = 'USD' AND fetch_date IS NOT NULL AND rate_to_base IS NOT NULL
    AND NOT isnan(rate_to_base) AND rate_to_base > 0
), best_rates AS (
  SELECT currency_code, effective_date, rate_to_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_code, effective_date
                                 ORDER BY fetched_at DESC, rate_to_usd DESC) AS rn
    FROM counting_rates) WHERE rn = 1
), dim_currency AS (
  SELECT row_number() OVER (ORDER BY b.currency_code, b.effective_date) AS currency_key, b.currency_code,
         r.currency_name, r.country_name, b.rate_to_usd, b.effective_date
  FROM best_rates b LEFT JOIN currency_ref r ON b.currency_code = r.currency_code
), fact_usd AS (
  SELECT f.* EXCLUDE (currency_key, sale_price_usd, price_per_sqm_usd),
         c.currency_key, f.sale_price_local / c.rate_to_usd AS sale_price_usd,
         CASE WHEN c.currency_key IS NULL THEN NULL
              WHEN f.size_sqm IS NULL OR f.size_sqm = 0 THEN 0.0
              ELSE sign(f.sale_price_local) * sign(f.size_sqm)
                   * ((2 * abs(CAST(round(f.sale_price_local / c.rate_to_usd * 100000000) AS HUGEINT))
                       + abs(CAST(round(f.size_sqm * 100) AS HUGEINT)) * 10000)
                      // (2 * abs(CAST(round(f.size_sqm * 100) AS HUGEINT)) * 10000)) / 100.0
              END AS price_per_sqm_usd
  FROM (SELECT *, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS tdate,
               upper(trim(currency_code)) AS ucode FROM fact_sales) f
  ASOF LEFT JOIN dim_currency c ON f.ucode = c.currency_code AND f.tdate >= c.effective_date
)
"""

STAGE_LISTINGS_SQL = WAREHOUSE_CTES + f"""
SELECT stg_id, {", ".join(schemas.LISTING_COLUMNS)}, source_file FROM stg_listings
"""

STAGE_DEALS_SQL = WAREHOUSE_CTES + f"""
SELECT stg_id, {", ".join(schemas.DEAL_COLUMNS)}, source_file FROM stg_transactions
"""

STAGE_AGENTS_SQL = WAREHOUSE_CTES + f"""
SELECT stg_id, {", ".join(schemas.AGENT_COLUMNS)}, source_file FROM stg_agents
"""

AGENT_LINE_QUARANTINE_SQL = WAREHOUSE_CTES + """
SELECT source_file, line_no, line, field_count, reason FROM agent_quarantine
"""

STAGE_RATES_SQL = """
SELECT base AS base_currency, e.key AS target_currency, e.value AS rate_to_base,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END
         AS fetch_date,
       fetched_at, source_file
FROM (SELECT *, unnest(map_entries(rates)) AS e FROM rate_feed)
"""

BUILD_DIM_PROPERTY_SQL = WAREHOUSE_CTES + """
SELECT property_key, property_id, property_type, city, country_code, size_sqm, bedrooms, bathrooms,
       floor_number, year_built, amenities, listing_date, status, is_active
FROM dim_property
"""

PROPERTY_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT stg_id, property_id, source_file, reject_reason FROM listing_tagged WHERE reject_reason IS NOT NULL
"""

BUILD_DIM_AGENT_SQL = WAREHOUSE_CTES + """
SELECT agent_key, agent_id, agent_name, agency, specialization, country, phone, email, hire_date,
       active, experience_years
FROM dim_agent
"""

BUILD_DIM_LOCATION_SQL = WAREHOUSE_CTES + """
SELECT location_key, city, country_code, country_name, region FROM dim_location
"""

CLEAN_DEALS_SQL = WAREHOUSE_CTES + """
SELECT stg_id, transaction_id, property_id, agent_id, transaction_type, sale_price_local, currency_code,
       commission_pct, commission_amount, transaction_date, buyer_nationality, payment_method, country_code
FROM clean_deals
"""

_FACT_COLS = ", ".join(c for c in schemas.FACT_COLUMNS if c != "dwh_insert_date")

BUILD_FACT_SALES_SQL = WAREHOUSE_CTES + f"""
SELECT {_FACT_COLS} FROM fact_sales
"""

FACT_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT stg_id, transaction_id, property_id, reject_reason FROM deal_tagged WHERE reject_reason IS NOT NULL
"""

SALES_BY_LOCATION_SQL = WAREHOUSE_CTES + f"""
SELECT l.city, l.country_name, l.region, f.transaction_type, count(*) AS total_transactions,
       avg(f.sale_price_local) AS avg_price, min(f.sale_price_local) AS min_price,
       max(f.sale_price_local) AS max_price, avg(f.size_sqm) AS avg_size_sqm,
       avg(f.price_per_sqm_local) AS avg_price_per_sqm, {_avg_int('f.days_on_market')} AS avg_days_on_market
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
GROUP BY ALL
"""

SALES_BY_PROPERTY_TYPE_SQL = WAREHOUSE_CTES + f"""
SELECT p.property_type, l.country_name, f.transaction_type, count(*) AS total_transactions,
       avg(f.sale_price_local) AS avg_price, avg(f.size_sqm) AS avg_size_sqm,
       avg(f.price_per_sqm_local) AS avg_price_per_sqm, avg(CAST(p.bedrooms AS DOUBLE)) AS avg_bedrooms,
       {_avg_int('f.days_on_market')} AS avg_days_on_market, sum(f.commission_amount) AS total_commission
FROM fact_sales f JOIN dim_property p ON f.property_key = p.property_key
JOIN dim_location l ON f.location_key = l.location_key
GROUP BY ALL
"""

AGENT_PERFORMANCE_SQL = WAREHOUSE_CTES + f"""
SELECT a.agent_id, a.agent_name, a.agency, a.specialization, a.country, a.experience_years,
       count(*) AS total_deals, sum(f.sale_price_local) AS total_sales_value,
       avg(f.sale_price_local) AS avg_deal_value, sum(f.commission_amount) AS total_commission_earned,
       avg(f.commission_pct) AS avg_commission_pct, {_avg_int('f.days_on_market')} AS avg_days_on_market,
       count(*) FILTER (WHERE f.transaction_type = 'Sale') AS total_sales,
       count(*) FILTER (WHERE f.transaction_type = 'Rent') AS total_rentals
FROM fact_sales f JOIN dim_agent a ON f.agent_key = a.agent_key
GROUP BY ALL
"""

MONTHLY_TRENDS_SQL = WAREHOUSE_CTES + f"""
SELECT d.year_number, d.month_number, d.month_name, d.quarter_name, l.country_name, l.region,
       f.transaction_type, count(*) AS total_transactions, avg(f.sale_price_local) AS avg_price,
       sum(f.sale_price_local) AS total_sales_value, sum(f.commission_amount) AS total_commission,
       {_avg_int('f.days_on_market')} AS avg_days_on_market, avg(f.size_sqm) AS avg_size_sqm
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_location l ON f.location_key = l.location_key
GROUP BY ALL
"""

BUYER_ANALYSIS_SQL = WAREHOUSE_CTES + f"""
SELECT f.buyer_nationality, f.payment_method, l.country_name, l.region, p.property_type,
       f.transaction_type, count(*) AS total_transactions, avg(f.sale_price_local) AS avg_price,
       sum(f.sale_price_local) AS total_value, {_avg_int('f.days_on_market')} AS avg_days_on_market
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_property p ON f.property_key = p.property_key
WHERE NOT {_blank('f.buyer_nationality')}
GROUP BY ALL
"""

FULL_DASHBOARD_SQL = WAREHOUSE_CTES + """
SELECT f.fact_id, f.transaction_id, f.transaction_type, f.payment_method, f.buyer_nationality,
       p.property_id, p.property_type, p.bedrooms, p.bathrooms, p.size_sqm, p.year_built, p.status,
       l.city, l.country_code, l.country_name, l.region, a.agent_name, a.agency, a.specialization,
       d.full_date AS transaction_date, d.year_number, d.month_name, d.quarter_name, d.is_weekend,
       f.sale_price_local, f.commission_pct, f.commission_amount, f.days_on_market,
       f.price_per_sqm_local, f.currency_code
FROM fact_sales f JOIN dim_property p ON f.property_key = p.property_key
JOIN dim_agent a ON f.agent_key = a.agent_key
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_location l ON f.location_key = l.location_key
"""

RECONCILE_LOADS_SQL = WAREHOUSE_CTES + """
SELECT 'listings' AS flow, (SELECT count(*) FROM stg_listings) AS staged,
       (SELECT count(*) FROM dim_property) AS loaded,
       (SELECT count(*) FROM listing_tagged WHERE reject_reason IS NOT NULL) AS rejected,
       (SELECT count(*) FROM stg_listings) = (SELECT count(*) FROM dim_property)
         + (SELECT count(*) FROM listing_tagged WHERE reject_reason IS NOT NULL) AS balanced
UNION ALL
SELECT 'deals', (SELECT count(*) FROM stg_transactions), (SELECT count(*) FROM fact_sales),
       (SELECT count(*) FROM deal_tagged WHERE reject_reason IS NOT NULL),
       (SELECT count(*) FROM stg_transactions) = (SELECT count(*) FROM fact_sales)
         + (SELECT count(*) FROM deal_tagged WHERE reject_reason IS NOT NULL)
UNION ALL
SELECT 'agent_lines', (SELECT count(*) FROM agent_split), (SELECT count(*) FROM stg_agents),
       (SELECT count(*) FROM agent_quarantine), TRUE
"""

DAYS_ON_MARKET_BUCKETS_SQL = WAREHOUSE_CTES + """
SELECT transaction_type, bucket, deals, avg_days,
       deals / sum(deals) OVER (PARTITION BY transaction_type) AS share
FROM (SELECT transaction_type, bucket, count(*) AS deals,
             avg(CAST(days_on_market AS DOUBLE)) AS avg_days
      FROM (SELECT *, CASE WHEN days_on_market IS NULL THEN 'unknown'
                           WHEN days_on_market < 0 THEN 'before_listing'
                           WHEN days_on_market <= 30 THEN '0-30'
                           WHEN days_on_market <= 90 THEN '31-90'
                           WHEN days_on_market <= 180 THEN '91-180'
                           WHEN days_on_market <= 365 THEN '181-365'
                           ELSE 'over_365' END AS bucket
            FROM fact_sales)
      GROUP BY transaction_type, bucket)
"""

TOP_AGENTS_BY_COUNTRY_YEAR_SQL = WAREHOUSE_CTES + """
SELECT country_code, year_number, CAST(rank AS INTEGER) AS rank, agent_id, total_commission, deals
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, year_number
                               ORDER BY total_commission DESC, agent_id) AS rank
  FROM (SELECT country_code, CAST(date_key // 10000 AS SMALLINT) AS year_number, agent_id,
               coalesce(sum(commission_amount), 0.0) AS total_commission, count(*) AS deals
        FROM fact_sales GROUP BY ALL))
WHERE rank <= 10
"""

AGENT_RUNNING_COMMISSION_SQL = WAREHOUSE_CTES + """
SELECT agent_id, year_month, deals, monthly_commission,
       sum(monthly_commission) OVER (PARTITION BY agent_id ORDER BY year_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_commission
FROM (SELECT agent_id, printf('%04d-%02d', date_key // 10000, (date_key // 100) % 100) AS year_month,
             count(*) AS deals, coalesce(sum(commission_amount), 0.0) AS monthly_commission
      FROM fact_sales GROUP BY ALL)
"""

PAYMENT_METHOD_SHARE_SQL = WAREHOUSE_CTES + """
SELECT country_name, payment_method, deals, deals / sum(deals) OVER (PARTITION BY country_name) AS share,
       CASE WHEN sum(value) OVER (PARTITION BY country_name) <> 0
            THEN value / sum(value) OVER (PARTITION BY country_name) END AS value_share
FROM (SELECT l.country_name, f.payment_method, count(*) AS deals, sum(f.sale_price_local) AS value
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL)
"""

BUYER_NATIONALITY_SHARE_SQL = WAREHOUSE_CTES + f"""
SELECT country_name, buyer_nationality, deals,
       deals / sum(deals) OVER (PARTITION BY country_name) AS share, avg_price
FROM (SELECT l.country_name,
             CASE WHEN {_blank('f.buyer_nationality')} THEN 'unknown'
                  ELSE lower(trim(f.buyer_nationality)) END AS buyer_nationality,
             count(*) AS deals, avg(f.sale_price_local) AS avg_price
      FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL)
"""

PROPERTY_TURNOVER_SQL = WAREHOUSE_CTES + """
SELECT property_id, deals, sales, rentals, first_deal, last_deal, total_value,
       CAST(rank() OVER (ORDER BY deals DESC) AS INTEGER) AS turnover_rank
FROM (SELECT property_id, count(*) AS deals,
             count(*) FILTER (WHERE transaction_type = 'Sale') AS sales,
             count(*) FILTER (WHERE transaction_type = 'Rent') AS rentals,
             min(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS first_deal,
             max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS last_deal,
             sum(sale_price_local) AS total_value
      FROM fact_sales GROUP BY property_id)
"""

SALES_BEFORE_LISTING_SQL = WAREHOUSE_CTES + """
SELECT fact_id, transaction_id, property_id, transaction_type, days_on_market
FROM fact_sales WHERE days_on_market < 0
"""

COUNTRY_MISMATCH_DEALS_SQL = WAREHOUSE_CTES + """
SELECT d.stg_id, d.transaction_id, d.country_code AS deal_country, fl.listing_country
FROM clean_deals d JOIN first_listing fl ON d.property_id = fl.property_id
WHERE d.country_code IS DISTINCT FROM fl.listing_country
"""

MEDIAN_PRICE_PER_SQM_BY_CITY_SQL = WAREHOUSE_CTES + """
SELECT l.city, l.country_code, p.property_type, count(*) AS sales,
       median(f.price_per_sqm_local) AS median_price_per_sqm
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_property p ON f.property_key = p.property_key
WHERE f.transaction_type = 'Sale' AND f.size_sqm > 0
GROUP BY ALL
"""

BUILD_DIM_CURRENCY_SQL = WAREHOUSE_CTES + """
SELECT currency_key, currency_code, currency_name, country_name, rate_to_usd, effective_date FROM dim_currency
"""

CONVERT_FACT_TO_USD_SQL = WAREHOUSE_CTES + """
SELECT fact_id, currency_key, sale_price_usd, price_per_sqm_usd FROM fact_usd
"""

USD_SALES_BY_COUNTRY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT f.country_code, d.year_number, d.month_number, f.transaction_type, count(*) AS deals,
       count(f.sale_price_usd) AS deals_converted, sum(f.sale_price_usd) AS total_usd,
       avg(CASE WHEN f.sale_price_usd IS NOT NULL AND f.size_sqm > 0 THEN f.price_per_sqm_usd END)
         AS avg_usd_price_per_sqm
FROM fact_usd f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY ALL
"""

RATE_GAP_REPORT_SQL = WAREHOUSE_CTES + """
, rate_days AS (
  SELECT DISTINCT currency_code, effective_date AS day FROM dim_currency
  WHERE effective_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
), bounds AS (
  SELECT r.currency_code, d.day,
         lag(d.day) OVER (PARTITION BY r.currency_code ORDER BY d.day) AS prev_day
  FROM (SELECT DISTINCT currency_code FROM currency_ref) r
  JOIN (SELECT currency_code, day FROM rate_days
        UNION ALL SELECT currency_code, DATE '2027-01-01' FROM (SELECT DISTINCT currency_code FROM currency_ref)) d
    ON r.currency_code = d.currency_code
)
SELECT currency_code, CAST(coalesce(prev_day + 1, DATE '2020-01-01') AS DATE) AS gap_start,
       CAST(day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', coalesce(prev_day + 1, DATE '2020-01-01'), day) AS INTEGER) AS days
FROM bounds
WHERE coalesce(prev_day + 1, DATE '2020-01-01') <= day - 1
"""

CITY_PRICE_PER_SQM_MONTHLY_SQL = WAREHOUSE_CTES + """
SELECT l.city, l.country_code, CAST(f.date_key // 10000 AS SMALLINT) AS year_number,
       CAST((f.date_key // 100) % 100 AS SMALLINT) AS month_number, count(*) AS sales,
       avg(f.price_per_sqm_local) AS avg_price_per_sqm, sum(f.size_sqm) AS total_area,
       sum(f.sale_price_local) / sum(CASE WHEN f.sale_price_local IS NOT NULL THEN f.size_sqm END) AS value_per_sqm
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
WHERE f.transaction_type = 'Sale' AND f.size_sqm > 0
GROUP BY ALL
"""

SALE_TO_LIST_RATIO_SQL = WAREHOUSE_CTES + """
SELECT f.country_code, p.property_type, CAST(f.date_key // 10000 AS SMALLINT) AS year_number,
       count(*) AS sales, avg(f.sale_price_local / fl.list_price) AS avg_ratio,
       count(*) FILTER (WHERE f.sale_price_local / fl.list_price < 1) AS below_list,
       count(*) FILTER (WHERE f.sale_price_local / fl.list_price > 1) AS above_list
FROM fact_sales f JOIN first_listing fl ON f.property_id = fl.property_id
JOIN dim_property p ON f.property_key = p.property_key
WHERE f.transaction_type = 'Sale' AND fl.list_price > 0
GROUP BY ALL
"""

YOY_GROWTH_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
, per AS (
  SELECT l.country_name, f.transaction_type, CAST(f.date_key // 10000 AS SMALLINT) AS year_number,
         count(*) AS deals, sum(f.sale_price_local) AS total_value
  FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL
)
SELECT a.*, b.total_value AS prev_total_value,
       CASE WHEN b.total_value <> 0 THEN (a.total_value - b.total_value) / b.total_value * 100 END AS growth_pct
FROM per a LEFT JOIN per b ON a.country_name = b.country_name
  AND a.transaction_type IS NOT DISTINCT FROM b.transaction_type AND a.year_number = b.year_number + 1
"""

AGENT_HIRE_COHORTS_SQL = WAREHOUSE_CTES + """
, cohort AS (
  SELECT agent_id, CAST(year(arg_min(hire_date, agent_key)) AS INTEGER) AS hire_year
  FROM dim_agent GROUP BY agent_id
), per_agent AS (
  SELECT agent_id, count(*) AS deals, sum(commission_amount) AS comm FROM fact_sales GROUP BY agent_id
)
SELECT c.hire_year, count(DISTINCT c.agent_id) AS agents, count(p.deals) AS agents_with_deals,
       coalesce(sum(p.deals), 0) AS deals, coalesce(sum(p.comm), 0.0) AS total_commission,
       coalesce(sum(p.deals), 0) / count(DISTINCT c.agent_id) AS deals_per_agent
FROM cohort c LEFT JOIN per_agent p ON c.agent_id = p.agent_id
GROUP BY c.hire_year
"""

DASHBOARD_SLICER_CUBE_SQL = WAREHOUSE_CTES + f"""
SELECT l.region, d.year_number, p.property_type,
       CAST(GROUPING(l.region, d.year_number, p.property_type) AS INTEGER) AS grouping_id,
       count(*) AS total_transactions, sum(f.sale_price_local) AS total_value,
       avg(f.sale_price_local) AS avg_price, sum(f.commission_amount) AS total_commission,
       {_avg_int('f.days_on_market')} AS avg_days_on_market
FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_property p ON f.property_key = p.property_key
GROUP BY CUBE (l.region, d.year_number, p.property_type)
"""

COMMISSION_MISMATCH_AUDIT_SQL = WAREHOUSE_CTES + """
, expected AS (
  SELECT *, ((2 * abs(CAST(round(sale_price_local * 100) AS BIGINT) * CAST(round(commission_pct * 1000) AS BIGINT))
              + 100000) // 200000) / 100.0 AS expected_commission
  FROM fact_sales
)
SELECT fact_id, transaction_id, commission_amount, expected_commission,
       commission_amount - expected_commission AS difference
FROM expected
WHERE commission_amount IS NULL
   OR abs(CAST(commission_amount AS DECIMAL(24,6)) - CAST(expected_commission AS DECIMAL(24,6))) > 0.01
"""

DUPLICATE_LISTING_LINES_SQL = WAREHOUSE_CTES + f"""
SELECT property_id, count(*) AS lines,
       count(DISTINCT ({", ".join(schemas.LISTING_COLUMNS)})) AS distinct_versions,
       count(DISTINCT source_file) AS files, count(*) - count(DISTINCT source_file) AS same_file_repeats
FROM stg_listings WHERE NOT {_blank('property_id')}
GROUP BY property_id HAVING count(*) > 1
"""

_AGENT_FIELDS = ["agent_name", "agency", "specialization", "country", "phone", "email", "hire_date",
                 "active", "experience_years"]

CONFLICTING_AGENT_ROWS_SQL = WAREHOUSE_CTES + f"""
SELECT agent_id, count(*) AS versions, min(agent_key) AS min_agent_key, max(agent_key) AS max_agent_key,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT ROW({f})) > 1 THEN '{f}' END" for f in _AGENT_FIELDS)}],
                   lambda x: x IS NOT NULL) AS differing_fields
FROM dim_agent GROUP BY agent_id HAVING count(*) > 1
"""

RESENT_DEAL_VERSIONS_SQL = WAREHOUSE_CTES + f"""
, lines AS (
  SELECT CAST(trim(transaction_id) AS BIGINT) AS tid, * FROM deal_feed WHERE transaction_id IS NOT NULL
), per AS (
  SELECT tid AS transaction_id, count(*) AS lines,
         count(DISTINCT ({", ".join(schemas.DEAL_COLUMNS)})) AS distinct_versions,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM lines GROUP BY tid HAVING count(*) > 1
)
SELECT p.*, coalesce((SELECT count(*) FROM fact_sales f WHERE f.transaction_id = p.transaction_id), 0)
         AS loaded_versions
FROM per p
"""

PRICE_OUTLIER_FLAGS_SQL = WAREHOUSE_CTES + """
, sales AS (
  SELECT f.fact_id, f.country_code, p.property_type, f.price_per_sqm_local
  FROM fact_sales f JOIN dim_property p ON f.property_key = p.property_key
  WHERE f.transaction_type = 'Sale' AND f.size_sqm > 0 AND f.price_per_sqm_local IS NOT NULL
), q AS (
  SELECT country_code, property_type,
         quantile_cont(price_per_sqm_local, 0.25) AS q1, quantile_cont(price_per_sqm_local, 0.75) AS q3
  FROM sales GROUP BY ALL
)
SELECT s.fact_id, s.country_code, s.property_type, s.price_per_sqm_local,
       q.q1 - 3 * (q.q3 - q.q1) AS low_fence, q.q3 + 3 * (q.q3 - q.q1) AS high_fence
FROM sales s JOIN q ON s.country_code IS NOT DISTINCT FROM q.country_code
  AND s.property_type IS NOT DISTINCT FROM q.property_type
WHERE s.price_per_sqm_local < q.q1 - 3 * (q.q3 - q.q1) OR s.price_per_sqm_local > q.q3 + 3 * (q.q3 - q.q1)
"""

LATE_ARRIVALS_REPORT_SQL = WAREHOUSE_CTES + """
SELECT strftime(d.transaction_date, '%Y-%m') AS year_month, d.country_code, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', d.transaction_date, CAST(s.landed_at AS DATE)) > 7) AS late_lines,
       count(*) FILTER (WHERE date_diff('day', d.transaction_date, CAST(s.landed_at AS DATE)) > 30)
         AS very_late_lines,
       count(*) FILTER (WHERE date_diff('day', d.transaction_date, CAST(s.landed_at AS DATE)) < 0) AS early_lines,
       CAST(max(date_diff('day', d.transaction_date, CAST(s.landed_at AS DATE))) AS INTEGER) AS max_delay_days
FROM clean_deals d JOIN stg_transactions s ON d.stg_id = s.stg_id
WHERE d.transaction_date IS NOT NULL
GROUP BY ALL
"""

UNMAPPED_CATEGORY_VALUES_SQL = WAREHOUSE_CTES + """
SELECT 'property_type' AS column_name, property_type AS value, count(*) AS rows FROM dim_property
WHERE property_type IS NULL OR property_type NOT IN ('Apartment', 'Villa', 'Townhouse', 'Studio', 'Penthouse', 'Duplex')
GROUP BY ALL
UNION ALL
SELECT 'status', status, count(*) FROM dim_property
WHERE status IS NULL OR status NOT IN ('Available', 'Under Offer', 'Sold', 'Rented') GROUP BY ALL
UNION ALL
SELECT 'transaction_type', transaction_type, count(*) FROM clean_deals
WHERE transaction_type IS NULL OR transaction_type NOT IN ('Sale', 'Rent') GROUP BY ALL
UNION ALL
SELECT 'payment_method', payment_method, count(*) FROM clean_deals
WHERE payment_method IS NULL OR payment_method NOT IN ('Bank Transfer', 'Cash', 'Installment', 'Mortgage')
GROUP BY ALL
"""

RENTAL_YIELD_BY_CITY_SQL = WAREHOUSE_CTES + """
SELECT *, rent_per_sqm / sale_per_sqm * 100 AS gross_yield_pct FROM (
  SELECT l.city, l.country_code, p.property_type,
         count(*) FILTER (WHERE f.transaction_type = 'Rent') AS rents,
         count(*) FILTER (WHERE f.transaction_type = 'Sale') AS sales,
         sum(f.sale_price_local) FILTER (WHERE f.transaction_type = 'Rent')
           / sum(f.size_sqm) FILTER (WHERE f.transaction_type = 'Rent') AS rent_per_sqm,
         sum(f.sale_price_local) FILTER (WHERE f.transaction_type = 'Sale')
           / sum(f.size_sqm) FILTER (WHERE f.transaction_type = 'Sale') AS sale_per_sqm
  FROM fact_sales f JOIN dim_location l ON f.location_key = l.location_key
  JOIN dim_property p ON f.property_key = p.property_key
  WHERE f.size_sqm > 0 AND f.sale_price_local IS NOT NULL
  GROUP BY ALL)
WHERE rents > 0 AND sales > 0
"""

_profile_parts = []
for _t, _cols in (("listing_feed", schemas.LISTING_COLUMNS), ("deal_feed", schemas.DEAL_COLUMNS)):
    for _c in _cols:
        _profile_parts.append(
            f"SELECT '{_t}' AS table_name, '{_c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {_c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {_c} IS NOT NULL AND trim({_c}) = '') AS blanks, "
            f"count(DISTINCT {_c}) AS distinct_values, CAST(max(length({_c})) AS INTEGER) AS max_length, "
            f"count(*) FILTER (WHERE length({_c}) > 50) AS over_50 FROM {_t}")
FIELD_PROFILE_SQL = "\nUNION ALL\n".join(_profile_parts)

UPSERT_FACT_LATEST_VERSION_SQL = WAREHOUSE_CTES + f"""
SELECT first_id AS fact_id, {", ".join(c for c in schemas.FACT_COLUMNS if c not in ("fact_id", "dwh_insert_date"))}
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY stg_id DESC) AS rn,
             min(fact_id) OVER (PARTITION BY transaction_id) AS first_id
      FROM fact_sales)
WHERE rn = 1
"""

LISTING_STATUS_HISTORY_SQL = WAREHOUSE_CTES + f"""
, lines AS (
  SELECT stg_id, landed_at, TRY_CAST(trim(property_id) AS BIGINT) AS property_id,
         {_map('status', _STATUS)} AS status
  FROM stg_listings WHERE NOT {_blank('property_id')} AND status IS NOT NULL
), starts AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NULL OR lag(status) OVER w <> status THEN 1 ELSE 0 END AS s
  FROM lines WINDOW w AS (PARTITION BY property_id ORDER BY stg_id)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY property_id ORDER BY stg_id ROWS UNBOUNDED PRECEDING) AS version
  FROM starts
), versions AS (
  SELECT property_id, CAST(version AS INTEGER) AS version, arg_min(status, stg_id) AS status,
         min(landed_at) AS valid_from, count(*) AS lines
  FROM numbered GROUP BY ALL
)
SELECT v.property_id, v.version, v.status, v.valid_from, n.valid_from AS valid_to,
       n.valid_from IS NULL AS is_current, v.lines
FROM versions v LEFT JOIN versions n ON v.property_id = n.property_id AND n.version = v.version + 1
"""

CHECK_WAREHOUSE_KEYS_SQL = WAREHOUSE_CTES + """
SELECT 'pk_dim_date' AS check_name, 'dim_date' AS table_name, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'pk_dim_property', 'dim_property', 0
UNION ALL SELECT 'pk_dim_agent', 'dim_agent', 0
UNION ALL SELECT 'pk_dim_location', 'dim_location', 0
UNION ALL SELECT 'pk_dim_currency', 'dim_currency', 0
UNION ALL SELECT 'pk_fact_sales', 'fact_sales', 0
UNION ALL SELECT 'fk_property_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd f WHERE property_key IS NOT NULL
   AND property_key NOT IN (SELECT property_key FROM dim_property))
UNION ALL SELECT 'fk_agent_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd WHERE agent_key IS NOT NULL AND agent_key NOT IN (SELECT agent_key FROM dim_agent))
UNION ALL SELECT 'fk_date_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date))
UNION ALL SELECT 'fk_listing_date_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd WHERE listing_date_key IS NOT NULL
   AND listing_date_key NOT IN (SELECT date_key FROM dim_date))
UNION ALL SELECT 'fk_location_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd WHERE location_key IS NOT NULL
   AND location_key NOT IN (SELECT location_key FROM dim_location))
UNION ALL SELECT 'fk_currency_key', 'fact_sales',
  (SELECT count(*) FROM fact_usd WHERE currency_key IS NOT NULL
   AND currency_key NOT IN (SELECT currency_key FROM dim_currency))
"""


def _property_attrs() -> str:
    return f"""{_map('property_type', _PTYPE)} AS property_type, city, trim(country_code) AS country_code,
         CAST(trim(size_sqm) AS DOUBLE) AS size_sqm,
         TRY_CAST(trim(bedrooms) AS SMALLINT) AS bedrooms, TRY_CAST(trim(bathrooms) AS SMALLINT) AS bathrooms,
         TRY_CAST(trim(floor_number) AS SMALLINT) AS floor_number,
         TRY_CAST(trim(year_built) AS SMALLINT) AS year_built, amenities,
         {_date_positional('listing_date')} AS listing_date, {_map('status', _STATUS)} AS status"""


def _agent_attrs() -> str:
    return f"""agent_name, agency, specialization, country,
         CASE WHEN phone IS NULL OR trim(phone) = 'N/A' THEN '' ELSE phone END AS phone, email,
         {_date_positional('hire_date')} AS hire_date,
         coalesce(upper(trim(active)) IN ('Y', 'YES', '1', 'TRUE'), FALSE) AS active,
         TRY_CAST(trim(experience_years) AS SMALLINT) AS experience_years"""


_PROPERTY_ATTR_NAMES = ["property_type", "city", "country_code", "size_sqm", "bedrooms", "bathrooms",
                        "floor_number", "year_built", "amenities", "listing_date", "status"]


def _replay(rows_cte: str, key: str, surrogate: str, attrs: list[str]) -> str:
    """CTEs replaying daily Type 1 batches of ``rows_cte`` (stg_id, day, key, attrs)."""
    cols = ", ".join(attrs)
    return f"""
, daily AS (
  SELECT {key}, day, {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, day ORDER BY stg_id DESC) AS rn FROM {rows_cte})
  WHERE rn = 1
), changes AS (
  SELECT *, lag(ROW({cols})) OVER (PARTITION BY {key} ORDER BY day) AS prev,
         row_number() OVER (PARTITION BY {key} ORDER BY day DESC) AS last_rn
  FROM daily
), per_key AS (
  SELECT {key}, min(day) AS first_day,
         max(CASE WHEN prev IS NOT NULL AND prev IS DISTINCT FROM ROW({cols}) THEN day END) AS changed_day
  FROM changes GROUP BY {key}
), replayed AS (
  SELECT row_number() OVER (ORDER BY p.first_day, p.{key}) AS {surrogate}, p.{key},
         {", ".join(f"c.{a}" for a in attrs)},
         CAST(p.first_day AS TIMESTAMP) AS dwh_insert_date,
         CAST(coalesce(p.changed_day, p.first_day) AS TIMESTAMP) AS dwh_update_date
  FROM per_key p JOIN changes c ON p.{key} = c.{key} AND c.last_rn = 1
)
"""


_PROPERTY_REPLAY = WAREHOUSE_CTES + f"""
, valid_listings AS (
  SELECT stg_id, CAST(landed_at AS DATE) AS day, TRY_CAST(trim(property_id) AS BIGINT) AS property_id,
         {_property_attrs()}
  FROM stg_listings
  WHERE NOT {_blank('property_id')} AND NOT {_blank('city')} AND NOT {_blank('size_sqm')}
)""" + _replay("valid_listings", "property_id", "property_key", _PROPERTY_ATTR_NAMES)

UPSERT_DIM_PROPERTY_SCD1_SQL = _PROPERTY_REPLAY + f"""
SELECT property_key, property_id, {", ".join(_PROPERTY_ATTR_NAMES)}, dwh_insert_date, dwh_update_date,
       TRUE AS is_active
FROM replayed
"""

LISTING_INVENTORY_BY_STATUS_SQL = _PROPERTY_REPLAY + """
SELECT country_code, city, status, count(*) AS properties, avg(size_sqm) AS avg_size_sqm,
       min(listing_date) AS oldest_listing, max(listing_date) AS newest_listing
FROM replayed GROUP BY ALL
"""

_AGENT_ROWS = WAREHOUSE_CTES + f"""
, agent_rows AS (
  SELECT stg_id, CAST(landed_at AS DATE) AS day, TRY_CAST(trim(agent_id) AS BIGINT) AS agent_id,
         {_agent_attrs()}
  FROM stg_agents WHERE NOT {_blank('agent_id')}
)"""

UPSERT_DIM_AGENT_SCD1_SQL = _AGENT_ROWS + _replay("agent_rows", "agent_id", "agent_key", _AGENT_FIELDS) + f"""
SELECT agent_key, agent_id, {", ".join(_AGENT_FIELDS)}, dwh_insert_date, dwh_update_date FROM replayed
"""


def _as_text(c: str) -> str:
    if c == "hire_date":
        return f"strftime({c}, '%Y-%m-%d')"
    if c == "active":
        return f"CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END"
    return f"CAST({c} AS VARCHAR)"


AGENT_ROSTER_CHANGES_SQL = _AGENT_ROWS + f"""
, daily AS (
  SELECT agent_id, day, {", ".join(f"{_as_text(a)} AS {a}" for a in _AGENT_FIELDS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY agent_id, day ORDER BY stg_id DESC) AS rn FROM agent_rows)
  WHERE rn = 1
), paired AS (
  SELECT *, {", ".join(f"lag({a}) OVER w AS prev_{a}" for a in _AGENT_FIELDS)},
         row_number() OVER w AS n
  FROM daily WINDOW w AS (PARTITION BY agent_id ORDER BY day)
)
{" UNION ALL ".join(
    f"SELECT agent_id, day AS changed_on, '{a}' AS field_name, prev_{a} AS old_value, {a} AS new_value "
    f"FROM paired WHERE n > 1 AND prev_{a} IS DISTINCT FROM {a}" for a in _AGENT_FIELDS)}
"""


AMENITY_PRICE_PREMIUM_SQL = WAREHOUSE_CTES + """
, latest AS (
  SELECT * FROM fact_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY stg_id DESC) = 1
), sales AS (
  SELECT p.country_code, p.property_type, f.price_per_sqm_local AS price,
         coalesce([trim(x) FOR x IN string_split(p.amenities, '|') IF trim(x) <> ''], []) AS names
  FROM latest f JOIN dim_property p ON f.property_key = p.property_key
  WHERE f.transaction_type = 'Sale' AND f.size_sqm > 0 AND f.price_per_sqm_local IS NOT NULL
), found AS (
  SELECT DISTINCT country_code, property_type, unnest(names) AS amenity FROM sales
), sides AS (
  SELECT a.country_code, a.property_type, a.amenity, list_contains(s.names, a.amenity) AS has, s.price
  FROM found a JOIN sales s ON a.country_code IS NOT DISTINCT FROM s.country_code
                           AND a.property_type IS NOT DISTINCT FROM s.property_type
)
SELECT country_code, property_type, amenity, count(*) FILTER (has) AS sales_with,
       count(*) FILTER (NOT has) AS sales_without, avg(price) FILTER (has) AS avg_with,
       avg(price) FILTER (NOT has) AS avg_without,
       (avg(price) FILTER (has) / nullif(avg(price) FILTER (NOT has), 0) - 1) * 100 AS premium_pct
FROM sides GROUP BY ALL
"""

REJECT_SUMMARY_SQL = WAREHOUSE_CTES + """
, rej AS (
  SELECT 'listings' AS flow, l.stg_id, l.reject_reason, strftime(s.landed_at, '%Y-%m') AS landed_month,
         upper(trim(s.country_code)) AS country_code
  FROM listing_tagged l JOIN stg_listings s ON l.stg_id = s.stg_id WHERE l.reject_reason IS NOT NULL
  UNION ALL
  SELECT 'deals', d.stg_id, d.reject_reason, strftime(s.landed_at, '%Y-%m'), upper(trim(s.country_code))
  FROM deal_tagged d JOIN stg_transactions s ON d.stg_id = s.stg_id WHERE d.reject_reason IS NOT NULL
), staged AS (
  SELECT 'listings' AS flow, strftime(landed_at, '%Y-%m') AS landed_month, count(*) AS n
  FROM stg_listings GROUP BY ALL
  UNION ALL
  SELECT 'deals', strftime(landed_at, '%Y-%m'), count(*) FROM stg_transactions GROUP BY ALL
)
SELECT r.flow, r.landed_month, r.country_code, r.reject_reason, count(*) AS lines,
       count(*) / any_value(s.n) AS share
FROM rej r JOIN staged s ON r.flow = s.flow AND r.landed_month = s.landed_month
GROUP BY r.flow, r.landed_month, r.country_code, r.reject_reason
"""


AGENT_COMMISSION_RATE_DRIFT_SQL = WAREHOUSE_CTES + """
SELECT agent_id, year_number, deals, avg_commission_pct,
       lag(avg_commission_pct) OVER w AS prev_avg_commission_pct,
       avg_commission_pct - lag(avg_commission_pct) OVER w AS change_pct_points
FROM (SELECT agent_id, CAST(date_key // 10000 AS SMALLINT) AS year_number, count(*) AS deals,
             avg(commission_pct) AS avg_commission_pct
      FROM fact_sales GROUP BY ALL)
WINDOW w AS (PARTITION BY agent_id ORDER BY year_number)
"""

LISTING_PRICE_CHANGES_SQL = WAREHOUSE_CTES + f"""
SELECT *, CASE WHEN first_price <> 0 THEN (last_price - first_price) / abs(first_price) * 100 END AS change_pct
FROM (SELECT pid AS property_id, count(*) AS priced_lines, count(DISTINCT price) AS distinct_prices,
             arg_min(price, stg_id) AS first_price, arg_max(price, stg_id) AS last_price
      FROM (SELECT stg_id, {_whole('property_id')} AS pid, {_lenient('price_local')} AS price
            FROM stg_listings WHERE NOT {_blank('property_id')})
      WHERE pid IS NOT NULL AND price IS NOT NULL
      GROUP BY pid)
WHERE distinct_prices > 1
"""


RESULT_SQL = {
    "stage_listings": STAGE_LISTINGS_SQL,
    "stage_deals": STAGE_DEALS_SQL,
    "stage_agents": STAGE_AGENTS_SQL,
    "agent_line_quarantine": AGENT_LINE_QUARANTINE_SQL,
    "stage_rates": STAGE_RATES_SQL,
    "build_dim_property": BUILD_DIM_PROPERTY_SQL,
    "property_rejects": PROPERTY_REJECTS_SQL,
    "build_dim_agent": BUILD_DIM_AGENT_SQL,
    "build_dim_location": BUILD_DIM_LOCATION_SQL,
    "clean_deals": CLEAN_DEALS_SQL,
    "build_fact_sales": BUILD_FACT_SALES_SQL,
    "fact_rejects": FACT_REJECTS_SQL,
    "reconcile_loads": RECONCILE_LOADS_SQL,
    "sales_by_location": SALES_BY_LOCATION_SQL,
    "sales_by_property_type": SALES_BY_PROPERTY_TYPE_SQL,
    "agent_performance": AGENT_PERFORMANCE_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "buyer_analysis": BUYER_ANALYSIS_SQL,
    "full_dashboard": FULL_DASHBOARD_SQL,
    "days_on_market_buckets": DAYS_ON_MARKET_BUCKETS_SQL,
    "top_agents_by_country_year": TOP_AGENTS_BY_COUNTRY_YEAR_SQL,
    "agent_running_commission": AGENT_RUNNING_COMMISSION_SQL,
    "payment_method_share": PAYMENT_METHOD_SHARE_SQL,
    "buyer_nationality_share": BUYER_NATIONALITY_SHARE_SQL,
    "property_turnover": PROPERTY_TURNOVER_SQL,
    "sales_before_listing": SALES_BEFORE_LISTING_SQL,
    "country_mismatch_deals": COUNTRY_MISMATCH_DEALS_SQL,
    "median_price_per_sqm_by_city": MEDIAN_PRICE_PER_SQM_BY_CITY_SQL,
    "build_dim_currency": BUILD_DIM_CURRENCY_SQL,
    "convert_fact_to_usd": CONVERT_FACT_TO_USD_SQL,
    "usd_sales_by_country_month": USD_SALES_BY_COUNTRY_MONTH_SQL,
    "rate_gap_report": RATE_GAP_REPORT_SQL,
    "city_price_per_sqm_monthly": CITY_PRICE_PER_SQM_MONTHLY_SQL,
    "sale_to_list_ratio": SALE_TO_LIST_RATIO_SQL,
    "yoy_growth_by_country": YOY_GROWTH_BY_COUNTRY_SQL,
    "agent_hire_cohorts": AGENT_HIRE_COHORTS_SQL,
    "dashboard_slicer_cube": DASHBOARD_SLICER_CUBE_SQL,
    "commission_mismatch_audit": COMMISSION_MISMATCH_AUDIT_SQL,
    "duplicate_listing_lines": DUPLICATE_LISTING_LINES_SQL,
    "conflicting_agent_rows": CONFLICTING_AGENT_ROWS_SQL,
    "resent_deal_versions": RESENT_DEAL_VERSIONS_SQL,
    "price_outlier_flags": PRICE_OUTLIER_FLAGS_SQL,
    "late_arrivals_report": LATE_ARRIVALS_REPORT_SQL,
    "unmapped_category_values": UNMAPPED_CATEGORY_VALUES_SQL,
    "rental_yield_by_city": RENTAL_YIELD_BY_CITY_SQL,
    "field_profile": FIELD_PROFILE_SQL,
    "upsert_fact_latest_version": UPSERT_FACT_LATEST_VERSION_SQL,
    "check_warehouse_keys": CHECK_WAREHOUSE_KEYS_SQL,
    "amenity_price_premium": AMENITY_PRICE_PREMIUM_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "agent_commission_rate_drift": AGENT_COMMISSION_RATE_DRIFT_SQL,
    "listing_price_changes": LISTING_PRICE_CHANGES_SQL,
}
