"""Dimension builds: calendar, property, agent, location and currency.

Each build is a pure DataFrame plan over staged rows.  Strict conversions
fail the load from inside the written values, so a bad first listing line
stops the load when the dimension is written, not before.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propflow import schemas
from propflow.functions import cleanse as C
from propflow.operators.keys import assign_keys, range_bucket

CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2026, 12, 31)


def build_dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``; weeks start on Sunday.

    ``week_of_year`` counts Sunday-to-Saturday weeks with January 1 in
    week 1 (not ISO weeks).
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, days, 1, 1).select(d.alias("full_date"))
    fd = F.col("full_date")
    dow = F.dayofweek(fd)
    return base.select(
        C.date_key(fd).alias("date_key"),
        fd,
        dow.cast("short").alias("day_of_week"),
        F.date_format(fd, "EEEE").alias("day_name"),
        F.dayofmonth(fd).cast("short").alias("day_of_month"),
        F.dayofyear(fd).cast("short").alias("day_of_year"),
        (F.floor((F.dayofyear(fd) + F.dayofweek(F.trunc(fd, "year")) - 2) / 7) + 1)
        .cast("short").alias("week_of_year"),
        F.month(fd).cast("short").alias("month_number"),
        F.date_format(fd, "MMMM").alias("month_name"),
        F.quarter(fd).cast("short").alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(fd).cast("string")).alias("quarter_name"),
        F.year(fd).cast("short").alias("year_number"),
        dow.isin(1, 7).alias("is_weekend"),
        (~dow.isin(1, 7)).alias("is_weekday"),
    ).select(*schemas.DIM_DATE_COLUMNS)


def tag_listing_lines(stg_listings: DataFrame) -> DataFrame:
    """Every staged listing line with ``reject_reason`` (NULL when it is used).

    First lines are found per numeric property_id with an aggregation
    (min stg_id) and matched back on the unique stg_id, so a property with
    a huge number of lines never lands in a single task.
    """
    pid = C.strict_whole_number(F.col("property_id"), "stg_listings.property_id")
    lines = stg_listings.withColumn("_pid", F.when(~C.is_blank("property_id"), pid))
    firsts = (lines.filter(F.col("_pid").isNotNull())
              .groupBy("_pid").agg(F.min("stg_id").alias("stg_id"))
              .select("stg_id", F.lit(True).alias("_is_first")))
    tagged = lines.join(firsts, "stg_id", "left")
    reason = (F.when(F.col("_pid").isNull(), F.lit("missing_id"))
              .when(F.col("_is_first").isNull(), F.lit("duplicate"))
              .when(C.is_blank("city"), F.lit("missing_city"))
              .when(C.is_blank("size_sqm"), F.lit("missing_size")))
    return tagged.withColumn("reject_reason", reason).drop("_is_first")


def property_rejects(tagged: DataFrame) -> DataFrame:
    return (tagged.filter(F.col("reject_reason").isNotNull())
            .select("stg_id", "property_id", "source_file", "reject_reason"))


def clean_listing(df: DataFrame, run_ts, key_col: str = "_pid", keep=()) -> DataFrame:
    """Typed, cleaned property attributes of listing lines (strict).

    ``keep`` names extra columns passed through unchanged.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    ptype = C.clean_property_type(F.col("property_type"))
    return df.select(
        *keep,
        F.col(key_col).alias("property_id"),
        F.coalesce(ptype, C.fail("dim_property: property_type is NULL")).alias("property_type"),
        F.col("city"),
        C.clean_code("country_code").alias("country_code"),
        C.strict_decimal_number("size_sqm", "dim_property.size_sqm").alias("size_sqm"),
        C.strict_whole_number("bedrooms", "dim_property.bedrooms", "smallint").alias("bedrooms"),
        C.strict_whole_number("bathrooms", "dim_property.bathrooms", "smallint").alias("bathrooms"),
        C.strict_whole_number("floor_number", "dim_property.floor_number", "smallint").alias("floor_number"),
        C.strict_whole_number("year_built", "dim_property.year_built", "smallint").alias("year_built"),
        F.col("amenities"),
        C.parse_date_positional("listing_date", "dim_property.listing_date").alias("listing_date"),
        C.clean_status("status").alias("status"),
        ts.alias("dwh_insert_date"),
        ts.alias("dwh_update_date"),
        F.lit(True).alias("is_active"),
    )


def build_dim_property(tagged: DataFrame, run_ts) -> DataFrame:
    """Properties from their first staged line, keyed 1..n by property_id."""
    used = tagged.filter(F.col("reject_reason").isNull())
    cleaned = clean_listing(used, run_ts)
    keyed = assign_keys(cleaned, "property_key", [F.col("property_id")],
                        [range_bucket("property_id")])
    return keyed.select(*schemas.DIM_PROPERTY_COLUMNS)


def clean_agent(df: DataFrame, prefix: str = "", keep=()) -> DataFrame:
    """Typed, cleaned agent attributes from raw agent fields (strict).

    Raw fields are read from ``prefix + name`` columns.
    """
    def r(c: str):
        return F.col(f"{prefix}{c}")

    return df.select(
        *keep,
        C.strict_whole_number(r("agent_id"), "dim_agent.agent_id").alias("agent_id"),
        F.coalesce(r("agent_name"), C.fail("dim_agent: agent_name is NULL")).alias("agent_name"),
        r("agency").alias("agency"),
        r("specialization").alias("specialization"),
        r("country").alias("country"),
        C.blank_sentinel(r("phone")).alias("phone"),
        r("email").alias("email"),
        C.parse_date_positional(r("hire_date"), "dim_agent.hire_date").alias("hire_date"),
        C.parse_flag(r("active")).alias("active"),
        C.strict_whole_number(r("experience_years"), "dim_agent.experience_years", "smallint")
        .alias("experience_years"),
    )


def build_dim_agent(stg_agents: DataFrame, run_ts) -> DataFrame:
    """Distinct raw agent rows, cleaned; an agent_id may have several rows."""
    raw = (stg_agents.filter(~C.is_blank("agent_id"))
           .select(*schemas.AGENT_COLUMNS).distinct())
    ts = F.lit(run_ts).cast("timestamp_ntz")
    aid = C.strict_whole_number("agent_id", "dim_agent.agent_id")
    rows = raw.select(
        aid.alias("agent_id"),
        *[F.col(c).alias(f"_raw_{c}") for c in schemas.AGENT_COLUMNS],
    )
    order = [F.col("agent_id")] + [F.col(f"_raw_{c}").asc_nulls_first() for c in schemas.AGENT_COLUMNS]
    keyed = assign_keys(rows, "agent_key", order, [range_bucket("agent_id")])
    cleaned = clean_agent(keyed.drop("agent_id"), "_raw_", keep=["agent_key"])
    return cleaned.select("agent_key", *schemas.DIM_AGENT_COLUMNS[1:-2],
                          ts.alias("dwh_insert_date"), ts.alias("dwh_update_date"))


def build_dim_location(stg_listings: DataFrame, run_ts) -> DataFrame:
    """Distinct (city, country_code) of all staged listings, keyed in sort order.

    The number of locations is bounded by the distinct raw city spellings,
    so the keys are numbered in a single bucket.
    """
    pairs = (stg_listings.filter(~C.is_blank("city") & F.col("country_code").isNotNull())
             .select("city", C.clean_code("country_code").alias("country_code"))
             .distinct())
    keyed = assign_keys(pairs, "location_key", [F.col("city"), F.col("country_code")])
    return keyed.select(
        "location_key", "city", "country_code",
        C.country_name("country_code").alias("country_name"),
        C.region("country_code").alias("region"),
        F.lit(run_ts).cast("timestamp_ntz").alias("dwh_insert_date"),
    )


def counting_rates(stg_currency: DataFrame) -> DataFrame:
    """Rate entries that count: USD base, a fetch date and a positive rate."""
    rate = F.col("rate_to_base")
    ok = ((C.upper_code("base_currency") == "USD") & F.col("fetch_date").isNotNull()
          & rate.isNotNull() & ~F.isnan(rate) & (rate > 0))
    return (stg_currency.filter(ok)
            .select(C.upper_code("target_currency").alias("currency_code"),
                    F.col("fetch_date").alias("effective_date"), "fetched_at",
                    rate.alias("rate_to_usd")))


def build_dim_currency(stg_currency: DataFrame, currency_ref: DataFrame, run_ts) -> DataFrame:
    """One USD rate per currency and effective date, latest fetch winning.

    Bounded by currencies x calendar days, so small; currency names come
    from the currency list.
    """
    rates = counting_rates(stg_currency)
    best = rates.groupBy("currency_code", "effective_date").agg(
        F.max_by("rate_to_usd", F.struct("fetched_at", "rate_to_usd")).alias("rate_to_usd"))
    ref = currency_ref.select(
        F.col("currency_code"), "currency_name", "country_name")
    named = best.join(ref, "currency_code", "left")
    keyed = assign_keys(named, "currency_key", [F.col("currency_code"), F.col("effective_date")],
                        [F.col("currency_code")])
    return keyed.select(
        "currency_key", "currency_code", "currency_name", "country_name", "rate_to_usd",
        "effective_date", F.lit(run_ts).cast("timestamp_ntz").alias("dwh_insert_date"),
    )


def rate_gaps(dim_currency: DataFrame, currency_ref: DataFrame,
              start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """Maximal runs of calendar days on which a currency has no rate.

    A run lies between two consecutive rate days of a currency (or before
    its first, or after its last).  The window runs per currency over its
    rate days, which the calendar bounds.
    """
    lo, hi = F.lit(start), F.lit(end)
    have = (dim_currency.filter((F.col("effective_date") >= lo) & (F.col("effective_date") <= hi))
            .select("currency_code", F.col("effective_date").alias("day")).distinct())
    w = Window.partitionBy("currency_code").orderBy("day")
    prev = have.withColumn("_prev", F.lag("day").over(w))
    inner = prev.select(
        "currency_code",
        F.coalesce(F.date_add(F.col("_prev"), 1), lo).alias("gap_start"),
        F.date_sub(F.col("day"), 1).alias("gap_end"))
    tail = have.groupBy("currency_code").agg(F.max("day").alias("_last")).select(
        "currency_code", F.date_add(F.col("_last"), 1).alias("gap_start"), hi.alias("gap_end"))
    codes = currency_ref.select("currency_code").distinct()
    missing = codes.join(have.select("currency_code").distinct(), "currency_code", "left_anti") \
        .select("currency_code", lo.alias("gap_start"), hi.alias("gap_end"))
    runs = inner.unionByName(tail).unionByName(missing)
    runs = runs.join(codes, "currency_code", "left_semi")
    return (runs.filter(F.col("gap_start") <= F.col("gap_end"))
            .select("currency_code", "gap_start", "gap_end",
                    (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("days")))
