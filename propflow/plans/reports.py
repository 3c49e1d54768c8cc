"""Analytical reports over the warehouse and audits of the raw feeds.

Every report is a grouped aggregate over the fact (with small dimension
lookups), so hot groups are pre-aggregated in each task before the shuffle.
Windows only run over already-aggregated rows whose count per partition is
bounded (months per agent, years per country), never over raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow import schemas
from propflow.functions import cleanse as C
from propflow.functions.aggregates import count_where, mean_int, sum_or_zero
from propflow.operators.ranking import exact_percentiles
from propflow.operators.relational import split_hot_join


def _year(df: DataFrame) -> F.Column:
    return (F.col("date_key") / 10000).cast("int").cast("short")


def _month(df: DataFrame) -> F.Column:
    return ((F.col("date_key") / 100).cast("int") % 100).cast("short")


def _txn_date() -> F.Column:
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def _sales_with_size(fact: DataFrame) -> DataFrame:
    return fact.filter((F.col("transaction_type") == "Sale") & (F.col("size_sqm") > 0))


def city_price_per_sqm_monthly(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "city", F.col("country_code").alias("_loc_cc"))
    j = _sales_with_size(fact).join(loc, "location_key")
    priced = F.col("sale_price_local").isNotNull()
    return j.groupBy(F.col("city"), F.col("_loc_cc").alias("country_code"),
                     _year(j).alias("year_number"), _month(j).alias("month_number")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("price_per_sqm_local").alias("avg_price_per_sqm"),
        F.sum("size_sqm").alias("total_area"),
        (F.sum(F.when(priced, F.col("sale_price_local")))
         / F.sum(F.when(priced, F.col("size_sqm")))).alias("value_per_sqm"),
    )


def _sales_by_city_type(fact: DataFrame, dim_location: DataFrame, dim_property: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "city", F.col("country_code").alias("_loc_cc"))
    prop = dim_property.select("property_key", "property_type")
    return (_sales_with_size(fact).join(loc, "location_key").join(prop, "property_key")
            .withColumnRenamed("_loc_cc", "loc_country_code"))


def median_price_per_sqm_by_city(fact: DataFrame, dim_location: DataFrame,
                                 dim_property: DataFrame) -> DataFrame:
    rows = _sales_by_city_type(fact, dim_location, dim_property)
    keys = ["city", "loc_country_code", "property_type"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales"))
    med = exact_percentiles(rows, keys, "price_per_sqm_local", {"median_price_per_sqm": 0.5})
    out = counts.join(med, keys, "left")
    return out.select("city", F.col("loc_country_code").alias("country_code"), "property_type",
                      "sales", "median_price_per_sqm")


def approx_median_price_per_sqm(fact: DataFrame, dim_location: DataFrame,
                                dim_property: DataFrame) -> DataFrame:
    rows = _sales_by_city_type(fact, dim_location, dim_property).filter(
        F.col("price_per_sqm_local").isNotNull())
    return rows.groupBy("city", F.col("loc_country_code").alias("country_code"), "property_type").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price_per_sqm_local", 0.5, 10000).alias("approx_median"),
    )


def sale_to_list_ratio(fact: DataFrame, first_listings: DataFrame, dim_property: DataFrame) -> DataFrame:
    sales = fact.filter(F.col("transaction_type") == "Sale")
    lst = first_listings.select("property_id", "list_price")
    prop = dim_property.select("property_key", "property_type")
    j = (split_hot_join(sales, lst, "property_id", "inner").join(prop, "property_key")
         .filter(F.col("list_price") > 0))
    ratio = F.col("sale_price_local") / F.col("list_price")
    j = j.withColumn("_ratio", ratio)
    return j.groupBy("country_code", "property_type", _year(j).alias("year_number")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg("_ratio").alias("avg_ratio"),
        count_where(F.col("_ratio") < 1).alias("below_list"),
        count_where(F.col("_ratio") > 1).alias("above_list"),
    )


def days_on_market_buckets(fact: DataFrame) -> DataFrame:
    d = F.col("days_on_market")
    bucket = (F.when(d.isNull(), F.lit("unknown"))
              .when(d < 0, F.lit("before_listing"))
              .when(d <= 30, F.lit("0-30"))
              .when(d <= 90, F.lit("31-90"))
              .when(d <= 180, F.lit("91-180"))
              .when(d <= 365, F.lit("181-365"))
              .otherwise(F.lit("over_365")))
    per = fact.groupBy("transaction_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("deals"), F.avg(d.cast("double")).alias("avg_days"))
    total = Window.partitionBy("transaction_type")
    return per.withColumn("share", F.col("deals") / F.sum("deals").over(total))


def top_agents_by_country_year(fact: DataFrame, top: int = 10) -> DataFrame:
    per = fact.groupBy("country_code", _year(fact).alias("year_number"), "agent_id").agg(
        sum_or_zero("commission_amount").alias("total_commission"),
        F.count(F.lit(1)).alias("deals"))
    w = Window.partitionBy("country_code", "year_number").orderBy(
        F.col("total_commission").desc(), F.col("agent_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select(
        "country_code", "year_number", F.col("rank").cast("int"), "agent_id", "total_commission", "deals")


def agent_running_commission(fact: DataFrame) -> DataFrame:
    ym = F.date_format(_txn_date(), "yyyy-MM")
    per = fact.groupBy("agent_id", ym.alias("year_month")).agg(
        F.count(F.lit(1)).alias("deals"),
        sum_or_zero("commission_amount").alias("monthly_commission"))
    w = Window.partitionBy("agent_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_commission", F.sum("monthly_commission").over(w))


def yoy_growth_by_country(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "country_name")
    j = fact.join(loc, "location_key")
    per = j.groupBy("country_name", "transaction_type", _year(j).alias("year_number")).agg(
        F.count(F.lit(1)).alias("deals"), F.sum("sale_price_local").alias("total_value"))
    prev = per.select(
        "country_name", "transaction_type",
        (F.col("year_number") + 1).cast("short").alias("year_number"),
        F.col("total_value").alias("prev_total_value"))
    cond = [per[k].eqNullSafe(prev[k]) for k in ("country_name", "transaction_type", "year_number")]
    out = per.join(prev, cond, "left").select(per["*"], prev["prev_total_value"])
    growth = F.when(F.col("prev_total_value") != 0,
                    (F.col("total_value") - F.col("prev_total_value")) / F.col("prev_total_value") * 100)
    return out.withColumn("growth_pct", growth)


def payment_method_share(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "country_name")
    j = fact.join(loc, "location_key")
    per = j.groupBy("country_name", "payment_method").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("sale_price_local").alias("_value"))
    tot = per.groupBy("country_name").agg(F.sum("deals").alias("_deals_all"),
                                          F.sum("_value").alias("_value_all"))
    out = per.join(tot, "country_name")
    return out.select(
        "country_name", "payment_method", "deals",
        (F.col("deals") / F.col("_deals_all")).alias("share"),
        F.when(F.col("_value_all") != 0, F.col("_value") / F.col("_value_all")).alias("value_share"))


def buyer_nationality_share(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "country_name")
    nat = F.when(C.is_blank("buyer_nationality"), F.lit("unknown")) \
        .otherwise(F.lower(F.trim("buyer_nationality")))
    j = fact.join(loc, "location_key").withColumn("_nat", nat)
    per = j.groupBy("country_name", F.col("_nat").alias("buyer_nationality")).agg(
        F.count(F.lit(1)).alias("deals"), F.avg("sale_price_local").alias("avg_price"))
    tot = per.groupBy("country_name").agg(F.sum("deals").alias("_all"))
    out = per.join(tot, "country_name")
    return out.select("country_name", "buyer_nationality", "deals",
                      (F.col("deals") / F.col("_all")).alias("share"), "avg_price")


def property_turnover(fact: DataFrame) -> DataFrame:
    """Deals per property, ranked by deal count (1, 1, 3 for ties).

    The rank is 1 + the number of properties with more deals, computed from
    the histogram of deal counts: distinct counts are at most sqrt(2 x rows),
    so that small table is the only one ranked in a single task.
    """
    t = F.col("transaction_type")
    d = _txn_date()
    per = fact.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("deals"),
        count_where(t == "Sale").alias("sales"),
        count_where(t == "Rent").alias("rentals"),
        F.min(d).alias("first_deal"),
        F.max(d).alias("last_deal"),
        F.sum("sale_price_local").alias("total_value"))
    hist = per.groupBy("deals").agg(F.count(F.lit(1)).alias("_props"))
    above = Window.orderBy(F.col("deals").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("deals", (F.coalesce(F.sum("_props").over(above), F.lit(0)) + 1)
                        .cast("int").alias("turnover_rank"))
    return per.join(F.broadcast(ranks), "deals").select(
        "property_id", "deals", "sales", "rentals", "first_deal", "last_deal", "total_value",
        "turnover_rank")


def agent_hire_cohorts(dim_agent: DataFrame, fact: DataFrame) -> DataFrame:
    first = (dim_agent.groupBy("agent_id")
             .agg(F.min_by("hire_date", "agent_key").alias("hire_date")))
    cohort = first.select("agent_id", F.year("hire_date").cast("int").alias("hire_year"))
    per_agent = fact.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("_deals"), F.sum("commission_amount").alias("_comm"))
    j = cohort.join(per_agent, "agent_id", "left")
    out = j.groupBy("hire_year").agg(
        F.countDistinct("agent_id").alias("agents"),
        F.count("_deals").alias("agents_with_deals"),
        F.coalesce(F.sum("_deals"), F.lit(0)).alias("deals"),
        sum_or_zero("_comm").alias("total_commission"))
    return out.withColumn("deals_per_agent", F.col("deals") / F.col("agents"))


def dashboard_slicer_cube(fact: DataFrame, dim_location: DataFrame, dim_date: DataFrame,
                          dim_property: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "region")
    cal = dim_date.select("date_key", "year_number")
    prop = dim_property.select("property_key", "property_type")
    j = fact.join(loc, "location_key").join(cal, "date_key").join(prop, "property_key")
    # A cube repeats its input once per subtotal, so it gets sums and counts, not deals.
    keys = ["region", "year_number", "property_type"]
    cells = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("sale_price_local").alias("value"), F.count("sale_price_local").alias("priced"),
        F.sum("commission_amount").alias("commission"),
        F.sum("days_on_market").alias("days"), F.count("days_on_market").alias("dated"))
    return cells.cube(*keys).agg(
        F.grouping_id(*keys).cast("int").alias("grouping_id"),
        F.sum("deals").alias("total_transactions"),
        F.sum("value").alias("total_value"),
        (F.sum("value") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_price"),
        F.sum("commission").alias("total_commission"),
        mean_int(F.sum("days"), F.sum("dated")).alias("avg_days_on_market"),
    )


def usd_sales_by_country_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = dim_date.select("date_key", "year_number", "month_number")
    j = fact.join(cal, "date_key")
    converted = F.col("sale_price_usd").isNotNull()
    return j.groupBy("country_code", "year_number", "month_number", "transaction_type").agg(
        F.count(F.lit(1)).alias("deals"),
        count_where(converted).alias("deals_converted"),
        F.sum("sale_price_usd").alias("total_usd"),
        F.avg(F.when(converted & (F.col("size_sqm") > 0), F.col("price_per_sqm_usd")))
        .alias("avg_usd_price_per_sqm"),
    )


def commission_mismatch_audit(fact: DataFrame) -> DataFrame:
    """Deals whose commission is missing or more than 0.01 off; compared as decimals, so 0.01 is not more."""
    money = "decimal(24,6)"
    expected = F.round(F.abs(F.col("sale_price_local").cast(money) * F.col("commission_pct").cast(money) / 100), 2)
    diff = F.col("commission_amount").cast(money) - expected.cast(money)
    return fact.filter(F.col("commission_amount").isNull() | (F.abs(diff) > F.lit("0.01").cast(money))).select(
        "fact_id", "transaction_id", "commission_amount", expected.cast("double").alias("expected_commission"),
        diff.cast("double").alias("difference"))


def duplicate_listing_lines(stg_listings: DataFrame) -> DataFrame:
    lines = stg_listings.filter(~C.is_blank("property_id"))
    version = F.struct(*[F.col(c) for c in schemas.LISTING_COLUMNS])
    per = lines.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(version).alias("distinct_versions"),
        F.countDistinct("source_file").alias("files"))
    return per.filter(F.col("lines") > 1).withColumn(
        "same_file_repeats", F.col("lines") - F.col("files"))


def conflicting_agent_rows(dim_agent: DataFrame) -> DataFrame:
    fields = ["agent_name", "agency", "specialization", "country", "phone", "email", "hire_date",
              "active", "experience_years"]
    aggs = [F.count(F.lit(1)).alias("versions"), F.min("agent_key").alias("min_agent_key"),
            F.max("agent_key").alias("max_agent_key")]
    for f in fields:
        # distinct values with NULL counted as a value of its own
        aggs.append(F.countDistinct(F.struct(F.col(f).alias("v"))).alias(f"_d_{f}"))
    per = dim_agent.groupBy("agent_id").agg(*aggs).filter(F.col("versions") > 1)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{f}") > 1, F.lit(f)) for f in fields]),
        lambda x: x.isNotNull())
    return per.select("agent_id", "versions", "min_agent_key", "max_agent_key",
                      differing.alias("differing_fields"))


def country_mismatch_deals(clean_deals: DataFrame, first_listings: DataFrame) -> DataFrame:
    lst = first_listings.select("property_id", "listing_country")
    j = split_hot_join(clean_deals.filter(F.col("property_id").isNotNull()), lst, "property_id", "inner")
    return j.filter(~F.col("country_code").eqNullSafe(F.col("listing_country"))).select(
        "stg_id", "transaction_id", F.col("country_code").alias("deal_country"), "listing_country")


def sales_before_listing(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("days_on_market") < 0).select(
        "fact_id", "transaction_id", "property_id", "transaction_type", "days_on_market")


def resent_deal_versions(deal_feed: DataFrame, fact: DataFrame) -> DataFrame:
    lines = deal_feed.filter(F.col("transaction_id").isNotNull()).withColumn(
        "_tid", C.strict_whole_number("transaction_id", "deal_feed.transaction_id"))
    version = F.struct(*[F.col(c) for c in schemas.DEAL_COLUMNS])
    per = lines.groupBy(F.col("_tid").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(version).alias("distinct_versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    per = per.filter(F.col("lines") > 1)
    loaded = fact.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("loaded_versions"))
    out = per.join(loaded, "transaction_id", "left")
    return out.withColumn("loaded_versions", F.coalesce("loaded_versions", F.lit(0)).cast("long"))


def price_outlier_flags(fact: DataFrame, dim_property: DataFrame) -> DataFrame:
    prop = dim_property.select("property_key", "property_type")
    sales = (_sales_with_size(fact).filter(F.col("price_per_sqm_local").isNotNull())
             .join(prop, "property_key"))
    keys = ["country_code", "property_type"]
    q = exact_percentiles(sales, keys, "price_per_sqm_local", {"_q1": 0.25, "_q3": 0.75})
    fences = q.select(*[F.col(k).alias(f"_f_{k}") for k in keys],
                      (F.col("_q1") - 3 * (F.col("_q3") - F.col("_q1"))).alias("low_fence"),
                      (F.col("_q3") + 3 * (F.col("_q3") - F.col("_q1"))).alias("high_fence"))
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in keys]
    j = sales.join(F.broadcast(fences), cond)  # a row per country and property type
    v = F.col("price_per_sqm_local")
    return j.filter((v < F.col("low_fence")) | (v > F.col("high_fence"))).select(
        "fact_id", "country_code", "property_type", "price_per_sqm_local", "low_fence", "high_fence")


def late_arrivals_report(clean_deals: DataFrame, stg_landing: DataFrame) -> DataFrame:
    """``stg_landing`` maps stg_id to the landed_at of the deal's feed line."""
    j = clean_deals.filter(F.col("transaction_date").isNotNull()).join(stg_landing, "stg_id")
    delay = F.datediff(F.to_date("landed_at"), F.col("transaction_date"))
    j = j.withColumn("_delay", delay)
    return j.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"), "country_code").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(F.col("_delay") > 7).alias("late_lines"),
        count_where(F.col("_delay") > 30).alias("very_late_lines"),
        count_where(F.col("_delay") < 0).alias("early_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"))


def unmapped_category_values(dim_property: DataFrame, clean_deals: DataFrame) -> DataFrame:
    def unmapped(df: DataFrame, column: str) -> DataFrame:
        ok = F.col(column).isin(C.CANONICAL_VALUES[column])
        return (df.filter(~F.coalesce(ok, F.lit(False)))
                .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(column).alias("column_name"), "value", "rows"))

    return (unmapped(dim_property, "property_type")
            .unionByName(unmapped(dim_property, "status"))
            .unionByName(unmapped(clean_deals, "transaction_type"))
            .unionByName(unmapped(clean_deals, "payment_method")))


def approx_distinct_properties_per_agent(fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct properties per agent and year from mergeable HLL sketches.

    The sketches keep exact coupon lists while a group is small and switch
    to a 2^16-register HLL (about 0.4% relative error) once it is large, so
    small groups come out exact and large ones stay far inside 5%.
    """
    per = fact.groupBy("agent_id", _year(fact).alias("year_number")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.hll_sketch_estimate(F.hll_sketch_agg("property_id", lg_config_k)).alias("_approx"))
    return per.select("agent_id", "year_number", "deals",
                      F.least(F.col("_approx"), F.col("deals")).alias("approx_properties"))


def rental_yield_by_city(fact: DataFrame, dim_location: DataFrame, dim_property: DataFrame) -> DataFrame:
    loc = dim_location.select("location_key", "city", F.col("country_code").alias("_loc_cc"))
    prop = dim_property.select("property_key", "property_type")
    rows = (fact.filter((F.col("size_sqm") > 0) & F.col("sale_price_local").isNotNull())
            .join(loc, "location_key").join(prop, "property_key"))
    t = F.col("transaction_type")
    per = rows.groupBy("city", F.col("_loc_cc").alias("country_code"), "property_type").agg(
        count_where(t == "Rent").alias("rents"),
        count_where(t == "Sale").alias("sales"),
        (F.sum(F.when(t == "Rent", F.col("sale_price_local")))
         / F.sum(F.when(t == "Rent", F.col("size_sqm")))).alias("rent_per_sqm"),
        (F.sum(F.when(t == "Sale", F.col("sale_price_local")))
         / F.sum(F.when(t == "Sale", F.col("size_sqm")))).alias("sale_per_sqm"))
    return per.filter((F.col("rents") > 0) & (F.col("sales") > 0)).withColumn(
        "gross_yield_pct", F.col("rent_per_sqm") / F.col("sale_per_sqm") * 100)


def amenity_price_premium(deals: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Mean sale price per square metre with and without each amenity, per country and property type.

    ``deals`` has one row per transaction.  Sales without an amenity are the group's total less
    those with it, so no sale is paired with amenities it lacks; decimal sums keep that exact.
    """
    keys = ["country_code", "property_type"]
    prop = dim_property.select("property_key", *keys, "amenities")
    names = F.array_distinct(F.filter(F.transform(F.split("amenities", r"\|"), F.trim), lambda name: name != ""))
    sales = (_sales_with_size(deals).filter(F.col("price_per_sqm_local").isNotNull())
             .select("property_key", F.col("price_per_sqm_local").cast("decimal(20,2)").alias("price"))
             .join(prop, "property_key").select(*keys, "price", names.alias("names")))
    everything = sales.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("price").alias("_value"))
    found = sales.select(*keys, "price", F.explode("names").alias("amenity")).groupBy(*keys, "amenity").agg(
        F.count(F.lit(1)).alias("sales_with"), F.sum("price").alias("_value_with"))
    without = F.col("_sales") - F.col("sales_with")
    avg_without = (F.col("_value") - F.col("_value_with")).cast("double") / F.nullif(without, F.lit(0))
    out = (found.join(everything, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
           .withColumn("avg_with", F.col("_value_with").cast("double") / F.col("sales_with"))
           .withColumn("avg_without", avg_without))
    return out.select(*keys, "amenity", "sales_with", without.alias("sales_without"), "avg_with", "avg_without",
                      ((F.col("avg_with") / F.nullif("avg_without", F.lit(0.0)) - 1) * 100).alias("premium_pct"))


def reject_summary(rejects: DataFrame, staged: DataFrame, flow: str) -> DataFrame:
    """Rejected lines per reason, landing month and feed country, for data-quality tracking.

    ``rejects`` holds stg_id and reject_reason; ``staged`` the staged lines
    (for their landing time and raw country code).  ``share`` is the reason's
    part of all lines staged in that landing month.
    """
    month = F.date_format("landed_at", "yyyy-MM")
    lines = staged.select("stg_id", month.alias("landed_month"),
                          C.upper_code("country_code").alias("country_code"))
    per_month = lines.groupBy("landed_month").agg(F.count(F.lit(1)).alias("_staged"))
    j = rejects.select("stg_id", "reject_reason").join(lines, "stg_id")
    per = j.groupBy("landed_month", "country_code", "reject_reason").agg(
        F.count(F.lit(1)).alias("lines"))
    return per.join(per_month, "landed_month").select(
        F.lit(flow).alias("flow"), "landed_month", "country_code", "reject_reason", "lines",
        (F.col("lines") / F.col("_staged")).alias("share"))


def agent_commission_rate_drift(fact: DataFrame) -> DataFrame:
    """Each agent's mean commission rate per year and its change from the agent's previous year.

    Per-agent windows run over at most one row per calendar year.
    """
    per = fact.groupBy("agent_id", _year(fact).alias("year_number")).agg(
        F.count(F.lit(1)).alias("deals"), F.avg("commission_pct").alias("avg_commission_pct"))
    w = Window.partitionBy("agent_id").orderBy("year_number")
    prev = F.lag("avg_commission_pct").over(w)
    return per.select("agent_id", "year_number", "deals", "avg_commission_pct",
                      prev.alias("prev_avg_commission_pct"),
                      (F.col("avg_commission_pct") - prev).alias("change_pct_points"))


def listing_price_changes(stg_listings: DataFrame) -> DataFrame:
    """Properties whose asking price changed across their listing lines.

    First and last prices are taken by arrival id with min_by / max_by, so
    a property listed in every file is reduced map-side, never in one task.
    """
    lines = stg_listings.filter(~C.is_blank("property_id")).select(
        "stg_id", C.whole_number_or_null("property_id").alias("property_id"),
        C.lenient_number("price_local").alias("price"))
    lines = lines.filter(F.col("property_id").isNotNull() & F.col("price").isNotNull())
    per = lines.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min_by("price", "stg_id").alias("first_price"),
        F.max_by("price", "stg_id").alias("last_price"))
    change = F.when(F.col("first_price") != 0,
                    (F.col("last_price") - F.col("first_price")) / F.abs(F.col("first_price")) * 100)
    return per.filter(F.col("distinct_prices") > 1).withColumn("change_pct", change)
