"""Market reports over the fact and the property dimension: price index, supply, time to close, comparables.

``deals`` is the fact with one row per transaction (its latest version).  Every plan first reduces
deals to few rows per property or cell, so a property with a large share of all deals stays cheap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions import cleanse as C
from propflow.plans.dimensions import CALENDAR_END, CALENDAR_START

COMPARABLES = 5
SIZE_BAND = 10  # square metres
ROLLING_DAYS = 28


def key_date(key: Column | str) -> Column:
    """The date of a yyyyMMdd number."""
    return F.to_date(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"), "yyyyMMdd")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


# ------------------------------------------------------- repeat-sales index


def _index_levels(pairs: pa.Table) -> pa.Table:
    """Least-squares levels of one country's quarters, 100 in the first quarter of each connected group."""
    first, second, count, change = (pairs[c].to_numpy().astype(float) for c in ("first", "second", "pairs", "change"))
    quarters, place = np.unique(np.concatenate([first, second]).astype(int), return_inverse=True)
    one, two = place[: len(first)], place[len(first) :]
    base, before = np.arange(len(quarters)), None
    while before is None or (base != before).any():
        before = base.copy()
        low = np.minimum(base[one], base[two])
        np.minimum.at(base, one, low)
        np.minimum.at(base, two, low)
    # Normal equations; a base quarter's own equation says that its level is 0.
    system, right = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    for a, b, sign in ((one, one, 1), (two, two, 1), (one, two, -1), (two, one, -1)):
        np.add.at(system, (a, b), sign * count)
    np.add.at(right, two, change)
    np.add.at(right, one, -change)
    bases = np.unique(base)
    system[bases], right[bases] = 0, 0
    system[bases, bases] = 1
    levels = np.linalg.solve(system, right)
    met = np.bincount(one, count, len(quarters)) + np.bincount(two, count, len(quarters))
    names = [f"{q // 4}-Q{q % 4 + 1}" for q in quarters.tolist()]
    return pa.table({"country_code": pa.array([pairs["country_code"][0].as_py()] * len(names), pa.string()), "quarter": names,
                     "base_quarter": [names[b] for b in base], "pairs": pa.array(met.astype(np.int64)),
                     "index_value": 100 * np.exp(levels)})


def repeat_sales_index(deals: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Quarterly price level per country from properties sold more than once.

    Only the first and last sale of a property in a quarter can belong to a pair that spans
    quarters, so two sales per property and quarter are enough.
    """
    quarter = (F.floor(F.col("date_key") / 10000) * 4 + F.floor((F.floor(F.col("date_key") / 100) % 100 - 1) / 3)).cast("int")
    sale = F.struct("date_key", "transaction_id", "sale_price_local")
    ends = (deals.filter(F.col("transaction_type") == "Sale").groupBy("property_key", quarter.alias("second"))
            .agg(F.min(sale).alias("opening"), F.max(sale).alias("closing")))
    in_turn = Window.partitionBy("property_key").orderBy("second")
    pairs = (ends.withColumn("first", F.lag("second").over(in_turn)).withColumn("earlier", F.lag("closing").over(in_turn))
             .filter("first is not null")
             .withColumn("change", F.ln(F.col("opening.sale_price_local") / F.col("earlier.sale_price_local"))))
    countries = dim_property.select("property_key", F.upper("country_code").alias("country_code"))
    return (pairs.join(countries, "property_key").groupBy("country_code", "first", "second")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))
            .groupBy("country_code").applyInArrow(
                _index_levels, "country_code string, quarter string, base_quarter string, pairs long, index_value double"))


# -------------------------------------------------- totals as known over time


def monthly_totals_as_known(typed_deals: DataFrame) -> DataFrame:
    """Each deal month's totals as known at every later month end.

    ``typed_deals`` has the clean deal columns and landed_at.  A version of a transaction adds its
    value when it lands and takes back the one before, so the history is read once, not once per month.
    """
    counting = typed_deals.filter(F.col("transaction_id").isNotNull() & F.col("transaction_date").isNotNull()
                                  & (F.col("sale_price_local") > 0) & (F.col("commission_pct") > 0))
    version = F.struct(F.date_format("transaction_date", "yyyy-MM").alias("deal_month"), "country_code",
                       F.col("sale_price_local").cast("decimal(38,8)").alias("value"))
    known = (counting.groupBy("transaction_id", _month_number(F.col("landed_at")).alias("month"))
             .agg(F.max_by(version, "stg_id").alias("now")))
    in_turn = Window.partitionBy("transaction_id").orderBy("month")
    steps = F.array(F.struct("now.*", F.lit(1).alias("deals")),
                    F.struct("before.deal_month", "before.country_code", (-F.col("before.value")).cast("decimal(38,8)").alias("value"),
                             F.lit(-1).alias("deals")))
    changes = (known.withColumn("before", F.lag("now").over(in_turn)).select("month", F.explode(steps).alias("step"))
               .filter("step.deal_month is not null")
               .groupBy(F.struct("step.deal_month", "step.country_code").alias("group"), "month")
               .agg(F.sum("step.deals").alias("deals"), F.sum("step.value").alias("value")))
    last = known.agg(F.max("month")).first()[0] or 0
    months = Window.partitionBy("group").orderBy("month")
    until = F.coalesce(F.lead("month").over(months) - 1, F.lit(last))
    totals = (changes.select("group", "month", until.alias("until"), F.sum("deals").over(months).alias("deals"),
                             F.sum("value").over(months).alias("total"))
              .select("group", "deals", "total", F.explode(F.sequence("month", "until")).alias("month")))
    totals = totals.filter("deals > 0")
    earlier = F.when(F.lag("month").over(months) == F.col("month") - 1, F.lag("total").over(months)).otherwise(0)
    return totals.select("group.deal_month", "group.country_code", _month_name(F.col("month")).alias("as_of_month"), "deals",
                         F.col("total").cast("double").alias("total_value"),
                         F.round(F.col("total") - earlier, 2).cast("double").alias("value_change"))


# ------------------------------------------------------------ time to close


def unsold_share_curve(deals: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Share of listed properties without a deal after each number of days, open ones included.

    Durations are counted per group first; running totals and products run over those counts.
    """
    last = F.lit(deals.agg(F.max(key_date("date_key"))).first()[0]).cast("date")
    listed = (dim_property.select("property_key", "country_code", "property_type", "listing_date")
              .filter((F.col("listing_date") != F.lit(C.UNKNOWN_DATE).cast("date")) & (F.col("listing_date") <= last)))
    days = deals.select("property_key", key_date("date_key").alias("deal_date")).distinct()
    closed = (days.join(listed.select("property_key", "listing_date"), "property_key").filter("deal_date >= listing_date")
              .groupBy("property_key").agg(F.min("deal_date").alias("deal_date")))
    counts = (listed.join(closed, "property_key", "left")
              .groupBy(F.struct("country_code", "property_type").alias("group"),
                       F.datediff(F.coalesce("deal_date", last), "listing_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("properties"), F.count("deal_date").alias("closed")))
    by_day = Window.partitionBy("group").orderBy("day")
    at_risk = F.sum("properties").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    curve = counts.withColumn("at_risk", at_risk).filter("closed > 0")
    return curve.select("group.country_code", "group.property_type", "day", "at_risk", "closed",
                        F.product(1 - F.col("closed") / F.col("at_risk")).over(by_day).alias("unsold_share"))


# -------------------------------------------------------------- comparables


def comparable_sales(properties: DataFrame, deals: DataFrame) -> DataFrame:
    """For every available property the latest sales of comparable ones.

    All listings of a cell (place, type, bedrooms and size band) share its few latest sales: one
    more than needed, as a listing may itself be among them.
    """
    cell = F.struct("country_code", "city", "property_type", "bedrooms", F.floor(F.col("size_sqm") / SIZE_BAND).alias("band"))
    placed = properties.filter("size_sqm > 0").select("property_id", "status", cell.alias("cell"))
    sale = F.struct("date_key", "transaction_id", "property_id", "sale_price_local", "price_per_sqm_local")
    sales = (deals.filter(F.col("transaction_type") == "Sale").groupBy("property_id").agg(F.max(sale).alias("sale"))
             .join(placed.select("property_id", "cell"), "property_id"))
    latest = Window.partitionBy("cell").orderBy(F.desc("sale.date_key"), F.desc("sale.transaction_id"))
    shared = (sales.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= COMPARABLES + 1)
              .groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("place", "sale"))).alias("sales")))
    others = F.slice(F.filter("sales", lambda s: s["sale"]["property_id"] != F.col("property_id")), 1, COMPARABLES)
    return (placed.filter(F.col("status") == "Available").join(shared, "cell")
            .select("property_id", F.posexplode(others))
            .select("property_id", (F.col("pos") + 1).alias("rank"), F.col("col.sale.property_id").alias("comparable_property_id"),
                    "col.sale.transaction_id", key_date(F.col("col.sale.date_key")).alias("sale_date"),
                    "col.sale.sale_price_local", "col.sale.price_per_sqm_local"))


# ------------------------------------------------------------------- supply


def months_of_supply(deals: DataFrame, dim_property: DataFrame, status_history: DataFrame) -> DataFrame:
    """Properties available at each month end against the month's deals.

    A property counts from the month of an 'Available' version until the month of the next version
    or deal.  Each such span adds one at its start and takes it back after its end.
    """
    first, last = (d.year * 12 + d.month - 1 for d in (CALENDAR_START, CALENDAR_END))
    group = F.struct("country_code", "property_type").alias("group")
    groups = dim_property.select("property_id", "property_key", group)
    spans = (status_history.filter(F.col("status") == "Available")
             .select("property_id", "version", F.to_date("valid_from").alias("since"), F.to_date("valid_to").alias("next"))
             .join(groups.select("property_id", "property_key", "group"), "property_id"))
    days = deals.select("property_key", key_date("date_key").alias("deal_date")).distinct()
    closing = (spans.join(days, "property_key").filter("deal_date >= since").groupBy("property_id", "version")
               .agg(F.min("deal_date").alias("deal_date")))
    ends = F.least(_month_number(F.col("next")), _month_number(F.col("deal_date")), F.lit(last + 1))
    open_ = (spans.join(closing, ["property_id", "version"], "left")
             .select("group", F.greatest(_month_number(F.col("since")), F.lit(first)).alias("start"), ends.alias("end"))
             .filter("start < end"))
    changes = (open_.select("group", F.explode(F.array(F.struct(F.col("start").alias("month"), F.lit(1).alias("step")),
                                                       F.struct(F.col("end").alias("month"), F.lit(-1).alias("step")))).alias("c"))
               .select("group", "c.month", F.col("c.step").alias("step"), F.lit(0).alias("deal")))
    dealt = (deals.join(groups.select("property_key", "group"), "property_key")
             .select("group", _month_number(key_date("date_key")).alias("month"), F.lit(0).alias("step"), F.lit(1).alias("deal")))
    every = (dim_property.select(group).distinct()
             .select("group", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month"), F.lit(0).alias("step"), F.lit(0).alias("deal")))
    months = (changes.unionByName(dealt).unionByName(every).groupBy("group", "month")
              .agg(F.sum("step").alias("step"), F.sum("deal").alias("deals")))
    available = F.sum("step").over(Window.partitionBy("group").orderBy("month"))
    return (months.withColumn("available", available)
            .filter(F.col("month").between(first, last) & ((F.col("available") > 0) | (F.col("deals") > 0)))
            .select("group.country_code", "group.property_type", _month_name(F.col("month")).alias("year_month"), "available", "deals",
                    F.when(F.col("deals") > 0, F.col("available") / F.col("deals")).alias("months_of_supply")))


# ----------------------------------------------------------------- calendar


def daily_market_calendar(dim_date: DataFrame, dim_property: DataFrame, deals: DataFrame) -> DataFrame:
    """Every day of the calendar with its new listings and deals, and their totals over four weeks."""
    listed = dim_property.groupBy(C.date_key("listing_date").alias("date_key")).agg(F.count(F.lit(1)).alias("new_listings"))
    dealt = deals.groupBy("date_key").agg(F.count(F.lit(1)).alias("deals"))
    days = dim_date.join(listed, "date_key", "left").join(dealt, "date_key", "left").na.fill(0, ["new_listings", "deals"])
    recent = Window.orderBy("date_key").rowsBetween(1 - ROLLING_DAYS, 0)  # one row per day of the calendar
    return days.select(*dim_date.columns, "new_listings", "deals", F.sum("new_listings").over(recent).alias("new_listings_28d"),
                       F.sum("deals").over(recent).alias("deals_28d"))
