"""The sales fact: cleaned deal lines matched to their listing and dimensions.

Plan shape: deals are joined once to a listing-side table keyed by
property_id (first listing line per property, pre-joined to the property
dimension), then to the small location and agent lookups.  Every deal line
is tagged with its first failed check, so loaded plus rejected lines
always equal the staged lines.  A hot property (one property may own a
large share of all deals) is handled by adaptive skew-join splitting of
the deal side; the listing side holds one row per property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from propflow import schemas
from propflow.functions import cleanse as C
from propflow.operators.keys import assign_keys, range_bucket
from propflow.operators.quality import first_failure
from propflow.operators.relational import (
    first_per_key, lookup, lowest_key_per_natural_key, split_hot_join,
)
from propflow.plans.dimensions import CALENDAR_END, CALENDAR_START

CLEAN_DEAL_COLUMNS = [
    "stg_id", "transaction_id", "property_id", "agent_id", "transaction_type", "sale_price_local",
    "currency_code", "commission_pct", "commission_amount", "transaction_date",
    "buyer_nationality", "payment_method", "country_code",
]


def clean_deals(stg_deals: DataFrame, *keep: str) -> DataFrame:
    """Typed transaction lines: strict ids, lenient numbers and dates; ``keep`` names staged columns to keep as well."""
    return typed_deals(stg_deals, *keep).select(*CLEAN_DEAL_COLUMNS, *keep)


def typed_deals(stg_deals: DataFrame, *keep: str) -> DataFrame:
    """clean_deals columns plus ``_date_blank`` (raw date NULL or blank)."""
    return stg_deals.select(
        "stg_id",
        C.strict_whole_number("transaction_id", "clean_deals.transaction_id").alias("transaction_id"),
        C.strict_whole_number("property_id", "clean_deals.property_id").alias("property_id"),
        C.strict_whole_number("agent_id", "clean_deals.agent_id").alias("agent_id"),
        "transaction_type",
        C.lenient_number("sale_price_local").alias("sale_price_local"),
        "currency_code",
        C.lenient_number("commission_pct").alias("commission_pct"),
        C.lenient_number("commission_amount").alias("commission_amount"),
        C.parse_date_lenient("transaction_date").alias("transaction_date"),
        "buyer_nationality",
        C.clean_payment_method("payment_method").alias("payment_method"),
        C.clean_code("country_code").alias("country_code"),
        C.is_blank("transaction_date").alias("_date_blank"),
        *keep,
    )


#: What deals can take from a listing line: its staged column and how that is read.
LISTING_VALUES = {
    "listing_stg_id": ("stg_id", F.col),
    "listing_city": ("city", F.col),
    "listing_country": ("country_code", C.clean_code),
    "listing_size": ("size_sqm", C.lenient_number),
    "listing_date": ("listing_date", C.parse_date_lenient),
    "list_price": ("price_local", C.lenient_number),
}


def first_listing_lines(stg_listings: DataFrame, dedupe: bool = True, values: Sequence[str] = tuple(LISTING_VALUES)) -> DataFrame:
    """The first-arriving staged line of each numeric property_id.

    Columns: property_id and ``values``, names of LISTING_VALUES.  Only these are shuffled.
    With ``dedupe=False`` every line is kept, so a deal matches every
    listing line of its property (one fact row per pair).
    """
    lines = (stg_listings.withColumn("_lpid", C.whole_number_or_null("property_id"))
             .filter(F.col("_lpid").isNotNull()))
    staged = [LISTING_VALUES[v][0] for v in values]
    first = (first_per_key(lines, ["_lpid"], F.col("stg_id"), staged) if dedupe
             else lines.select("_lpid", *staged))
    return first.select(F.col("_lpid").alias("property_id"),
                        *(read(column).alias(v) for v in values for column, read in [LISTING_VALUES[v]]))


def tag_deals(stg_deals: DataFrame, stg_listings: DataFrame, dim_property: DataFrame,
              dim_location: DataFrame, dedupe: bool = True) -> DataFrame:
    """clean_deals rows with listing, property and location matches and ``reject_reason``."""
    deals = typed_deals(stg_deals)
    listing_side = first_listing_lines(stg_listings, dedupe, ["listing_city", "listing_size", "listing_date"]).join(
        dim_property.select("property_id", "property_key"), "property_id", "left")
    listing_side = listing_side.withColumn("_has_listing", F.lit(True))
    if dedupe:
        # One listing row per property: hot properties go through a broadcast.
        j = split_hot_join(deals, listing_side, "property_id", "left")
    else:
        j = deals.join(listing_side, "property_id", "left")
    j = lookup(j, dim_location, {"listing_city": "city", "country_code": "country_code"}, ["location_key"])
    rules = [
        ("missing_key", F.col("transaction_id").isNotNull() & F.col("property_id").isNotNull()
         & ~F.col("_date_blank")),
        ("orphan", F.col("_has_listing").isNotNull()),
        ("invalid", (F.col("sale_price_local") > 0) & (F.col("commission_pct") > 0)
         & F.col("transaction_date").isNotNull() & F.col("listing_date").isNotNull()),
        ("no_property", F.col("property_key").isNotNull()),
        ("no_location", F.col("location_key").isNotNull()),
    ]
    return j.withColumn("reject_reason", first_failure(rules)).drop("_has_listing", "_date_blank")


def fact_rejects(tagged: DataFrame) -> DataFrame:
    return (tagged.filter(F.col("reject_reason").isNotNull())
            .select("stg_id", "transaction_id", "property_id", "reject_reason"))


def build_fact_sales(tagged: DataFrame, dim_agent: DataFrame, run_ts, partitions: dict[str, Column] | None = None) -> DataFrame:
    """Loaded deal lines as fact rows, ``fact_id`` 1..n by (transaction_id, stg_id).

    With ``partitions`` (columns to add), rows lie together by them.  Derived columns are
    added after that, so they aren't shuffled.
    """
    numbered = number_loaded_deals(tagged)
    if partitions:
        numbered = numbered.withColumns(partitions).hint("rebalance", *partitions)
    return fact_rows(numbered, dim_agent, run_ts, *(partitions or ()))


def number_loaded_deals(tagged: DataFrame) -> DataFrame:
    """Loaded deal lines with their ``fact_id`` and only the columns that the fact is made from."""
    loaded = tagged.filter(F.col("reject_reason").isNull()).select(
        "transaction_id", "stg_id", "property_key", "location_key", "property_id", "agent_id", "sale_price_local",
        "commission_pct", "commission_amount", "transaction_date", "listing_date", "listing_size",
        "transaction_type", "payment_method", "buyer_nationality", "country_code", "currency_code")
    return assign_keys(loaded, "fact_id", [F.col("transaction_id"), F.col("stg_id")], [range_bucket("transaction_id")])


def fact_rows(numbered: DataFrame, dim_agent: DataFrame, run_ts, *keep: str) -> DataFrame:
    """Fact rows of numbered deal lines; ``keep`` names further columns to keep.

    An unknown agent or a date outside the calendar fails the load from
    inside the written keys.  ``stg_id`` is kept as the lineage column.
    """
    agents = lowest_key_per_natural_key(dim_agent, ["agent_id"], "agent_key")
    j = lookup(numbered, agents, ["agent_id"], ["agent_key"])
    tdate = F.col("transaction_date")
    in_calendar = (tdate >= F.lit(CALENDAR_START)) & (tdate <= F.lit(CALENDAR_END))
    ldate = F.col("listing_date")
    rows = j.select(
        "fact_id",
        F.coalesce(F.col("property_key"), C.fail("fact_sales: property key missing")).alias("property_key"),
        F.coalesce(F.col("agent_key"), C.fail("fact_sales: agent not in the agent dimension"))
        .alias("agent_key"),
        F.when(in_calendar, C.date_key(tdate))
        .otherwise(C.fail("fact_sales: transaction date outside the calendar")).alias("date_key"),
        C.date_key(ldate).alias("listing_date_key"),
        F.lit(None).cast("long").alias("currency_key"),
        "location_key", "property_id", "transaction_id", "agent_id", "sale_price_local",
        F.lit(None).cast("double").alias("sale_price_usd"),
        "commission_pct", "commission_amount",
        C.days_on_market(ldate, tdate).alias("days_on_market"),
        F.col("listing_size").alias("size_sqm"),
        C.price_per_sqm("sale_price_local", "listing_size").alias("price_per_sqm_local"),
        F.lit(None).cast("double").alias("price_per_sqm_usd"),
        "transaction_type", "payment_method", "buyer_nationality", "country_code", "currency_code",
        F.lit(run_ts).cast("timestamp_ntz").alias("dwh_insert_date"),
        "stg_id", *keep,
    )
    return rows.select(*schemas.FACT_COLUMNS, "stg_id", *keep)


def usd_rate_days(dim_currency: DataFrame) -> DataFrame:
    """The rate in force on each calendar day, per currency.

    A rate holds from its effective date until the day before the next one
    (or the calendar end).  Days before a currency's first rate have none.
    Bounded by currencies x calendar days, so it is cheap to broadcast.
    """
    w = Window.partitionBy("currency_code").orderBy("effective_date")
    ranged = dim_currency.filter(F.col("effective_date") <= F.lit(CALENDAR_END)).select(
        "currency_code", "currency_key", "rate_to_usd", "effective_date",
        F.coalesce(F.date_sub(F.lead("effective_date").over(w), 1), F.lit(CALENDAR_END)).alias("_until"))
    days = ranged.select(
        "currency_code", "currency_key", "rate_to_usd",
        F.explode(F.sequence(F.col("effective_date"), F.col("_until"))).alias("_day"))
    return days.select("currency_code", "currency_key", "rate_to_usd",
                       C.date_key(F.col("_day")).alias("date_key"))


def convert_fact_to_usd(fact: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Fill currency_key and the USD prices from the latest rate on or before the deal."""
    rates = usd_rate_days(dim_currency).select(
        F.col("currency_code").alias("_rc"), F.col("date_key").alias("_rd"),
        F.col("currency_key").alias("_rk"), "rate_to_usd")
    code = C.upper_code("currency_code")
    j = fact.join(F.broadcast(rates), (code == rates["_rc"]) & (fact["date_key"] == rates["_rd"]), "left")
    usd = F.col("sale_price_local") / F.col("rate_to_usd")
    filled = {
        "currency_key": F.col("_rk"),
        "sale_price_usd": usd,
        "price_per_sqm_usd": F.when(F.col("_rk").isNotNull(), C.ratio_to_cents(usd, F.col("size_sqm"))),
    }
    cols = [filled[c].alias(c) if c in filled else F.col(c) for c in fact.columns]
    return j.select(*cols)


def latest_versions(fact: DataFrame) -> DataFrame:
    """One row per transaction_id: the loaded version with the highest stg_id.

    ``fact_id`` is the smallest among the transaction's versions.  Merging
    an existing fact with new rows is this same reduction over their union.
    """
    values = [c for c in fact.columns if c not in ("fact_id", "transaction_id")]
    packed = F.struct(*[F.col(v) for v in values])
    agg = fact.groupBy("transaction_id").agg(
        F.min("fact_id").alias("fact_id"), F.max_by(packed, F.col("stg_id")).alias("_v"))
    return agg.select(*[F.col("fact_id") if c == "fact_id" else
                        F.col("transaction_id") if c == "transaction_id" else
                        F.col(f"_v.{c}").alias(c) for c in fact.columns])
