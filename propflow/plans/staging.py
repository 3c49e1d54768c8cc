"""Files to staging: land feed lines unchanged, with arrival order and lineage.

Arrival order is (landed_at, source_file, line_no, then the line's own
values), a total order up to byte-identical rows.  ``stg_id`` numbers the
rows 1..n in that order with ``assign_keys``, bucketed by file and line
range so no task ever holds more than one range of one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow import schemas
from propflow.functions.cleanse import parse_iso_date
from propflow.operators.keys import assign_keys, range_bucket
from propflow.operators.quality import guard_length, guarded

MAX_FIELD_WIDTH = 50
LINES_PER_BUCKET = 1 << 16


def _arrival_order(business: list[str]) -> list:
    return ([F.col("landed_at").asc_nulls_first(), F.col("source_file").asc_nulls_first(),
             F.col("line_no").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in business])


def _arrival_buckets() -> list:
    return [F.col("landed_at"), F.col("source_file"), range_bucket("line_no", LINES_PER_BUCKET)]


def stage_lines(feed: DataFrame, business: list[str], load_ts, what: str, start: int = 1) -> DataFrame:
    """Number feed lines in arrival order from ``start`` and add ``load_date``.

    Business columns keep their values exactly.  A field longer than
    MAX_FIELD_WIDTH fails the write of the staged table.
    """
    numbered = assign_keys(feed, "stg_id", _arrival_order(business), _arrival_buckets(), start=start)
    guard = guard_length(business, MAX_FIELD_WIDTH, what)
    return numbered.select(
        guarded(F.col("stg_id"), guard).alias("stg_id"),
        *business,
        F.lit(load_ts).cast("timestamp_ntz").alias("load_date"),
        "source_file", "line_no", "landed_at",
    )


def stage_listings(listing_feed: DataFrame, load_ts) -> DataFrame:
    return stage_lines(listing_feed, schemas.LISTING_COLUMNS, load_ts, "stg_listings")


def stage_deals(deal_feed: DataFrame, load_ts) -> DataFrame:
    return stage_lines(deal_feed, schemas.DEAL_COLUMNS, load_ts, "stg_transactions")


def split_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Data lines of delivered files: header dropped, one trailing CR removed, empties dropped.

    Adds ``text`` (the cleaned line), ``fields`` (split on every separator) and
    ``field_count``.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    lines = (lines.filter(F.col("line_no") != 1)
             .withColumn("text", text)
             .filter(F.col("text") != ""))
    return (lines.withColumn("fields", F.split(F.col("text"), f"\\Q{separator}\\E", -1))
            .withColumn("field_count", F.size("fields").cast("int")))


def split_agent_lines(agent_lines: DataFrame) -> DataFrame:
    return split_lines(agent_lines, "|")


def feed_of_lines(lines: DataFrame, business: list[str]) -> DataFrame:
    """Comma-separated lines with the right number of fields, in the shape of a feed table."""
    whole = split_lines(lines, ",").filter(F.col("field_count") == len(business))
    return whole.select(*(F.nullif(F.col("fields")[i], F.lit("")).alias(c) for i, c in enumerate(business)),
                        "source_file", "line_no", "landed_at")


def malformed_lines(lines: DataFrame, separator: str, width: int) -> DataFrame:
    """Lines whose field count is not ``width``, with the reason."""
    count = F.col("field_count")
    return split_lines(lines, separator).filter(count != width).select(
        "source_file", "line_no", F.col("text").alias("line"), "field_count",
        F.when(count < width, F.lit("short_row")).otherwise(F.lit("long_row")).alias("reason"))


def stage_agents(agent_lines: DataFrame, load_ts) -> DataFrame:
    """Well-formed agent lines (exactly ten fields) as ten string columns."""
    lines = split_agent_lines(agent_lines).filter(F.col("field_count") == 10)
    cols = {c: F.nullif(F.col("fields")[i], F.lit("")) for i, c in enumerate(schemas.AGENT_COLUMNS)}
    rows = lines.select("landed_at", "source_file", "line_no", "text", *[v.alias(k) for k, v in cols.items()])
    order = [F.col("landed_at").asc_nulls_first(), F.col("source_file").asc_nulls_first(),
             F.col("line_no").asc_nulls_first(), F.col("text").asc_nulls_first()]
    numbered = assign_keys(rows, "stg_id", order, _arrival_buckets())
    guard = guard_length(schemas.AGENT_COLUMNS, MAX_FIELD_WIDTH, "stg_agents")
    return numbered.select(
        guarded(F.col("stg_id"), guard).alias("stg_id"),
        *schemas.AGENT_COLUMNS,
        F.lit(load_ts).cast("timestamp_ntz").alias("load_date"),
        "source_file", "line_no", "landed_at",
    )


def agent_line_quarantine(agent_lines: DataFrame) -> DataFrame:
    """Agent lines whose field count is not ten, with the reason."""
    return malformed_lines(agent_lines, "|", len(schemas.AGENT_COLUMNS))


def agent_data_lines(agent_lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor empty (staged plus quarantined)."""
    return split_agent_lines(agent_lines)


def stage_rates(rate_feed: DataFrame) -> DataFrame:
    """One row per map entry of every fetch; empty or NULL maps give none."""
    entries = rate_feed.select(
        "base", "date", "fetched_at", "source_file",
        F.explode("rates").alias("target_currency", "rate_to_base"))
    return entries.select(
        F.col("base").alias("base_currency"),
        "target_currency",
        F.col("rate_to_base").cast("double"),
        parse_iso_date(F.col("date")).alias("fetch_date"),
        F.col("fetched_at").cast("timestamp_ntz"),
        "source_file",
    )


def field_profile(listing_feed: DataFrame, deal_feed: DataFrame) -> DataFrame:
    """Profile every raw business column: nulls, blanks, distinct values, widths.

    Each table is unpivoted to (column_name, value) once and aggregated per
    column; the distinct count is Spark's two-level distinct aggregation, so
    it stays distributed however many values a column holds.
    """
    def profile(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        v = F.col("value")
        return long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(v.isNull(), 1)).alias("nulls"),
            F.count(F.when(v.isNotNull() & (F.trim(v) == ""), 1)).alias("blanks"),
            F.countDistinct(v).alias("distinct_values"),
            F.max(F.length(v)).cast("int").alias("max_length"),
            F.count(F.when(F.length(v) > MAX_FIELD_WIDTH, 1)).alias("over_50"),
        ).select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "blanks",
                 "distinct_values", "max_length", "over_50")

    return (profile(listing_feed, "listing_feed", schemas.LISTING_COLUMNS)
            .unionByName(profile(deal_feed, "deal_feed", schemas.DEAL_COLUMNS)))
