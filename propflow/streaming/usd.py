"""Deals in US dollars from two streams, revised when a better exchange rate arrives later.

One streaming query reads landed deals and landed rate fetches.  Each batch is written to folders
of its own, and one marker file names them, so a batch that runs again after a stop is skipped if it
was complete and ignored by readers if it was not.  A deal takes the latest rate on or before its date
among all rates known so far.  When a batch changes the rate of a day, only deals from that day on can
change; they are read from their months' folders and, if their value differs, written again.  Readers
keep the latest row of each deal line.  So the result depends on what has landed, not on the order.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.functions import cleanse as C
from propflow.plans.dimensions import counting_rates
from propflow.plans.facts import clean_deals
from propflow.plans.staging import stage_rates
from propflow.session import tune_session
from propflow.sources.tables import _FS
from propflow.streaming.jobs import latest_rows, read_landing

DEAL = ["transaction_id", "currency_code", "transaction_date", "sale_price_local"]
RATES = "currency_code string, effective_date date, fetched_at timestamp_ntz, rate_to_usd double"
DEALS = ("line_id string, transaction_id long, currency_code string, transaction_date date, sale_price_local double, "
         "rate_date date, sale_price_usd double, _batch long, month string")


def daily_rates(entries: DataFrame) -> DataFrame:
    """One rate per currency and day, the latest fetch winning."""
    return entries.groupBy("currency_code", "effective_date").agg(
        F.max_by("rate_to_usd", F.struct("fetched_at", "rate_to_usd")).alias("rate"))


def in_usd(deals: DataFrame, rates: DataFrame) -> DataFrame:
    """``deals`` with rate_date and sale_price_usd from the latest of ``rates`` on or before each deal.

    Rates are few (currencies times days).  A rate is repeated for the days until the next one;
    deals after a currency's last rate look up its last day.
    """
    known = rates.groupBy(F.col("currency_code").alias("_code")).agg(
        F.array_sort(F.collect_list(F.struct("effective_date", "rate"))).alias("_rates"))
    last = known.select("_code", F.element_at("_rates", -1)["effective_date"].alias("_last"))
    until = F.coalesce(F.date_sub(F.get("_rates", F.col("_at") + 1)["effective_date"], 1), F.col("_rate.effective_date"))
    days = (known.select("_code", "_rates", F.posexplode("_rates").alias("_at", "_rate"))
            .select(F.col("_code").alias("_of"), F.col("_rate.effective_date").alias("rate_date"), F.col("_rate.rate").alias("_value"),
                    F.explode(F.sequence(F.col("_rate.effective_date"), until)).alias("_day")))
    return (deals.join(last, deals["currency_code"] == last["_code"], "left")
            .withColumn("_on", F.least("transaction_date", "_last"))
            .join(days, (F.col("_code") == F.col("_of")) & (F.col("_on") == F.col("_day")), "left")
            .select(*deals.columns, "rate_date", (F.col("sale_price_local") / F.col("_value")).alias("sale_price_usd")))


class _Revision:
    """foreachBatch sink: adds a batch's deals and rates, and revises deals that a new rate changes."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target, self.fs = spark, target.rstrip("/"), _FS(spark)

    def parts(self, kind: str, before: int | None = None) -> list[str]:
        """Folders of the completed batches, oldest first."""
        names = sorted(n for n in self.fs.list_names(f"{self.target}/_batches") if n[:-5].isdigit())
        markers = [json.loads(self.fs.read_text(f"{self.target}/_batches/{n}")) for n in names
                   if before is None or int(n[:-5]) < before]
        return [m[kind] for m in markers]

    def read(self, kind: str, before: int | None = None) -> DataFrame:
        schema, paths = {"rates": RATES, "deals": DEALS}[kind], self.parts(kind, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.target}/{kind}").parquet(*paths).select(
            *self.spark.createDataFrame([], schema).columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        marker = f"{self.target}/_batches/{batch_id:012d}.json"
        if self.fs.exists(marker):
            return
        paths = {kind: f"{self.target}/{kind}/part={batch_id:012d}-{uuid.uuid4().hex[:12]}" for kind in ("rates", "deals")}
        batch.filter("fetched_at is not null").select("currency_code", "effective_date", "fetched_at", "rate_to_usd").write.parquet(paths["rates"])
        earlier, added = self.read("rates", batch_id), self.spark.read.schema(RATES).parquet(paths["rates"])
        rates = daily_rates(earlier.unionByName(added))
        new = (batch.filter("fetched_at is null").select(F.expr("uuid()").alias("line_id"), *DEAL))
        updates = in_usd(new, rates)
        changed = (rates.join(added.select("currency_code", "effective_date").distinct(), ["currency_code", "effective_date"])
                   .exceptAll(daily_rates(earlier)).groupBy("currency_code").agg(F.min("effective_date").alias("_since")))
        first = changed.agg(F.min("_since")).first()[0]
        if first is not None:
            # Only the folders of months from the first changed day on are read.
            stored = latest_rows(self.read("deals", batch_id).filter(F.col("month") >= f"{first:%Y-%m}"), ["line_id"])
            old = stored.join(changed, "currency_code").filter("transaction_date >= _since").select("line_id", *DEAL,
                F.col("rate_date").alias("_rate_date"), F.col("sale_price_usd").alias("_usd"))
            revised = in_usd(old, rates).filter(~F.col("rate_date").eqNullSafe(F.col("_rate_date"))
                                                | ~F.col("sale_price_usd").eqNullSafe(F.col("_usd")))
            updates = updates.unionByName(revised.drop("_rate_date", "_usd"))
        (updates.withColumn("_batch", F.lit(batch_id).cast("long")).withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
         .write.partitionBy("month").parquet(paths["deals"]))
        if not self.fs.create_text(marker, json.dumps(paths)):
            raise RuntimeError(f"batch {batch_id} was completed by another run")


def stream_deals_in_usd(spark: SparkSession, deals_dir: str, rates_dir: str, target: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the query that keeps ``target`` converted; returns it.

    A deal line counts when it has a date and a price above 0, a rate as in the currency dimension.
    """
    tune_session(spark)
    lines = read_landing(spark, deals_dir, "deal_feed", files_per_batch).withColumn("stg_id", F.lit(0))
    deals = (clean_deals(lines).filter(F.col("transaction_date").isNotNull() & (F.col("sale_price_local") > 0))
             .withColumn("currency_code", C.upper_code("currency_code")).select(*DEAL))
    rates = counting_rates(stage_rates(read_landing(spark, rates_dir, "rate_feed", files_per_batch)))
    both = deals.unionByName(rates, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(_Revision(spark, target)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def read_deals_in_usd(spark: SparkSession, target: str) -> DataFrame:
    """One row per counting deal line, as converted so far."""
    return latest_rows(_Revision(spark, target).read("deals"), ["line_id"]).select(*DEAL, "rate_date", "sale_price_usd")
