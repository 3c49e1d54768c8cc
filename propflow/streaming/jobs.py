"""Structured Streaming versions of staging and of the running reports.

Feeds land as files in a landing folder; each stream reads it with a
declared schema and processes files in landing order.  Progress and
aggregation state live in the checkpoint folder, so a stopped query
resumes where it left off:

* staging streams append each micro-batch through ``foreachBatch`` into a
  folder of its own and record it in a marker per batch id, so a batch
  that is re-run after a failure is never staged twice;
* stateful streams keep their aggregates in Spark's state store (no
  watermark, so late lines still update their group) and append each
  batch's updated groups to a result table that readers reduce to the
  latest row per group.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow import schemas
from propflow.functions import cleanse as C
from propflow.operators.keys import assign_keys, range_bucket
from propflow.plans.dimensions import counting_rates
from propflow.plans.staging import LINES_PER_BUCKET, MAX_FIELD_WIDTH, stage_rates
from propflow.operators.quality import guard_length, guarded
from propflow.sources.tables import Store, _FS


def read_landing(spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the landed files of ``feed`` (Parquet, declared schema), oldest first."""
    return (spark.readStream.schema(schemas.FEEDS[feed])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


class _BatchStager:
    """foreachBatch sink: number a batch's lines after all earlier batches, write, record.

    Each attempt writes a folder of its own; a small marker file per batch
    id names the attempt that completed and its row count.  A batch that
    is replayed after a stop finds its marker and is skipped, and an
    attempt cut short leaves a folder no marker names, which readers ignore.
    """

    def __init__(self, spark: SparkSession, target: str, business: list[str]):
        self.spark = spark
        self.target = target.rstrip("/")
        self.business = business
        self.fs = _FS(spark)

    def _markers(self) -> dict[int, dict]:
        out = {}
        for name in self.fs.list_names(f"{self.target}/_batches"):
            if name.endswith(".json") and name[:-5].isdigit():
                out[int(name[:-5])] = json.loads(self.fs.read_text(f"{self.target}/_batches/{name}"))
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self._markers()
        if batch_id in done:
            return
        offset = sum(m["rows"] for b, m in done.items() if b < batch_id)
        order = ([F.col("landed_at"), F.col("source_file"), F.col("line_no")]
                 + [F.col(c).asc_nulls_first() for c in self.business])
        buckets = [F.col("landed_at"), F.col("source_file"), range_bucket("line_no", LINES_PER_BUCKET)]
        numbered = assign_keys(batch, "stg_id", order, buckets, start=offset + 1)
        guard = guard_length(self.business, MAX_FIELD_WIDTH, "streamed staging")
        rows = numbered.select(
            guarded(F.col("stg_id"), guard).alias("stg_id"), *self.business,
            F.current_timestamp().cast("timestamp_ntz").alias("load_date"),
            "source_file", "line_no", "landed_at")
        path = f"{self.target}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(path)
        count = self.spark.read.parquet(path).count()
        if not self.fs.create_text(f"{self.target}/_batches/{batch_id:012d}.json",
                                   json.dumps({"rows": count, "path": path})):
            raise RuntimeError(f"batch {batch_id} was completed by another run")


def staged_paths(spark: SparkSession, target: str) -> list[str]:
    """The folders of the completed batches of a staging stream."""
    return [m["path"] for _, m in sorted(_BatchStager(spark, target, [])._markers().items())]


def stream_stage(spark: SparkSession, landing_dir: str, feed: str, target: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Stage landed lines of ``feed`` into ``target``, exactly once per line.

    Returns the started query.  With ``available_now`` the query stops
    after everything landed so far is staged.
    """
    business = schemas.LISTING_COLUMNS if feed == "listing_feed" else schemas.DEAL_COLUMNS
    stream = read_landing(spark, landing_dir, feed, files_per_batch)
    writer = (stream.writeStream.foreachBatch(_BatchStager(spark, target, business))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_streamed_staging(spark: SparkSession, target: str, feed: str) -> DataFrame:
    business = schemas.LISTING_COLUMNS if feed == "listing_feed" else schemas.DEAL_COLUMNS
    return spark.read.parquet(*staged_paths(spark, target)).select(
        "stg_id", *business, "load_date", "source_file")


# ------------------------------------------------------------ stateful streams


class _MergeByKey:
    """foreachBatch sink: append a batch's updated groups; compact now and then.

    Each batch adds its updated rows, tagged with the batch id, as a new
    part (cost proportional to the update, not to the state).  Readers keep
    the row of the highest batch per key.  Every ``compact_every`` batches
    the parts are reduced to one version.  A replayed batch writes the same
    rows again with the same batch id, which the reduction absorbs.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list[str], compact_every: int = 50):
        self.store = Store(spark, root)
        self.name = name
        self.keys = keys
        self.compact_every = compact_every

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.store.append(self.name, updates.withColumn("_batch", F.lit(batch_id).cast("long")))
        if batch_id and batch_id % self.compact_every == 0:
            self.store.replace(self.name, latest_rows(self.store.read(self.name), self.keys))


def latest_rows(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``_batch`` per key."""
    values = [c for c in parts.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in values])
    agg = parts.groupBy(*keys).agg(F.max_by(packed, F.col("_batch")).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _start(df: DataFrame, sink, checkpoint: str, available_now: bool):
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def rates_latest(stream: DataFrame) -> DataFrame:
    """Latest usable USD rate per currency: newest rate date, then fetch, then larger rate."""
    entries = counting_rates(stage_rates(stream))
    best = F.max_by(F.struct("rate_to_usd", F.col("effective_date").alias("rate_date"), "fetched_at"),
                    F.struct("effective_date", "fetched_at", "rate_to_usd"))
    return entries.groupBy("currency_code").agg(best.alias("_b")).select(
        "currency_code", "_b.rate_to_usd", "_b.rate_date", "_b.fetched_at")


def monthly_deal_totals(stream: DataFrame) -> DataFrame:
    """Monthly totals per country and type; every month's state is kept for late lines."""
    typed = _typed_stream_deals(stream)
    counted = typed.filter(F.col("transaction_date").isNotNull() & (F.col("sale_price_local") > 0)
                           & (F.col("commission_pct") > 0))
    late = F.datediff(F.to_date("landed_at"), F.col("transaction_date")) > 7
    return counted.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"),
                           "country_code", "transaction_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_price_local").alias("total_value"),
        F.sum("commission_amount").alias("_commission"),
        F.count(F.when(late, 1)).alias("late_lines"))


def _typed_stream_deals(stream: DataFrame) -> DataFrame:
    return stream.select(
        C.lenient_number("sale_price_local").alias("sale_price_local"),
        C.lenient_number("commission_pct").alias("commission_pct"),
        C.lenient_number("commission_amount").alias("commission_amount"),
        C.parse_date_lenient("transaction_date").alias("transaction_date"),
        C.clean_code("country_code").alias("country_code"),
        "transaction_type", "landed_at")


def listing_status_current(stream: DataFrame) -> DataFrame:
    """Per property: the cleaned status of its latest-arriving line."""
    lines = stream.filter(~C.is_blank("property_id") & F.col("status").isNotNull()).select(
        C.strict_whole_number("property_id", "listing.property_id").alias("property_id"),
        C.clean_status("status").alias("status"), "landed_at", "source_file", "line_no")
    latest = F.max_by(F.struct("status", F.col("landed_at").alias("as_of")),
                      F.struct("landed_at", "source_file", "line_no"))
    return lines.groupBy("property_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("lines")).select(
        "property_id", "_l.status", "_l.as_of", "lines")


STATEFUL = {
    "rates_latest": ("rate_feed", rates_latest, ["currency_code"]),
    "monthly_deal_totals": ("deal_feed", monthly_deal_totals, ["year_month", "country_code", "transaction_type"]),
    "listing_status_current": ("listing_feed", listing_status_current, ["property_id"]),
}


def run_stateful(spark: SparkSession, name: str, landing_dir: str, out_root: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start stateful stream ``name`` over ``landing_dir``; results merge into ``out_root``."""
    feed, plan, keys = STATEFUL[name]
    stream = read_landing(spark, landing_dir, feed, files_per_batch)
    return _start(plan(stream), _MergeByKey(spark, out_root, name, keys), checkpoint, available_now)


def read_stateful(spark: SparkSession, name: str, out_root: str) -> DataFrame:
    keys = STATEFUL[name][2]
    df = latest_rows(Store(spark, out_root).read(name), keys).drop("_batch")
    if name == "monthly_deal_totals":
        df = df.select("year_month", "country_code", "transaction_type", "lines", "total_value",
                       F.coalesce("_commission", F.lit(0.0)).alias("total_commission"), "late_lines")
    return df
