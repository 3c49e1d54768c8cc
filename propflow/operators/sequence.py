"""Runs of equal values along an ordered sequence, without whole-key windows.

``run_numbers`` numbers the maximal runs of equal ``value`` inside each
partition key, in ``order``.  A plain ``lag`` over ``PARTITION BY key``
would sort all rows of a key in one task; here the order is cut into
fixed chunks (``order div chunk``), the lag runs inside each (key, chunk),
and only one summary row per (key, chunk) is ranked across chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def run_numbers(df: DataFrame, keys: Sequence[str], order: str, value: str,
                out: str = "run", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: 1 for the first run of each key, +1 whenever ``value`` changes.

    ``order`` must be a unique, non-negative integral column (for example an
    arrival id).  Values are compared exactly, NULL equal to NULL.
    """
    keys = list(keys)
    v = F.col(value)
    rows = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("long"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    rows = rows.withColumn("_prev", F.lag(v).over(inner)).withColumn(
        "_is_first", F.row_number().over(inner) == 1)
    rows = rows.withColumn(
        "_inner_start", (~F.col("_is_first") & ~v.eqNullSafe(F.col("_prev"))).cast("int"))

    summary = rows.groupBy(*keys, "_chunk").agg(
        F.min_by(v, F.col(order)).alias("_first_v"),
        F.max_by(v, F.col(order)).alias("_last_v"),
        F.sum("_inner_start").alias("_inner_starts"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last_v").over(across)).withColumn(
        "_chunk_no", F.row_number().over(across))
    summary = summary.withColumn(
        "_chunk_start", ((F.col("_chunk_no") == 1) | ~F.col("_first_v").eqNullSafe(F.col("_prev_last")))
        .cast("long"))
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_chunk_start") + F.col("_inner_starts")).over(
            across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    summary = summary.select(*keys, "_chunk", "_chunk_start", "_offset")

    j = rows.join(summary, [*keys, "_chunk"])
    start = F.when(F.col("_is_first"), F.col("_chunk_start")).otherwise(F.col("_inner_start"))
    running = F.sum(start).over(inner.rowsBetween(Window.unboundedPreceding, 0))
    j = j.withColumn(out, (F.col("_offset") + running).cast("int"))
    return j.drop("_chunk", "_prev", "_is_first", "_inner_start", "_chunk_start", "_offset")
