"""Consecutive surrogate keys without a single-task global sort.

A plain ``row_number()`` over an unpartitioned window sends every row to
one task.  ``assign_keys`` instead splits the total order into buckets
that are contiguous ranges of it (for example ``id div 2**16`` or
``(landed_at, source_file)``), numbers rows inside each bucket with a
partitioned window, and adds the bucket's offset: the running count of all
earlier buckets.  Only the per-bucket counts pass through one task (one row
per 65,536 ids of a dense id range, or per file and line range for arrival
order), and the offset join reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default width of a numeric key range held by one bucket.
DEFAULT_RANGE = 1 << 16


def range_bucket(c: Column | str, width: int = DEFAULT_RANGE) -> Column:
    """Bucket of a non-negative integral key: contiguous ranges of ``width``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width)).cast("long")


def assign_keys(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    buckets: Sequence[Column] | None = None,
    start: int = 1,
) -> DataFrame:
    """Add ``key`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be total up to rows that are interchangeable (identical
    rows).  ``buckets`` are expressions that never decrease along ``order``
    (NULL counting as lowest);
    rows of one bucket are numbered in one task, so buckets should hold a
    bounded number of rows.  Without buckets, all rows form one bucket,
    which is only right for tables of bounded size (calendars, locations).
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    bucket_exprs = list(buckets) if buckets else [F.lit(0)]
    raw = [f"_kb{i}" for i in range(len(bucket_exprs))]
    tagged = df.withColumns(dict(zip(raw, bucket_exprs)))
    # Each bucket becomes a never-NULL pair (is-NULL flag, value or a typed
    # default), so the offset join is a plain equi-join on the window's own
    # partitioning (no second shuffle) and NULL buckets are kept, first.
    names, bucket_order = [], []
    pairs = {}
    for n, bucket in zip(raw, bucket_exprs):
        pairs[f"{n}_null"] = bucket.isNull()
        pairs[n] = F.coalesce(bucket, _default(tagged.schema[n].dataType))
        names += [f"{n}_null", n]
        bucket_order += [F.col(f"{n}_null").desc(), F.col(n).asc()]

    counts = df.withColumns(pairs).groupBy(*names).agg(F.count(F.lit(1)).alias("_kn"))
    # Rows move before they get their bucket columns, so these aren't shuffled with them.
    tagged = (df.repartition(*pairs.values()) if buckets else df).withColumns(pairs)
    before = Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *names, F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff")
    )

    within = Window.partitionBy(*names).orderBy(*order_cols)
    numbered = tagged.withColumn("_krn", F.row_number().over(within))
    joined = numbered.join(offsets, names, "inner")
    out = joined.withColumn(
        key, (F.col("_koff") + F.col("_krn") + F.lit(start - 1)).cast("long")
    )
    return out.select(key, *df.columns)


def _default(dtype: T.DataType):
    """A non-NULL stand-in of ``dtype`` for NULL bucket values."""
    if isinstance(dtype, (T.IntegralType, T.FractionalType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    raise TypeError(f"assign_keys: unsupported bucket type {dtype}")
