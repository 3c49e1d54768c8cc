"""Aggregate expressions shared by the marts and reports.

All are built-in aggregates, so Spark runs them as partial (map-side)
aggregation followed by a final merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_int(total: Column, n: Column) -> Column:
    """``total`` div ``n``, truncated toward zero; NULL when ``n`` is 0."""
    return F.when(n > 0, ((total - total % n) / n).cast("long")).cast("int")


def avg_int(c: Column | str) -> Column:
    """Integer mean truncated toward zero: sum div count; NULL over no values."""
    c = _col(c)
    return mean_int(F.sum(c), F.count(c))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum that is 0 instead of NULL when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
