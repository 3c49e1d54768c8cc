"""Relational building blocks: first row per key and dimension lookups.

Hot keys are expected (one property or agent may own a large share of
rows), so "first row per key" is an aggregation rather than a window: the
partial aggregate reduces every key to one row per map task before the
shuffle, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                  values: Sequence[str]) -> DataFrame:
    """Values of the row with the smallest ``order`` per key (``min_by``)."""
    packed = F.struct(*[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def lowest_key_per_natural_key(dim: DataFrame, natural: Sequence[str], key: str) -> DataFrame:
    """Reduce a dimension to its lowest surrogate key per natural key.

    A lookup against the result never multiplies rows.
    """
    return dim.groupBy(*natural).agg(F.min(key).alias(key))


def lookup(df: DataFrame, dim: DataFrame, on: dict[str, str] | Sequence[str],
           take: Sequence[str]) -> DataFrame:
    """Left-join ``take`` columns of ``dim`` on ``on`` (row column -> dim column).

    The dimension must be unique on its join columns (see
    ``lowest_key_per_natural_key``).  NULL keys never match.  Rows without a
    match keep NULL in the taken columns.
    """
    pairs = on.items() if isinstance(on, dict) else [(c, c) for c in on]
    renamed = dim.select(*[F.col(d).alias(f"_lk_{i}") for i, (_, d) in enumerate(pairs)],
                         *[F.col(t) for t in take])
    cond = None
    for i, (src, _) in enumerate(pairs):
        c = df[src] == renamed[f"_lk_{i}"]
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_lk_{i}" for i in range(len(pairs))])


def hot_keys(df: DataFrame, key: str, min_share: float = 1e-3) -> list:
    """Keys holding at least ``min_share`` of ``df``'s rows (so at most 1 / min_share keys).

    They are found in one pass with a sketch of frequent keys, so no rows are shuffled.  With very
    many keys, one just at the limit may be missed or come in, which only moves it to another join.
    """
    most = min(max(int(1 / min_share), 1), 10_000)
    found = (df.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
             .agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(_key, {most}, {max(100_000, most)})").alias("top")).first())
    limit = max(int(found["total"] * min_share), 1)
    return [k["item"] for k in found["top"] or [] if k["count"] >= limit]


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   min_share: float = 1e-3) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``key``), sending hot keys through a broadcast.

    Rows of keys that hold at least ``min_share`` of ``big`` are joined to
    the matching ``small`` rows by broadcast (at most 1 / min_share rows,
    since ``small`` is unique on the key); all other rows take the ordinary
    shuffle join, so no single task receives a hot key's rows.
    """
    return join_with_hot_keys(big, small, key, hot_keys(big, key, min_share), how)


def join_with_hot_keys(big: DataFrame, small: DataFrame, key: str, hot: list, how: str = "inner") -> DataFrame:
    """``split_hot_join`` with the hot keys already known (for example stored by the load)."""
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.filter(is_hot).join(F.broadcast(small.filter(is_hot)), key, how)
    cold_part = big.filter(~is_hot | F.col(key).isNull()).join(small, key, how)
    return hot_part.unionByName(cold_part)
