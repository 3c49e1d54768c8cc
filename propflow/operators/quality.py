"""Validation operators: reject reasons, splits and key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Checked(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition does not hold, else NULL.

    ``rules`` are (reason, condition-for-valid) pairs.  A NULL condition
    counts as failed.
    """
    out = None
    for reason, ok in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(reason)) if out is None else out.when(bad, F.lit(reason))
    return out


def split_valid(df: DataFrame, rules: Sequence[tuple[str, Column]],
                reason_col: str = "reject_reason") -> Checked:
    """Tag each row with its first failed rule, then split on the tag.

    Callers that use both outputs should persist the tagged frame first.
    """
    tagged = df.withColumn(reason_col, first_failure(rules))
    return Checked(tagged.filter(F.col(reason_col).isNull()).drop(reason_col),
                   tagged.filter(F.col(reason_col).isNotNull()))


def require_present(df: DataFrame, not_blank: Sequence[str] = (),
                    not_null: Sequence[str] = ()) -> DataFrame:
    cond = F.lit(True)
    for c in not_blank:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def guard_length(columns: Sequence[str], limit: int, what: str) -> Column:
    """A boolean that fails the load when any of ``columns`` exceeds ``limit``.

    Put it inside a written value (see ``guarded``): the error then fires
    while the table is written, before anything is replaced.
    """
    too_long = F.lit(False)
    for c in columns:
        too_long = too_long | F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
    return F.when(too_long, F.raise_error(F.lit(f"{what}: a field is longer than {limit} characters"))) \
        .otherwise(F.lit(True))


def guarded(value: Column, guard: Column) -> Column:
    """``value`` once ``guard`` (which raises on failure) has been evaluated."""
    return F.when(guard, value)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of rows whose ``key`` is NULL or occurs twice or more."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.select(
        F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0)).alias("_bad")
    )
    return bad.agg(F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("violations"))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = child.select(column).filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def conform(df: DataFrame, schema, what: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to their types, NOT NULL enforced.

    A column that ``df`` lacks, or a NULL, takes its value in ``defaults``.  A NULL left in a
    non-nullable column fails the write that evaluates it.
    """
    cols = []
    for field in schema.fields:
        filled = defaults or {}
        c = F.col(field.name) if field.name in df.columns or field.name not in filled else F.lit(None)
        c = c.cast(field.dataType)
        if field.name in filled:
            c = F.coalesce(c, F.lit(filled[field.name]).cast(field.dataType))
        if not field.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"{what}: {field.name} is NULL")))
        cols.append(c.alias(field.name))
    return df.select(*cols)
