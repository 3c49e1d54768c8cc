"""Integrity checks of the warehouse and row-conservation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow import schemas


def check_warehouse_keys(dim_date: DataFrame, dim_property: DataFrame, dim_agent: DataFrame,
                         dim_location: DataFrame, dim_currency: DataFrame,
                         fact: DataFrame) -> DataFrame:
    """One row per check: primary-key uniqueness and the fact's six foreign keys.

    All primary keys are counted in one aggregation over the union of the
    tables' keys; all foreign keys in one pass over the fact, left-joined to
    each dimension's distinct keys.  NULL foreign keys are not violations
    (the currency key is NULL when no rate applies).
    """
    tables = [("dim_date", dim_date, "date_key"), ("dim_property", dim_property, "property_key"),
              ("dim_agent", dim_agent, "agent_key"), ("dim_location", dim_location, "location_key"),
              ("dim_currency", dim_currency, "currency_key"), ("fact_sales", fact, "fact_id")]
    keys = None
    for name, df, key in tables:
        part = df.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("_k"))
        keys = part if keys is None else keys.unionByName(part)
    per_key = keys.groupBy("table_name", "_k").agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    pk = per_key.groupBy("table_name").agg(F.sum(bad).cast("long").alias("violations"))
    names = [name for name, _, _ in tables]
    pk_rows = (F.broadcast(fact.sparkSession.createDataFrame([(n,) for n in names], "table_name string"))
               .join(pk, "table_name", "left")
               .select(F.concat(F.lit("pk_"), F.col("table_name")).alias("check_name"), "table_name",
                       F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))

    fks = [("property_key", dim_property, "property_key"), ("agent_key", dim_agent, "agent_key"),
           ("date_key", dim_date, "date_key"), ("listing_date_key", dim_date, "date_key"),
           ("location_key", dim_location, "location_key"), ("currency_key", dim_currency, "currency_key")]
    rows = fact.select(*[c for c, _, _ in fks])
    for col, parent, key in fks:
        rows = rows.join(parent.select(F.col(key).alias(f"_p_{col}"), F.lit(True).alias(f"_m_{col}"))
                         .dropDuplicates([f"_p_{col}"]),
                         rows[col] == F.col(f"_p_{col}"), "left")
    counts = rows.agg(*[F.count(F.when(F.col(c).isNotNull() & F.col(f"_m_{c}").isNull(), 1)).alias(c)
                        for c, _, _ in fks])
    fk_rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(f"fk_{c}").alias("check_name"), F.lit("fact_sales").alias("table_name"),
                 F.col(c).cast("long").alias("violations")) for c, _, _ in fks])).alias("_c")).select("_c.*")
    return pk_rows.unionByName(fk_rows)


def reconcile(flow: str, staged: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row: staged, loaded and rejected row counts and whether they balance."""
    def tag(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("_kind"))

    rows = tag(staged, "s").unionByName(tag(loaded, "l")).unionByName(tag(rejected, "r"))
    kind = F.col("_kind")
    counts = rows.agg(
        F.count(F.when(kind == "s", 1)).alias("staged"),
        F.count(F.when(kind == "l", 1)).alias("loaded"),
        F.count(F.when(kind == "r", 1)).alias("rejected"))
    return counts.select(F.lit(flow).alias("flow"), "staged", "loaded", "rejected",
                         (F.col("staged") == F.col("loaded") + F.col("rejected")).alias("balanced"))


def schema_misfits(table: DataFrame, name: str) -> DataFrame:
    """Values of warehouse table ``name`` that its declared columns can't hold, found in one pass.

    table_name, column_name, value, problem ('too_long', or 'missing' with a NULL value) and rows.
    """
    def misfit(column: str, wrong: Column, problem: str) -> Column:
        return F.when(wrong, F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
                                      F.lit(problem).alias("problem")))

    found = [misfit(c, F.length(c) > width, "too_long") for c, width in schemas.TARGET_WIDTHS.get(name, {}).items()]
    found += [misfit(c, F.col(c).isNull(), "missing") for c in schemas.TARGET_REQUIRED.get(name, [])]
    return (table.select(F.explode(F.filter(F.array(*found), lambda m: m.isNotNull())).alias("m"))
            .groupBy(F.lit(name).alias("table_name"), "m.column_name", "m.value", "m.problem").agg(F.count(F.lit(1)).alias("rows")))
