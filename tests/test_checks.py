"""A fact with broken keys is held back, and the checks say why."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow import queries as Q
from propflow import schemas
from propflow.operators.quality import conform
from propflow.plans import checks, facts


def test_broken_keys_are_reported(spark, sf0001, tmp_path, monkeypatch):
    for feed in schemas.FEEDS:
        shutil.copy(f"{sf0001}/{feed}.parquet", tmp_path)
    build = facts.build_fact_sales
    # A made-up fault: every deal points to an agent that doesn't exist.
    monkeypatch.setattr(facts, "build_fact_sales",
                        lambda *args: build(*args).withColumn("agent_key", F.lit(-1).cast("long")))
    found = {r.check_name: r.violations for r in Q.check_warehouse_keys(spark, str(tmp_path)).collect()}
    assert found.pop("fk_agent_key") > 0
    assert len(found) == 11 and not any(found.values())


def test_values_that_declared_columns_cannot_hold(spark):
    rows = [("Villa", "Cairo", "UAE", "x" * 501, "Sold"), ("Villa", "É" * 100, "UAE", None, "s" * 31), ("Villa", "c" * 101, None, "", None)]
    table = spark.createDataFrame(rows, "property_type string, city string, country_code string, amenities string, status string")
    found = {tuple(r) for r in checks.schema_misfits(table, "dim_property").collect()}
    assert found == {("dim_property", "country_code", "UAE", "too_long", 2), ("dim_property", "country_code", None, "missing", 1),
                     ("dim_property", "amenities", "x" * 501, "too_long", 1), ("dim_property", "status", "s" * 31, "too_long", 1),
                     ("dim_property", "city", "c" * 101, "too_long", 1)}


def test_missing_values_take_the_declared_defaults(spark):
    schema = T.StructType([T.StructField("key", T.LongType(), False), T.StructField("is_active", T.BooleanType()),
                           T.StructField("city", T.StringType())])
    table = spark.createDataFrame([(1, "Cairo"), (2, None)], "key int, city string")
    assert [tuple(r) for r in conform(table, schema, "t", {"is_active": True}).orderBy("key").collect()] == [(1, True, "Cairo"), (2, True, None)]
