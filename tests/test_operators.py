"""Generic operators checked against brute-force answers on small frames."""

from __future__ import annotations

import random
import statistics

import pytest

from pyspark.sql import functions as F

from propflow.operators.keys import assign_keys, range_bucket
from propflow.operators.quality import check_foreign_key, check_primary_key, first_failure
from propflow.plans.reports import commission_mismatch_audit, price_outlier_flags
from propflow.operators.sequence import run_numbers


def test_assign_keys_is_consecutive_in_order_across_buckets(spark):
    rng = random.Random(7)
    ids = rng.sample(range(0, 5_000_000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(7)
    keyed = assign_keys(df, "k", [F.col("id")], [range_bucket("id", 1 << 16)], start=11)
    got = sorted((r.id, r.k) for r in keyed.collect())
    assert [k for _, k in got] == list(range(11, 11 + len(ids)))


def test_assign_keys_keeps_null_buckets_first(spark):
    df = spark.createDataFrame([(5,), (None,), (1,), (None,)], "id long")
    keyed = assign_keys(df, "k", [F.col("id").asc_nulls_first()], [range_bucket("id", 2)])
    assert sorted((r.k, r.id) for r in keyed.collect()) == [(1, None), (2, None), (3, 1), (4, 5)]


def test_assign_keys_numbers_identical_rows_distinctly(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (0, "b")], "id long, v string")
    keyed = assign_keys(df, "k", [F.col("id"), F.col("v")])
    assert sorted(r.k for r in keyed.collect()) == [1, 2, 3]
    assert keyed.filter(F.col("id") == 0).first().k == 1


def test_first_failure_takes_the_first_reason_and_null_fails(spark):
    df = spark.createDataFrame([(1, 5), (None, 5), (1, -1), (1, None)], "a int, b int")
    rules = [("no_a", F.col("a").isNotNull()), ("bad_b", F.col("b") > 0)]
    assert [r[0] for r in df.select(first_failure(rules)).collect()] == [None, "no_a", "bad_b", "bad_b"]


def test_key_checks(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    assert check_primary_key(dim, "k").first().violations == 3
    child = spark.createDataFrame([(1,), (3,), (None,), (3,)], "k long")
    assert check_foreign_key(child, "k", dim, "k").first().violations == 2


def _brute_percentile(values, p):
    v = sorted(values)
    pos = 1 + p * (len(v) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return v[lo - 1] + (pos - lo) * (v[hi - 1] - v[lo - 1])


def test_commission_audit_reports_more_than_a_cent_only(spark):
    rows = [(1, 1000.0, 2.5, 25.0), (2, 1000.0, 2.5, 25.01), (3, 1000.0, 2.5, 24.99), (4, 1000.0, 2.5, 25.02),
            (5, 1000.0, 2.5, None), (6, 16.1, 10.0, 1.6)]
    fact = spark.createDataFrame(rows, "fact_id long, sale_price_local double, commission_pct double, commission_amount double")
    got = commission_mismatch_audit(fact.withColumn("transaction_id", F.col("fact_id"))).collect()
    assert sorted((r.fact_id, r.expected_commission, r.difference) for r in got if r.fact_id != 5) == [(4, 25.0, 0.02)]
    assert [r.difference for r in got if r.fact_id == 5] == [None]


def test_run_numbers_across_chunks_match_brute_force(spark):
    rng = random.Random(5)
    rows, order = [], 0
    for key in range(4):
        for _ in range(300):
            order += rng.randint(1, 3)
            rows.append((key, order, rng.choice(["A", "A", "B", None])))
    df = spark.createDataFrame(rows, "k int, o long, v string")
    got = {(r.k, r.o): r.run for r in run_numbers(df, ["k"], "o", "v", chunk=64).collect()}
    for key in range(4):
        prev, run = object(), 0
        for k, o, v in sorted(r for r in rows if r[0] == key):
            if v != prev:
                run += 1
            prev = v
            assert got[(k, o)] == run


def test_lookup_never_multiplies_rows_and_null_keys_never_match(spark):
    from propflow.operators.relational import lookup, lowest_key_per_natural_key
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "k long, nat string")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "nat string")
    out = lookup(rows, lowest_key_per_natural_key(dim, ["nat"], "k"), ["nat"], ["k"]).collect()
    assert sorted((r.nat or "", r.k or 0) for r in out) == [("", 0), ("a", 1), ("b", 3), ("c", 0)]


def test_split_valid_and_require_present(spark):
    from propflow.operators.quality import require_present, split_valid
    df = spark.createDataFrame([("x", 1), (" ", 2), (None, 3), ("y", -1)], "s string, n int")
    assert [r.n for r in require_present(df, not_blank=["s"]).collect()] == [1, -1]
    checked = split_valid(df, [("blank", F.trim("s") != ""), ("negative", F.col("n") > 0)])
    assert [r.n for r in checked.valid.collect()] == [1]
    assert sorted((r.n, r.reject_reason) for r in checked.invalid.collect()) == [
        (-1, "negative"), (2, "blank"), (3, "blank")]


def test_conform_casts_and_enforces_not_null(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import types as T
    from propflow.operators.quality import conform
    schema = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("v", T.ShortType(), True)])
    ok = conform(spark.createDataFrame([(1, 7, "x")], "k int, v int, extra string"), schema, "t")
    assert [(f.name, f.dataType) for f in ok.schema] == [(f.name, f.dataType) for f in schema]
    assert ok.first() == (1, 7)
    with pytest.raises(PySparkException):
        conform(spark.createDataFrame([(None, 7)], "k int, v int"), schema, "t").collect()


def test_split_hot_join_equals_the_plain_join(spark):
    from propflow.operators.relational import hot_keys, split_hot_join
    rows = [(1, i) for i in range(3000)] + [(k, k) for k in range(2, 400)] + [(None, -1)]
    big = spark.createDataFrame(rows, "k long, v long")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(1, 300)], "k long, s string")
    assert hot_keys(big, "k", 0.01) == [1]
    got = sorted(map(tuple, split_hot_join(big, small, "k", "left", 0.01).collect()), key=str)
    want = sorted(map(tuple, big.join(small, "k", "left").collect()), key=str)
    assert got == want


def test_assign_keys_moves_rows_without_their_bucket_columns(spark):
    from propflow.operators.keys import assign_keys, range_bucket
    rows = spark.createDataFrame([(k, f"s{k}") for k in [*range(0, 900, 7), None]], "k long, s string")
    keyed = assign_keys(rows, "n", ["k"], [range_bucket("k", 100)])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_kb") == 2  # the counts per bucket and their offsets, not the rows
    ordered = [r.k for r in keyed.orderBy("n").collect()]
    assert ordered == [None, *range(0, 900, 7)]
    assert sorted(r.n for r in keyed.collect()) == list(range(1, len(ordered) + 1))


def test_price_fences_come_to_the_sales_instead_of_moving_them(spark):
    fact = spark.range(5).selectExpr("id AS fact_id", "id AS property_key", "if(id < 9, 'AE', 'SA') AS country_code", "'Sale' AS transaction_type",
                                     "100D AS size_sqm", "double(if(id = 4, 1000000, id)) AS price_per_sqm_local")
    prop = spark.range(5).selectExpr("id AS property_key", "'Villa' AS property_type")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = price_outlier_flags(fact, prop)
        assert "hashpartitioning(coalesce(country_code" not in out._jdf.queryExecution().executedPlan().toString()
        assert [r.fact_id for r in out.collect()] == [4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_first_listing_lines_shuffle_only_the_wanted_values(spark):
    from propflow.plans.facts import first_listing_lines

    lines = spark.createDataFrame([(2, "7", "Cairo", " eg", "1"), (1, "7", "Giza", "AE ", "2"), (3, "x", "Giza", "AE", "3")],
                                  "stg_id long, property_id string, city string, country_code string, price_local string")
    first = first_listing_lines(lines, values=["listing_country"])
    assert [tuple(r) for r in first.collect()] == [(7, "AE")]
    assert "city" not in first._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1].split("\n")[0]


def test_deals_are_numbered_before_derived_columns_are_added(spark):
    from propflow.plans.facts import number_loaded_deals

    columns = ("transaction_id long, stg_id long, property_key long, location_key long, property_id long, agent_id long, "
               "sale_price_local double, commission_pct double, commission_amount double, transaction_date date, "
               "listing_date date, listing_size double, transaction_type string, payment_method string, "
               "buyer_nationality string, country_code string, currency_code string, reject_reason string")
    rows = [(t, s, *[None] * 15, reason) for t, s, reason in ((9, 1, None), (4, 3, None), (4, 2, None), (1, 4, "orphan"))]
    numbered = number_loaded_deals(spark.createDataFrame(rows, columns))
    assert sorted((r.fact_id, r.transaction_id, r.stg_id) for r in numbered.collect()) == [(1, 4, 2), (2, 4, 3), (3, 9, 1)]
    assert not {"price_per_sqm_local", "days_on_market", "agent_key"} & set(numbered.columns)
