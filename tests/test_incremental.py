"""The incremental load equals one full load, across runs and a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from propflow import queries as Q


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    import math
    from collections import defaultdict

    med = Q.approx_median_price_per_sqm(spark, sf001).collect()
    values = defaultdict(list)
    for r in Q.full_dashboard(spark, sf001).filter(
            (F.col("transaction_type") == "Sale") & (F.col("size_sqm") > 0)
            & F.col("price_per_sqm_local").isNotNull()).collect():
        values[(r.city, r.country_code, r.property_type)].append(r.price_per_sqm_local)
    assert len(med) == len(values)
    for r in med:
        v = sorted(values[(r.city, r.country_code, r.property_type)])
        n = len(v)
        assert r.sales == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.approx_median]
        assert any(abs(k - target) <= 0.01 * n for k in ranks) or n == 1
    fact = Q.build_fact_sales(spark, sf001)
    counts = {(r.agent_id, r.year_number): r.n for r in
              fact.groupBy("agent_id", (F.col("date_key") / 10000).cast("int").alias("year_number"))
              .agg(F.countDistinct("property_id").alias("n")).collect()}
    for r in Q.approx_distinct_properties_per_agent(spark, sf001).collect():
        n = counts[(r.agent_id, r.year_number)]
        assert abs(r.approx_properties - n) <= 0.05 * n and r.approx_properties <= r.deals
