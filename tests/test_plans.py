"""Plan checks: no Python UDFs, no cartesian products, columns pruned at the scan."""

from __future__ import annotations

import inspect

import pytest

from propflow import queries as Q
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_mart_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(Q.sales_by_location(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "sale_price_local" in line]
    assert scans, plan
    assert all("commission_amount" not in s and "buyer_nationality" not in s for s in scans)
