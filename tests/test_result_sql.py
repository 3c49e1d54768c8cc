"""Each query with SQL that states its result matches that SQL at sf0.01."""

from __future__ import annotations

import pytest

from propflow import queries as Q
from propflow.plans.warehouse_sql import RESULT_SQL

from compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_query_matches_sql(spark, sf001, name):
    cols, expected = duck_rows(sf001, RESULT_SQL[name])
    df = getattr(Q, name)(spark, sf001)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert_same_rows(got, expected, name)
