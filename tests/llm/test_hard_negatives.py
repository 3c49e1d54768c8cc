"""Hard negatives against a plain version, on small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from propflow.llm import hard_negatives as H
from propflow.llm.tables import prepare

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, block string"


def _expected(rows, positives=5, negatives=5, low=80, high=100) -> set:
    """Every anchor against every row, in plain Python."""
    kept = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (str(label), vector)
        kept[vec_id] = min(kept.get(vec_id, row), row)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in kept.items()}
    out = set()
    for anchor in (i for i in whole if i % 10 == 0):
        label, own = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, vector)), i) for i, (_, vector) in whole.items() if i != anchor)
        for score, positive in [r for r in ranked if whole[r[1]][0] == label][:positives]:
            near = [r for r in ranked if whole[r[1]][0] != label and low * -score <= 100 * -r[0] <= high * -score]
            out |= {(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(near[:negatives], 1)}
    return out


def _found(spark, rows) -> list[tuple]:
    prepare(spark)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = H.hard_negatives(table, F.col("vec_id") % 10 == 0)
    return [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                           "negative_score").collect()]


def _vectors(count: int, dims: int, seed: int) -> list:
    """Clusters of similar vectors whose labels mostly follow the cluster."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    return [(i, (centres[i % 6] + rng.normal(size=dims) * 0.2).tolist(), int(i % 6 if i % 5 else rng.integers(6)))
            for i in range(count)]


def test_matches_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 16)
    rows = _vectors(900, 8, 1)
    expected = _expected(rows)
    found = _found(spark, rows)
    assert len(expected) > 500 and set(found) == expected and len(found) == len(expected)


def test_odd_rows(spark):
    rows = _vectors(60, 3, 2)
    rows += [(100, None, 1), (110, [1.0, None, 2.0], 1), (120, [math.nan, 0.0, 0.0], 1), (130, [math.inf, 0.0, 0.0], 2),
             (None, [1.0, 1.0, 1.0], 2), (140, [1.0, 1.0, 1.0], None), (150, [], 3), (160, [0.5], 3), (20, [9.0, 9.0, 9.0], 4),
             (170, [0.0, 0.0, 0.0], 2), (181, [1e9, -1e9, 3e9], 2)]
    rows += [(i, [1.0, 1.0, 1.0], i % 2) for i in range(200, 240)]  # ties only
    rows += rows[:20]
    found = _found(spark, rows)
    assert set(found) == _expected(rows) and len(found) == len(set(found))


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)]])
def test_too_few_rows_give_nothing(spark, rows):
    assert _found(spark, rows) == []


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_the_curve_visits_neighbouring_cells_in_turn(dims, bits):
    cells = np.stack([g.ravel() for g in np.meshgrid(*[np.arange(1 << bits)] * dims)])
    keys = [row.tobytes() for row in H.curve_keys(cells, bits)]
    path = cells.T[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_far_blocks_are_not_read():
    import pyarrow as pa

    def packed(*values):
        return np.array(values, float).tobytes()

    anchors = pa.table({"vector": [packed(10, 0)], "froms": [[80.0]], "tos": [[100.0]], "chunk": pa.array([0], pa.int32())})
    blocks = pa.table({"block": [1, 2, 3], "low": [packed(0, 0), packed(9, 0), packed(11, 0)],
                       "high": [packed(7, 9), packed(20, 1), packed(12, 5)]})
    assert H._reachable_blocks(anchors, blocks)["block"].to_pylist() == [2]
