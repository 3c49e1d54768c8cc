"""The shingle join against a plain version, on texts made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from propflow.llm import shingle_join as J
from propflow.llm.tables import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, component string, key string"


def _set(text: str | None, size: int) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def _plain(rows, size=4, percent=85) -> dict:
    """doc_id -> (set sizes, component), from all pairs."""
    sets = [(i, _set(t, size)) for i, t in rows]
    root = {i: i for i, _ in sets}
    while True:
        before = dict(root)
        for k, (a, one) in enumerate(sets):
            for b, two in sets[:k]:
                common = len(one & two)
                if common and root[a] != root[b] and 100 * common >= percent * (len(one) + len(two) - common):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def _found(spark, rows, size=4, percent=85) -> list:
    prepare(spark)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    return [tuple(r) for r in J.join_by_shingles(docs, size, percent).collect()]


def _words(rng, count: int) -> list[str]:
    return [f"w{k}" for k in rng.integers(0, 5000, count)]


def _edited(rng, words: list[str], share: float) -> list[str]:
    words = list(words)
    for k in np.flatnonzero(rng.random(len(words)) < share):
        words[k] = f"edit{rng.integers(1 << 40)}"
    return words


def _families(seed: int, families: int, members: int) -> list:
    """Families of texts whose members lie around the limit of similarity."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(families):
        base = _words(rng, int(rng.integers(3, 400)))
        for _ in range(members):
            rows.append((len(rows), " ".join(_edited(rng, base, rng.choice([0, 0.01, 0.02, 0.04])))))
    return rows


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 80), (5, 60)])
def test_matches_all_pairs(spark, size, percent):
    rows = _families(size, 40, 9)
    found = _found(spark, rows, size, percent)
    expected = _plain(rows, size, percent)
    assert {i: c for i, _, c in found} == expected and len(found) == len(rows)
    assert {i: n for i, n, _ in found} == {i: len(_set(t, size)) for i, t in rows}
    assert len(set(expected.values())) < len(rows)


def test_one_large_family_of_filled_in_forms(spark):
    """Members are about 0.7 alike; links exist only within planted pairs."""
    rng = np.random.default_rng(3)
    form, rows = _words(rng, 300), []
    for k in range(1200):
        own = form[:150] + [f"own{k}x{n}" for n in range(50)] + form[150:]
        rows.append((k, " ".join(own)))
    for k in range(0, 1200, 10):
        rows.append((5000 + k, rows[k][1] + " one more"))
    found = {i: c for i, _, c in _found(spark, rows)}
    assert found == {i: i - 5000 if i >= 5000 else i for i, _ in rows}


def test_few_rows_of_a_task_meet():
    batch = pa.table({"key": [7, 7], "doc_id": [1, 2], "hub": pa.nulls(2, pa.int64()), "times": pa.array([1, 1], pa.int32()),
                      "crowded": [False, False]}).to_batches()[0]
    assert [(r["a"], r["b"], r["times"]) for out in J._meetings(iter([batch])) for r in out.to_pylist()] == [(1, 2, 1)]


def test_odd_rows(spark):
    rows = [(5, None), (6, ""), (7, " \t\n"), (8, "One"), (9, "one"), (3, "one two"), (11, "é ñ"), (12, "É ñ"), (13, "Er " * 3000),
            (14, "er " * 10), (15, " ".join(_words(np.random.default_rng(1), 30_000))), (16, "x" * 70_000)]
    rows += [(17, rows[-2][1] + " end"), (20, "a b c d e f g"), (20, "h i j k l m n"), (21, "h i j k l m n"), (22, "a b c d e f g")]
    found = _found(spark, [*rows, (None, "a b c d e f g")])
    expected = dict(_plain([r for r in rows if r[0] != 20])) | {20: 20, 21: 20, 22: 20}
    assert {(i, c) for i, _, c in found} == {*expected.items(), (None, None)} and len(found) == len(rows) + 1
    assert _found(spark, []) == []


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_similar_sets_share_a_signature(percent):
    rng, tops, shared = np.random.default_rng(percent), J.size_bands(percent), 0
    for _ in range(1500):
        size = int(rng.integers(1, 300))
        one = rng.integers(0, 1 << 63, size, np.uint64)
        most = (100 - percent) * size // 100  # as many shingles can go, or come in with the rest kept
        gone = int(rng.integers(0, most + 1))
        come = max(0, 100 * (size - gone) // percent - size)
        two = np.concatenate([one[gone:], rng.integers(0, 1 << 63, come, np.uint64)])
        common = size - gone
        if common and 100 * common >= percent * (size + come):
            shared += 1
            assert np.isin(J.signatures(np.sort(one), percent, tops), J.signatures(np.sort(two), percent, tops)).any()
    assert shared > 1000
