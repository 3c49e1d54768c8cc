"""Source divergence against a plain version, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from propflow.llm import source_divergence as D
from propflow.llm.tables import prepare

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, part string, term string"


def _plain(rows, least_documents=10, ranks=10) -> set:
    times, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        times[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        sources = sorted(s for l, s in groups if l == lang)
        kept = [t for t, n in documents[lang].items() if n >= least_documents]

        def chances(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: chances(times[lang, s]) for s in sources}
        whole = chances(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(own[s].values(), own[o].values())), o.encode(), o)
                     for o in sources if o != s]
            telling = [(-((own[s][t] - whole[t]) ** 2 // (own[s][t] + whole[t])), t.encode(), t)
                       for t in kept if times[lang, s][t] and own[s][t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(telling)[:ranks]):
                out |= {(lang, s, part, item, -value, n) for n, (value, _, item) in enumerate(items, 1)}
    return out


def _found(spark, rows, **options) -> list[tuple]:
    prepare(spark)
    docs = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    return [tuple(r) for r in D.source_divergence(docs, **options).collect()]


def _texts(count: int) -> list:
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeé漢XY"), 3)) for _ in range(150)]
    rows = []
    for i in range(count):
        source = int(rng.zipf(1.6)) % 9
        chosen = rng.zipf(1.3, 60) * (source + 1) % 150
        rows.append((" ".join(words[k] + (", " if k % 3 else "_") for k in chosen), ["en", "de"][i % 3 == 0], f"s{source}"))
    return rows


ODD = [(None, None, None), ("", "en", "s1"), ("1 2 3 --", "en", "digits"), ("Ünï x\x00y", "fr", ""), ("a" * 200_000, "en", "long"),
       ("word " * 50_000, "en", "s1")]


@pytest.mark.parametrize("tile,rows_per_slice", [(256, 1 << 20), (3, 100)])
def test_matches_the_plain_version(spark, monkeypatch, tile, rows_per_slice):
    monkeypatch.setattr(D, "TILE", tile)
    monkeypatch.setattr(D, "SLICE", rows_per_slice)
    rows = _texts(400) + ODD + _texts(30)
    found = _found(spark, rows)
    assert len(found) == len(set(found)) and set(found) == _plain(rows)


def test_no_terms_or_no_documents(spark):
    assert _found(spark, []) == []
    rows = [("one two", "en", "a"), ("one", "en", "b"), (None, "en", None)]
    found = _found(spark, rows)
    assert set(found) == _plain(rows) and all(r[2] == "pair" and r[4] == 0 for r in found) and len(found) == 6


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(D, "_LONG", 7)
    text = "Ab cde  fghijklmnopq é-rs t".encode()
    assert [t.decode() for part in D.terms(text) for t in part] == "ab cde fghijklmnopq é rs t".split()


def test_skyband_holds_every_possible_winner():
    rng = np.random.default_rng(1)
    count, common = rng.integers(1, 40, 3000), rng.integers(40, 90, 3000)
    kept = D.skyband(count, common, 4)
    ahead = (count >= count[:, None]) & (common <= common[:, None]) & np.tri(len(count), k=-1, dtype=bool)
    assert set(kept) == set(np.flatnonzero(ahead.sum(1) < 4)) and len(kept) < 600
