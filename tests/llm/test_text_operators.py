"""Text operators on small tables made up for the tests, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from propflow.llm import (benchmark_leaks, exact_copies, language, near_copies, ngram_trie, pieces, quality,
                          repeated_passages, sampled_pieces, text_scores, token_counts, url_filter, word_pairs)
from propflow.llm.tables import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, code string"


def _prose(seed: int, words: int, stems: str = "able bird corn dust even farm gold hill iron jade") -> str:
    rng = np.random.default_rng(seed)
    stems = stems.split()
    return " ".join(stems[a] + stems[b][:3] for a, b in rng.integers(0, len(stems), (words, 2)))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages and odd texts, all made up."""
    base, shared = _prose(1, 120), _prose(2, 30)
    out = {1: base, 2: base.replace(" ", "\n"), 3: base + " end", 4: base.upper(), 5: None, 6: "", 7: " \t", 8: "one",
           9: "one", 10: _prose(3, 40) + " " + shared, 11: shared + " " + _prose(4, 40), 12: "Er " * 300,
           13: "x" * 70_000, 14: _prose(5, 30_000), 15: "É ñ ▁ \x00 \n\n  z", 16: shared}
    near = _prose(6, 200).split()
    for k in range(20, 50):
        near[k] = f"changed{k}"
        out[k] = " ".join(near)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    rows = [(k, t, None, "x", "y") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    prepare(spark)
    return spark.createDataFrame([], SCHEMA)


def _components(sets: dict, percent: int = 80) -> dict:
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("id_bytes", [1, 8])
def test_exact_copies(docs, texts, id_bytes):
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), k))
    got = {r.doc_id: r for r in exact_copies.mark_copies(docs, id_bytes).collect()}
    assert len(got) == len(texts)
    for plain, rows in groups.items():
        for _, k in rows:
            keep = min(rows)[1]
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (keep, len(rows), k == keep)
            assert got[k].text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_one_of_fully_repeated_rows_stays(spark):
    prepare(spark)
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (2, "c ")], "doc_id long, text string")
    assert sorted(map(tuple, exact_copies.drop_copies(rows).collect())) == [(1, "a b"), (2, "c ")]


def test_near_copies(docs, texts):
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()
    root = _components(sets)
    got = {r.doc_id: r for r in near_copies.near_copies(docs, 2).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()} == {
        k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_near_copies_in_a_large_family(spark, monkeypatch):
    """3,000 forms filled in with common values, 63% alike, of which 60 pairs are near copies."""
    prepare(spark)
    monkeypatch.setattr(near_copies, "CROWD", 1 << 17)  # so that regions are compared in parts
    values = np.random.default_rng(1).integers(0, 4, (3000, 60))
    values[1:120:2] = values[:120:2]
    values[1:120:2, :21] = (values[:120:2, :21] + 1) % 4
    form = " ".join(f"form{j}" for j in range(140))
    rows = [(k, form + "".join(f" field{j}={v}" for j, v in enumerate(own))) for k, own in enumerate(values.tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, 1).collect()}
    assert got == {k: k - k % 2 if k < 120 else k for k in range(3000)}


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        words = WORD.findall(texts[k] or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 13)}
        seen.update(windows)
        expected[k] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == expected


def test_tasks_keep_no_sketch_of_windows():
    """An idle worker would hold on to it."""
    class Slices:
        value = []

    tracemalloc.start()
    try:
        assert list(repeated_passages._candidates(13, Slices())(iter([]))) == []
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_benchmark_leaks(spark):
    prepare(spark)
    item = _prose(7, 40)
    cut, changed = item.split()[:-2], item.split()
    changed[20] = "other"
    rows = [(1, _prose(8, 50) + " " + item.upper() + " " + _prose(9, 9)), (2, " ".join(cut)), (3, _prose(8, 90)),
            (4, " ".join(item.split()[:20]) + " " + _prose(10, 30)), (5, None), (6, ""), (7, "short one"), (8, " ".join(changed))]
    items = spark.createDataFrame([(100, item), (101, "short one"), (102, None), (103, " ")], "item_id long, text string")
    got = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    # One changed word of 40 takes 5 of 36 shingles: 31 / 41 is under 0.8.
    assert sorted((r.doc_id, r.item_id, r.position, round(r.similarity, 3)) for r in got) == [
        (1, 100, 50, 1.0), (2, 100, 0, round(34 / 36, 3)), (7, 101, 0, 1.0)]


def test_language(spark):
    prepare(spark)
    stems = {"aa": "kora lumi sate pivo", "bb": "grund stolz werft kranz"}
    rows = [(1000 * n + k, _prose(1000 * n + k, 60, s), lang) for n, (lang, s) in enumerate(stems.items()) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs.filter("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", None)], docs.schema)
    got = language.identify(docs.filter("doc_id % 2 = 1").unionByName(odd), learned).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 and r.sure == (r.doc_id > 0) for r in got)


def test_languages_of_short_texts(spark):
    prepare(spark)
    stems = {"aa": "kora lumi sate pivo", "bb": "grund stolz werft kranz"}
    rows = [(1000 * n + k, _prose(1000 * n + k, 6, s), lang) for n, (lang, s) in enumerate(stems.items()) for k in range(200)]
    rows += [(-1, "7 " * 3000 + "omega", "cc")]  # its only letters come late
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs)
    assert sorted(learned) == ["aa", "bb", "cc"] and learned["cc"] == b"omega"
    got = language.identify(docs.filter("doc_id >= 0"), learned).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_url_rules_survive_equal_digests(tmp_path):
    rules = {"com/": "allow", "a.com/x": "block", "b.com/": "block"}
    path = tmp_path / "rules"
    path.write_bytes(url_filter.pack_rules(rules, lambda text: len(text) % 2))
    file = url_filter.RuleFile(str(path), lambda text: len(text) % 2)
    found = file.find([b"com/", b"b.com/", b"c.com/", b"a.com/x"])
    assert (found >= 0).tolist() == [True, True, False, True]
    assert file.flags[found[[0, 1, 3]]].tolist() == [0, 1, 1]


def test_url_verdicts(spark):
    prepare(spark)
    urls = ["http://A.b.com/x/1?q", "https://b.com", "ftp://xb.com/", None, "no url", "http://a.org/#/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:] for r in url_filter.judge_urls(pages, {"b.com/": "block", "a.b.com/x": "allow"}).orderBy("page_id").collect()]
    assert got == [("a.b.com", "/x/1", "a.b.com/x", "allow"), ("b.com", "", None, "allow"), ("xb.com", "/", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/", None, "allow")]


def _segmentations(text: bytes, ids: dict) -> list:
    return [()] if not text else [(ids[text[:n]], *rest) for n in range(1, len(text) + 1) if text[:n] in ids
                                  for rest in _segmentations(text[n:], ids)]


def test_token_counts_are_the_best_segmentation(spark):
    prepare(spark)
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    ids = {t: k for k, t in enumerate(vocabulary.texts) if t}
    words = ["there", "theresa", "ñandú", "qzx", "", None]
    got = token_counts.token_counts(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")).collect()
    for row in got:
        text = words[row.doc_id]
        best = max(_segmentations(b" " + (text or "").encode(), ids), key=lambda s: vocabulary.score[list(s)].sum())
        assert row.n_tokens == (len(best) if text else 0)


def test_sampled_pieces(docs, texts, spark):
    encoded = sampled_pieces.sample_pieces(docs, samples=3)
    rows = encoded.collect()
    decoded = sampled_pieces.decode_pieces(encoded).collect()
    assert {r.doc_id for r in decoded} == set(texts)
    assert all(r.text == (texts[r.doc_id] or "") for r in decoded)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert all(r.log_inclusion <= 0 for r in rows)
    again = sampled_pieces.sample_pieces(docs.repartition(1).orderBy(F.desc("doc_id")), samples=3).collect()
    assert {(r.doc_id, r["sample"], tuple(r.pieces)) for r in again} == {(r.doc_id, r["sample"], tuple(r.pieces)) for r in rows}


def test_sampling_without_replacement_is_unbiased(spark):
    prepare(spark)
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    rows = sampled_pieces.sample_pieces(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("qzx").alias("text")), 2).collect()
    ids = {t: k for k, t in enumerate(vocabulary.texts) if t}
    chances = {s: math.exp(vocabulary.score[list(s)].sum()) for s in _segmentations(b" qzx", ids)}
    whole = sum(chances.values())
    first = Counter(tuple(r.pieces) for r in rows if r["sample"] == 0)
    for s, chance in chances.items():
        assert abs(first[s] / 3000 - chance / whole) < 0.04
    # Weighted by inclusion, the samples stand for all segmentations.
    assert abs(sum(chances[tuple(r.pieces)] / whole / math.exp(r.log_inclusion) for r in rows) / 3000 - 1) < 0.05


def test_trie_gives_a_distribution(tmp_path):
    rng = np.random.default_rng(3)
    codes, counts = np.unique(rng.integers(0, 4, (5000, 5)) @ (1 << 5 * np.arange(5)), return_counts=True)
    path = tmp_path / "trie"
    path.write_bytes(ngram_trie.build_trie(codes, counts.astype(float)))
    trie = ngram_trie.NgramTrie(str(path))
    for context in (int(codes[7]) >> 5, 31 << 15 | 2):  # a known context and a partly new one
        chances = 10 ** trie.logs((context << 5) + np.arange(32))
        assert abs(chances.sum() - 1) < 0.02


def test_word_pairs_leave_the_rest_for_single_words(tmp_path):
    rng = np.random.default_rng(5)
    pairs, times = np.unique(rng.integers(0, 50, (4000, 2)) ** 2 // 50, axis=0, return_counts=True)
    totals = np.bincount(pairs[:, 0], times, 50).astype(int) + 1
    path = tmp_path / "pairs"
    path.write_bytes(word_pairs.build_pairs(*pairs.T, times, totals))
    trie, counts = word_pairs.WordPairs(str(path)), {tuple(p): n for p, n in zip(pairs.tolist(), times.tolist())}
    for word in (0, 7, 49):
        given, left = trie.chances(np.full(50, word), np.arange(50))
        assert 0.98 < given.sum() + left[0] <= 1
        for other, chance in enumerate(given):
            expected = (counts[word, other] - word_pairs.PAIR_DISCOUNT) / totals[word] if (word, other) in counts else 0
            assert math.isclose(chance, expected, rel_tol=0.003)


def test_word_order_makes_texts_likelier(spark):
    prepare(spark)
    words = _prose(11, 60).split()
    rng = np.random.default_rng(12)
    rows = [(k, " ".join(words[(at + j) % 60] for at in rng.integers(0, 60, 8) for j in range(20))) for k in range(60)]
    rows.append((100, " ".join(rng.permutation(rows[0][1].split()))))
    got = {r.doc_id: r for r in text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                                        F.col("doc_id").between(1, 59)).collect()}
    assert got[0].score > got[0].base_score / 2 and got[0].score > got[100].score / 2
    assert math.isclose(got[0].base_score, got[100].base_score)


@pytest.mark.parametrize("frequent, pairs", [(1 << 17, 1 << 21), (1 << 17, 1), (1, 1)])
def test_rare_pairs_count_like_frequent_ones(spark, monkeypatch, frequent, pairs):
    """Texts of a word order that was learned stay likelier when no pair, or no word, is frequent."""
    prepare(spark)
    monkeypatch.setattr(text_scores, "FREQUENT", frequent)
    monkeypatch.setattr(text_scores, "PAIRS", pairs)
    words = sorted(set(_prose(11, 60).split()))
    rng = np.random.default_rng(12)
    rows = [(k, " ".join(words[(at + j) % len(words)] for at in rng.integers(0, len(words), 8) for j in range(20))) for k in range(60)]
    rows.append((100, " ".join(rng.permutation(rows[0][1].split()))))
    rows += [(200, words[3])] + [(201 + k, f"{words[3]} {word}") for k, word in enumerate(words)]
    got = {r.doc_id: r.score for r in text_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                                              F.col("doc_id").between(1, 59)).collect()}
    assert got[0] > got[100] / 2
    after = {word: 10 ** (got[201 + k] - got[200]) for k, word in enumerate(words)}
    assert after[words[4]] > 0.2 and 0.95 < sum(after.values()) <= 1


def test_as_many_frequent_words_as_fit(spark):
    """Words used equally often stay or go together."""
    counted = spark.createDataFrame([(k, times) for k, times in enumerate([9, 5, 5, 2, 2, 2, 0])], "code long, times long")
    got = {most: sorted(r.times for r in text_scores._most_used(counted, most).collect()) for most in (0, 1, 2, 4, 6, 9)}
    assert got == {0: [], 1: [9], 2: [9], 4: [5, 5, 9], 6: [2, 2, 2, 5, 5, 9], 9: [2, 2, 2, 5, 5, 9]}


def test_monotone_sequences_round_trip():
    values = np.sort(np.random.default_rng(1).integers(0, 10**6, 3000))
    assert (ngram_trie.Monotone(ngram_trie.Monotone.encode(values, "v"), "v")[np.arange(3000)] == values).all()


def test_text_scores(docs, texts):
    got = {r.doc_id: r for r in text_scores.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    words = {k: [*WORD.findall((t or "").lower().replace("É", "é")), None] for k, t in texts.items()}
    words[15] = [w if w != "é" else "É" for w in words[15]]
    counts = Counter(w for k, own in words.items() if k % 3 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for k, own in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9)
        assert math.isfinite(got[k].score) and got[k].score <= 0


def test_quality(spark):
    prepare(spark)
    good = [(k, _prose(k, 60)) for k in range(300)]
    bad = [(k, _prose(k, 60).upper().replace(" ", "!! ")) for k in range(300, 400)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    model = quality.learn_quality(docs, docs.filter("doc_id < 150").select("doc_id"))
    assert abs(model.prior - 0.75) < 0.1
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    unseen = [k for k in scores if k >= 150]
    assert np.mean([(scores[k] >= 0.3) == (k < 300) for k in unseen]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())


def test_empty_tables(nothing, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_copies.mark_copies(nothing).count() == 0
    assert exact_copies.drop_copies(nothing).columns == nothing.columns
    assert near_copies.near_copies(nothing).count() == 0
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0
    assert benchmark_leaks.benchmark_leaks(nothing, items).count() == 0
    assert language.identify(nothing, language.learn_dictionaries(nothing)).count() == 0
    assert token_counts.token_counts(nothing).count() == 0
    assert sampled_pieces.sample_pieces(nothing).count() == 0
    assert text_scores.score_texts(nothing, F.lit(True)).count() == 0
    assert quality.score_quality(nothing, quality.learn_quality(nothing, nothing)).count() == 0


def test_quality_without_good_documents_tells_nothing_apart(docs, nothing, texts):
    scores = quality.score_quality(docs, quality.learn_quality(docs, nothing)).collect()
    assert len(scores) == len(texts) and {r.score for r in scores} == {0.5}
