"""Text without spaces has the same pieces as an uncut search finds."""

from __future__ import annotations

import numpy as np

from propflow.llm.pieces import build_lattice, default_model, load_vocabulary, pretokens


def best_segmentation(text: bytes, vocabulary) -> tuple[float, int]:
    """Score and length of the best segmentation of ``text``, position by position."""
    scores = {t: s for t, s in zip(vocabulary.texts, vocabulary.score) if t}
    longest = max(map(len, scores))
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        best.append(max((best[b][0] + scores[text[b:end]], best[b][1] + 1)
                        for b in range(max(0, end - longest), end) if text[b:end] in scores))
    return best[-1]


def test_long_runs_are_cut_only_where_no_piece_can_cross():
    vocabulary = load_vocabulary(default_model())
    rng = np.random.default_rng(3)
    # Made-up runs: words without spaces, Chinese characters, one repeated mark, and a mix.
    words = [b"international", b"measure", b"ment", b"the", b"house", "größe".encode(), b"42"]
    texts = [b"".join(words[k] for k in rng.integers(0, len(words), 300)),
             "房屋价格指数每季度公布一次".encode() * 40, b"-" * 1000, b"short", b"", None,
             b"a b" + bytes(rng.integers(97, 123, 3000, np.uint8)) + b"\n" + b"=" * 200]
    found = pretokens(texts, vocabulary)
    lattice = build_lattice(found, vocabulary, edges=False)
    tokens = np.concatenate([[0], np.cumsum(lattice.tokens[lattice.ends][found.kind])])
    for k, text in enumerate(texts):
        assert tokens[found.texts[k + 1]] - tokens[found.texts[k]] == best_segmentation(b" " + (text or b""), vocabulary)[1]
