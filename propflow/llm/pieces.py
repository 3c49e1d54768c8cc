"""Segmentations of text into the pieces of a SentencePiece vocabulary.

The text gets a space in front and is cut into pre-tokens: a space with the characters up
to the next one; a line feed stands alone.  Pre-tokens of over LONGEST bytes (text without
spaces) are cut further, but only where no piece of the vocabulary could cross, so cutting
never changes a segmentation.  The distinct pre-tokens of a batch form a trie, and every node of
it (a prefix that several may share) is scored once.

A piece's probability falls with its place in the vocabulary file (Zipf's law); a byte
without a piece of its own can always stand alone, so every text has a segmentation, and
joining the pieces gives back the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece

from propflow.llm.textcodes import span_codes

LONGEST = 128
MODEL_FILE = "piece_bpe_32k.model"
_ZIPF_SHIFT = 10


def default_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass
class Vocabulary:
    """Pieces as bytes, and a byte trie over them; node 0 is the dead end and node 1 the root."""

    texts: list[bytes]
    step: np.ndarray  # [node, byte] -> node
    piece: np.ndarray  # [node] -> piece id or -1
    score: np.ndarray  # [piece id] -> log probability

    def decode(self, ids) -> str:
        return b"".join(self.texts[k] for k in ids)[1:].decode()


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, weights, single = [b""] * size, np.zeros(size), {}
    for k in range(size):
        if model.is_byte(k):
            single[int(model.id_to_piece(k)[3:5], 16)] = k
        elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
            texts[k] = model.id_to_piece(k).replace("▁", " ").encode()
            weights[k] = 1 / (k + _ZIPF_SHIFT)
    known = set(texts)
    for byte, k in single.items():
        if bytes([byte]) not in known:
            texts[k], weights[k] = bytes([byte]), 1 / (256 * (size + _ZIPF_SHIFT))
    nodes, rows, piece = {}, [np.zeros(256, np.int32), np.zeros(256, np.int32)], [-1, -1]
    for k in sorted((k for k in range(size) if texts[k]), key=lambda k: texts[k]):
        node = 1
        for byte in texts[k]:
            after = nodes.get((node, byte))
            if after is None:
                after = nodes[node, byte] = len(rows)
                rows[node][byte] = after
                rows.append(np.zeros(256, np.int32))
                piece.append(-1)
            node = after
        piece[node] = k
    with np.errstate(divide="ignore"):
        return Vocabulary(texts, np.stack(rows), np.array(piece, np.int32), np.log(weights / weights.sum()))


def portions(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts exceed ``size`` bytes, so that one lattice stays small."""
    for batch in batches:
        ends = np.cumsum([len(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()])
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + size, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Pretokens:
    """The pre-tokens of some texts: ``kind`` numbers the distinct ones, whose bytes ``data`` holds."""

    data: np.ndarray
    kind: np.ndarray  # per pre-token
    starts: np.ndarray  # per distinct pre-token
    lengths: np.ndarray
    texts: np.ndarray  # the first pre-token of each text, and the count of all


def _free_places(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The places in ``data`` that no piece can cross, at most one in every LONGEST bytes."""
    begins, state, length = np.arange(len(data)), np.ones(len(data), np.int64), 0
    reach = begins + 1  # where the longest piece from each byte ends
    while len(begins):
        state = vocabulary.step[state, data[begins + length]]
        begins, state, length = begins[state > 0], state[state > 0], length + 1
        full = begins[vocabulary.piece[state] >= 0]
        reach[full] = full + length
        inside = begins + length < len(data)
        begins, state = begins[inside], state[inside]
    free = np.flatnonzero(np.maximum.accumulate(reach)[:-1] == np.arange(1, len(data))) + 1
    return free[np.unique(free // LONGEST, return_index=True)[1]]


def pretokens(texts: list[bytes | None], vocabulary: Vocabulary) -> Pretokens:
    texts = [b" " + (t or b"") for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    feeds = data == 10
    first = (data == 32) | feeds
    first[1:] |= feeds[:-1]
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(data))
    if len(lengths) and lengths.max() > LONGEST:
        more = [starts[k] + _free_places(data[starts[k] : starts[k] + lengths[k]], vocabulary)
                for k in np.flatnonzero(lengths > LONGEST)]
        starts = np.sort(np.concatenate([starts, *more]))
        lengths = np.diff(starts, append=len(data))
    codes = span_codes(data.astype(np.uint64), starts, starts + lengths)
    _, where, kind = np.unique(codes, return_index=True, return_inverse=True)
    return Pretokens(data, kind, starts[where], lengths[where], np.searchsorted(starts, begins))


@dataclass
class Lattice:
    """All segmentations of the distinct pre-tokens, on the trie of their prefixes.

    Nodes are numbered level by level from the empty prefix, 0.  An edge goes from a node
    back to the prefix before its last piece; edges are sorted by node.
    """

    ends: np.ndarray  # the node of each distinct pre-token
    total: np.ndarray  # per node: log of the summed probability of its segmentations
    tokens: np.ndarray  # per node: the length of its best segmentation
    edge_node: np.ndarray
    edge_before: np.ndarray
    edge_piece: np.ndarray
    edge_log: np.ndarray  # log probability of the edge, given its node


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (counts[0] numbers), first[1], ..."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def build_lattice(words: Pretokens, vocabulary: Vocabulary, edges: bool = True) -> Lattice:
    """Score every shared prefix once; ``edges`` keeps what sampling needs."""
    at = np.zeros(len(words.starts), np.int64)  # each pre-token's node so far, within its level
    ends = np.zeros(len(words.starts), np.int64)
    room = int(words.lengths.sum()) + 1
    best, total, tokens, size = np.zeros(room), np.zeros(room if edges else 1), np.zeros(room, np.int64), 1
    # Pieces that may still grow: (row per node of the level) where they began, and their vocabulary node.
    open_from, open_state = np.zeros(1, np.int64), np.ones(1, np.int64)
    open_first, open_count = np.zeros(1, np.int64), np.ones(1, np.int64)
    active, kept = np.arange(len(at)), []
    for depth in range(int(words.lengths.max(initial=0))):
        active = active[words.lengths[active] > depth]
        keys, at_new = np.unique(at[active] * 256 + words.data[words.starts[active] + depth], return_inverse=True)
        parent, byte = keys >> 8, keys & 255
        counts = open_count[parent]
        rows = _spread(open_first[parent], counts)
        node = np.repeat(np.arange(len(keys)), counts)
        state = vocabulary.step[open_state[rows], byte[node]]
        alive = state > 0
        node, state, before = node[alive], state[alive], open_from[rows][alive]

        piece = vocabulary.piece[state]
        full = piece >= 0
        edge_node, edge_before, edge_piece = node[full], before[full], piece[full]
        first = np.searchsorted(edge_node, np.arange(len(keys)))
        weight = vocabulary.score[edge_piece]
        value = best[edge_before] + weight
        top = np.maximum.reduceat(value, first)
        winner = np.flatnonzero(value == top[edge_node])[::-1]
        length = np.zeros(len(keys), np.int64)
        length[edge_node[winner]] = tokens[edge_before[winner]] + 1
        level_first, size = size, size + len(keys)
        best[level_first:size], tokens[level_first:size] = top, length
        if edges:
            value = total[edge_before] + weight
            top = np.maximum.reduceat(value, first)
            sums = top + np.log(np.add.reduceat(np.exp(value - top[edge_node]), first))
            total[level_first:size] = sums
            kept.append((edge_node + level_first, edge_before, edge_piece, value - sums[edge_node]))

        at[active] = at_new
        ends[active] = at_new + level_first
        # Each node also starts a new piece; its own row comes last.
        own = np.arange(len(keys))
        order = np.argsort(np.concatenate([node, own]), kind="stable")
        open_from = np.concatenate([before, own + level_first])[order]
        open_state = np.concatenate([state, np.ones(len(keys), np.int64)])[order]
        open_count = np.bincount(node, minlength=len(keys)) + 1
        open_first = np.cumsum(open_count) - open_count
    columns = [np.concatenate(c) for c in zip(*kept)] if kept else [np.empty(0, np.int64)] * 4
    return Lattice(ends, total[:size], tokens[:size], *columns)
