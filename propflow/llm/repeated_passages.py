"""Removal of passages that an earlier document already holds.

A window is a run of consecutive words of one document.  Every word covered by a
window whose word sequence also starts in a document with a smaller doc_id goes.

Few windows repeat, so most never leave their task.  Partitions sketch their windows
in count-min rows; the merged sketch can only overestimate a count, so a window it
counts once is unique.  The second pass groups the others by their exact codes and
finds the first document of each.  The sketch has a fixed size (two rows of
``2**CELL_BITS`` cells, one bit each once merged): beyond some billion windows it lets
more of the unique ones through to the exact grouping, and the result stays the same.

A null text has no words.  Rows that repeat a doc_id count as one document, and a row
without doc_id neither loses words nor takes them from others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.textcodes import run_codes, word_codes

WINDOW_WORDS = 13
CELL_BITS = 29
SLICE_BITS = 22
_ROWS = 2
_SLICES = 1 << (CELL_BITS - SLICE_BITS)
_FLUSH = 1 << 22  # windows held before a partial sketch is passed on
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _cells(windows: np.ndarray, row: int) -> np.ndarray:
    """Each window's cell in a row of the sketch: disjoint bits of its code."""
    return (windows >> np.uint64(64 - CELL_BITS * (row + 1)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.uint32)


def _pack(cells: np.ndarray) -> bytes:
    """Sorted cells as compressed gaps, byte plane by byte plane."""
    gaps = np.diff(cells, prepend=np.uint32(0))
    return zstandard.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _partial_sketch(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """The cells of many texts' windows, by slice; ``held`` has a list for each row of the sketch."""
    slices, packed = [], []
    for row in range(_ROWS):
        cells = np.concatenate(held[row])
        held[row].clear()
        cells.sort()
        borders = np.searchsorted(cells, np.arange(_SLICES + 1, dtype=np.uint64) << np.uint64(SLICE_BITS))
        for k in np.flatnonzero(np.diff(borders)):
            slices.append(row * _SLICES + int(k))
            packed.append(_pack(cells[borders[k] : borders[k + 1]] & np.uint32((1 << SLICE_BITS) - 1)))
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(packed, pa.binary())], ["slice", "cells"])


def _sketch(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [[] for _ in range(_ROWS)], 0
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                windows = run_codes(word_codes(text, lower=False), length)
                for row in range(_ROWS):
                    held[row].append(_cells(windows, row))
                count += len(windows)
                if count >= _FLUSH:
                    yield _partial_sketch(held)
                    count = 0
        if count:
            yield _partial_sketch(held)

    return task


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each slice that were counted more than once; rows come sorted by slice."""
    current, once, twice = None, None, None

    def done():
        packed = zstandard.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([packed], pa.binary())],
                                          ["slice", "repeated"])

    for batch in batches:
        for k, packed in zip(batch.column("slice").to_pylist(), batch.column("cells").to_pylist()):
            if k != current:
                if current is not None:
                    yield done()
                current, once, twice = k, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
            cells = _unpack(packed)
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            twice[cells[once[cells]]] = True
            once[cells] = True
    if current is not None:
        yield done()


def _bits(slices: Broadcast) -> np.ndarray:
    """The merged sketch as one bit array per row.

    Each task unpacks its own, as idle workers would hold on to a kept one.
    """
    bits = np.zeros((_ROWS * _SLICES, 1 << (SLICE_BITS - 3)), np.uint8)
    for k, packed in slices.value:
        bits[k] = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return bits.reshape(_ROWS, -1)


def _maybe_repeated(windows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The windows that every row of the sketch counts more than once."""
    for row in range(_ROWS):
        cells = _cells(windows, row)
        windows = windows[(bits[row][cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1 == 1]
    return windows


def _candidates(length: int, sketch: Broadcast):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _bits(sketch)
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                windows = run_codes(word_codes(text, lower=False), length)
                found.append(np.unique(_maybe_repeated(windows, bits)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.repeat(ids, [len(f) for f in found]))], ["window", "doc_id"])

    return task


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts travel once, to meet their repeated windows: compressed one by one they take less room."""
    coder = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [coder.compress(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def _cut(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, repeated in zip(batch.column("packed").to_pylist(), batch.column("repeated")):
                text = zstandard.decompress(packed)
                words = _WORD.findall(text)
                kept = words
                if repeated.is_valid:
                    codes = run_codes(word_codes(text, lower=False), length).view(np.int64)
                    hits = np.isin(codes, repeated.values.to_numpy())
                    covered = np.zeros(len(words) + 1, np.int64)
                    covered[: len(hits)] += hits
                    covered[length : length + len(hits)] -= hits
                    stays = np.cumsum(covered)[:-1] == 0
                    kept = [words[k] for k in np.flatnonzero(stays)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return task


def drop_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept_text.

    ``kept_text`` has the words that stay, joined by single spaces.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.filter("doc_id is not null and text is not null")
    merged = (known.mapInArrow(_sketch(length), "slice int, cells binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_merge, "slice int, repeated binary"))
    # At most _ROWS * 2**(CELL_BITS - 3) bytes, whatever the input.
    sketch = docs.sparkSession.sparkContext.broadcast([(r["slice"], bytes(r["repeated"])) for r in merged.collect()])

    candidates = known.mapInArrow(_candidates(length, sketch), "window long, doc_id long")
    firsts = (candidates.groupBy("window").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("times"))
              .filter("times > 1").select("window", "first"))
    repeated = (candidates.join(firsts, "window").filter("doc_id > first")
                .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))
    packed = docs.mapInArrow(_compressed, "doc_id long, packed binary")
    return packed.join(repeated, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_words long, n_removed long, kept_text string")
