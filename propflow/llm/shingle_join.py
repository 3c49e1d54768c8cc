"""Jaccard join of documents on their word shingles, by PartEnum signatures.

Texts are lower-cased (A-Z) and compared by their sets of distinct word shingles; two documents
are linked when ``100 * intersection >= percent * union``.  Such sets differ in a number of
shingles that their sizes bound.  Sizes are dealt to bands, so narrow that linked sets lie in one
band or in neighbours, and the space of all shingles is cut into cells.  With more cells than
possible differences, some cells must hold the same shingles in both sets; a set has one signature
for every group of cells and every choice of cells left out of it, so linked sets share one.

Documents that share a signature meet its first document and their neighbours.  Where that leaves
a doubt (many share it, and some that met aren't linked), the documents around it are compared by their rarest shingles: the few that a pair
of linked sets can't both lack.  So no link between different components is lost, and no group
is expanded into all of its pairs.

A text with fewer words than a shingle is one shingle.  Rows without words are linked with
nothing.  Rows that repeat a doc_id count as one document with several texts, each of which can
link it; a row without doc_id stays without component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import components
from propflow.llm.tables import stored
from propflow.llm.textcodes import mix, shingle_set, word_codes

_U = np.uint64
_HALF = _U(32)
_TWINS = 1 << 20  # sets that a task remembers to find equal ones
NEAREST = 4  # earlier documents of a signature that each one meets
RARITY_BITS = 22
_SLICES = 64
HOT = 8  # documents of one batch that share a signature


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """The greatest set size of each band; linked sets are at most one band apart."""
    tops = [0]
    while tops[-1] < largest:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops)


def signatures(shingles: np.ndarray, percent: int, tops: np.ndarray) -> np.ndarray:
    """The signatures of one set; any set linked with it shares at least one."""
    places, found = mix(shingles ^ _U(percent)) >> _HALF, []
    own = int(np.searchsorted(tops, len(shingles)))
    for band in (own, own + 1):
        differences = int((200 - 2 * percent) * tops[band] // (100 + percent))
        # Each group of cells bears as many differing cells as are left out of it.
        left_out, width = (differences, differences + 3) if differences <= 3 else (1, 3)
        groups = differences // (left_out + 1) + 1
        cells = (places * _U(groups * width) >> _HALF).astype(np.int64)
        low, high, counts = (np.bincount(cells, w, groups * width) for w in (shingles & _U(0xFFFFFFFF), shingles >> _HALF, None))
        sums = (low.astype(_U) + (high.astype(_U) << _HALF)).reshape(groups, width)
        counts = counts.reshape(groups, width)
        keys, held = [], []
        for number, out in enumerate(combinations(range(width), left_out)):
            salt = mix(np.arange(groups, dtype=_U) + _U((band << 40) + (number << 32)))
            keys.append(mix(sums.sum(1) - sums[:, list(out)].sum(1, dtype=_U) + salt))
            held.append(counts.sum(1) - counts[:, list(out)].sum(1) > 0)
        keys, held = np.stack(keys), np.stack(held)
        # Cells that are empty in both sets say little.  They are needed only by sets with so many
        # of them that all the groups in which linked sets must agree could be empty ones.
        if (~held).any(0).sum() >= groups - differences // (left_out + 1):
            held[:] = True
        found.append(keys[held])
    return np.concatenate(found)


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each of 256 cells (255 stands for more)."""
    return np.minimum(np.bincount(shingles >> _U(56), minlength=256), 255).astype(np.uint8).tobytes()


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    return [shingle_set(word_codes(text), size) for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _profiles(size: int):
    """Set sizes, and for each document the first one of its task with the same set."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = {}
        for batch in batches:
            ids, counts, outlines, keys, twins = batch.column("doc_id").to_pylist(), [], [], [], []
            for doc_id, shingles in zip(ids, _sets(batch, size)):
                key = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) and doc_id is not None else None
                twin = first.setdefault(key, doc_id) if key else None
                counts.append(len(shingles))
                outlines.append(outline(shingles))
                keys.append(key if twin == doc_id else None)
                twins.append(twin)
            if len(first) > _TWINS:
                first.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(twins, pa.int64()), pa.array(outlines, pa.binary())],
                                             ["doc_id", "n_shingles", "set_key", "twin", "outline"])

    return task


def _signed(size: int, percent: int):
    """The signatures of every set.

    Where HOT or more documents of a batch share one, they are paired at once and only the first
    goes on, so a signature that very many documents share stays small.
    """
    tops = size_bands(percent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, seen = batch.column("doc_id").to_numpy(), [], set()
            for shingles in _sets(batch, size):
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                keys.append(signatures(shingles, percent, tops) if len(shingles) and digest not in seen else shingles[:0])
                seen.add(digest)
            if not sum(map(len, keys)):
                continue
            docs = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
            keys = np.concatenate(keys)
            _, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            hot = times[place] >= HOT
            hubs = docs[first][place]
            pairs, times = np.unique(np.stack([hubs, docs], 1)[hot & (hubs != docs)], axis=0, return_counts=True)
            goes_on = ~hot | (hubs == docs)
            count = int(goes_on.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[goes_on].view(np.int64), ids[pairs[:, 1]]])),
                 pa.array(ids[np.concatenate([docs[goes_on], pairs[:, 1]])]),
                 pa.concat_arrays([pa.nulls(count, pa.int64()), pa.array(ids[pairs[:, 0]], pa.int64())]),
                 pa.array(np.concatenate([np.ones(count, np.int32), times.astype(np.int32)])),
                 pa.array(np.concatenate([hot[goes_on], np.ones(len(pairs), bool)]))], ["key", "doc_id", "hub", "times", "crowded"])

    return task


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each document with the first one of its signature and its NEAREST before it.

    Rows come sorted by signature.  ``crowded`` tells that so many share it that some of them
    don't meet, though they may be linked.
    """
    held = None
    for batch in batches:
        paired = batch.column("hub").is_valid().to_numpy(zero_copy_only=False)
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "doc_id", "crowded", "times")]
        ready = [batch.column("hub").drop_null().to_numpy(), *(c[paired] for c in columns[1:])]
        keys, docs, hot, _ = (c[~paired] for c in columns)
        met = [ready[:2]]
        crowded, times = [ready[2]], [ready[3]]
        if len(keys):
            old = 0
            if held is not None:
                old = len(held[0])
                keys, docs, hot = (np.concatenate(both) for both in zip(held, (keys, docs, hot)))
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            lengths = np.diff([*starts, len(keys)])
            many = (lengths > NEAREST + 1) | np.logical_or.reduceat(hot, starts)
            many[-1] = True  # may go on in the next batch
            first, many, rows = np.repeat(starts, lengths), np.repeat(many, lengths), np.arange(old, len(keys))
            for step in range(NEAREST + 1):
                before = rows - step if step else first[rows]
                # Rows before the first one held, or before their signature's first, have nobody there to meet.
                new = (before >= first[rows]) & (docs[np.maximum(before, 0)] != docs[rows]) & ((step > 0) | (rows - before > NEAREST))
                met.append((docs[before[new]], docs[rows[new]]))
                crowded.append(many[rows[new]])
                times.append(np.ones(new.sum(), np.int64))
            last = np.unique(np.concatenate([starts[-1:], np.arange(max(starts[-1], len(keys) - NEAREST), len(keys))]))
            held = keys[last], docs[last], np.ones(len(last), bool)
        one, two = map(np.concatenate, zip(*met))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two)), pa.array(np.concatenate(times).astype(np.int64)),
             pa.array(np.concatenate(crowded))], ["a", "b", "times", "crowded"])


def _shingled(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in _sets(batch, size)], pa.list_(pa.int64()))],
                ["doc_id", "shingles"])

    return task


def _possible(percent: int):
    """The pairs whose outlines don't already differ in more shingles than linked sets can."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int64)
                        for c in ("outline_a", "outline_b"))
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            near = (100 + percent) * np.abs(one - two).sum(1) <= (100 - percent) * sizes
            yield batch.select(["a", "b", "times", "crowded"]).filter(pa.array(near))

    return task


def _near(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(profiles.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                           F.col("outline").alias(f"outline_{side}")), side)
    return pairs.mapInArrow(_possible(percent), "a long, b long, times long, crowded boolean")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "near-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingled(size), "doc_id long, shingles array<long>"), "sets")
    one, two = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    common, sizes = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    return (pairs.join(one, "a").join(two, "b")
            .filter((100 + percent) * common.cast("long") >= percent * sizes).select("a", "b").distinct())


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose documents ``links`` don't connect."""
    roots = components(links)
    for side in "ab":
        pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("component").alias(f"root_{side}")), side, "left")
    return pairs.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b", "times", "crowded")


def _counted(size: int):
    """How often shingles fall in each of 2**RARITY_BITS cells, in slices."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << RARITY_BITS, np.uint32)
        for batch in batches:
            for shingles in _sets(batch, size):
                cells[shingles >> _U(64 - RARITY_BITS)] += 1
        rows = [zstandard.compress(part.tobytes(), 1) for part in np.split(cells, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(rows, pa.binary())], ["slice", "cells"])

    return task


def _magnitudes(table: pa.Table) -> pa.Table:
    """The merged counts of a slice, as powers of two."""
    total = sum(np.frombuffer(zstandard.decompress(c), np.uint32).astype(np.uint64) for c in table["cells"].to_pylist())
    return pa.table({"slice": table["slice"][:1], "cells": [np.ceil(np.log2(total + 1.0)).astype(np.uint8).tobytes()]})


def _rarest(size: int, percent: int, cells: np.ndarray):
    """The rarest shingles of each set, as many as a linked set of any size can't all lack.

    Any order of rarity will do, as long as all sets use the same one.  ``short`` marks the
    shingles that suffice against sets of at least the same size.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, size)
            found, short = [], []
            for shingles in sets:
                count = len(shingles)
                order = np.lexsort((shingles, cells[shingles >> _U(64 - RARITY_BITS)]))[: count - -(-percent * count // 100) + 1]
                found.append(shingles[order].view(np.int64))
                short.append(np.arange(len(order)) <= count - -(-2 * percent * count // (100 + percent)))
            lengths = [len(f) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(), lengths)), pa.array(np.concatenate(found)),
                 pa.array(np.concatenate(short)), pa.array(np.repeat([len(s) for s in sets], lengths))],
                ["doc_id", "shingle", "short", "size"])

    return task


def _doubtful_pairs(pairs: DataFrame, links: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Pairs of unconnected documents that share a rare shingle, around all pairs that aren't linked."""
    pairs = pairs.filter("crowded")
    apart = stored(_apart(pairs, links), "apart")
    if apart.isEmpty():
        return None
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    doubtful = apart.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    for _ in range(2):  # documents that share a signature are at most two hubs apart
        near = both.join(doubtful.select(F.col("doc_id").alias("a")), "a", "left_semi").select(F.col("b").alias("doc_id"))
        doubtful = stored(doubtful.unionByName(near).distinct(), "doubtful")
    chosen, roots = docs.join(doubtful, "doc_id", "left_semi"), components(links)
    slices = (chosen.mapInArrow(_counted(size), "slice int, cells binary").groupBy("slice")
              .applyInArrow(_magnitudes, "slice int, cells binary").orderBy("slice").collect())  # 2**RARITY_BITS bytes
    cells = np.frombuffer(b"".join(bytes(r["cells"]) for r in slices), np.uint8)
    rare = chosen.mapInArrow(_rarest(size, percent, cells), "doc_id long, shingle long, short boolean, size long")
    rare = stored(rare.join(roots, rare["doc_id"] == roots["node"], "left")
                  .select("doc_id", "shingle", "short", "size", F.coalesce("component", "doc_id").alias("root")), "rare")
    shared = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rare = rare.join(shared.select("shingle"), "shingle", "left_semi")
    small = rare.filter("short").select("shingle", F.col("doc_id").alias("x"), F.col("size").alias("size_x"), F.col("root").alias("root_x"))
    large = rare.select("shingle", F.col("doc_id").alias("y"), F.col("size").alias("size_y"), F.col("root").alias("root_y"))
    return (small.join(large, "shingle")
            .filter((F.col("root_x") != F.col("root_y")) & (F.col("size_x") <= F.col("size_y"))
                    & (100 * F.col("size_x") >= percent * F.col("size_y")))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
            .select("a", "b", F.lit(0).cast("long").alias("times"), F.lit(True).alias("crowded")))


def join_by_shingles(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable over links, itself included.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(docs.mapInArrow(_profiles(shingle_words), "doc_id long, n_shingles long, set_key binary, twin long, "
                                                                "outline binary"), "profiles")
    pairs = stored(docs.filter("doc_id is not null")
                   .mapInArrow(_signed(shingle_words, percent), "key long, doc_id long, hub long, times int, crowded boolean")
                   .repartition("key").sortWithinPartitions("key", "doc_id")
                   .mapInArrow(_meetings, "a long, b long, times long, crowded boolean")
                   .groupBy("a", "b").agg(F.sum("times").alias("times"), F.max("crowded").alias("crowded")), "pairs")
    near = stored(_near(pairs, profiles, percent), "near")
    # The partner that shares most signatures comes first; other pairs count only while still apart.
    likeliest = near.groupBy("b").agg(F.max(F.struct("times", "a")).alias("best")).select("best.a", "b")
    links = stored(_linked(likeliest, docs, shingle_words, percent), "links")
    links = stored(links.unionByName(_linked(_apart(near, links), docs, shingle_words, percent)), "links")
    doubtful = _doubtful_pairs(pairs, links, docs, shingle_words, percent)
    if doubtful is not None:
        links = links.unionByName(_linked(_near(doubtful, profiles, percent), docs, shingle_words, percent))

    firsts = profiles.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("b"))
    equal = profiles.select("set_key", F.col("doc_id").alias("a")).join(firsts, "set_key").select("a", "b").unionByName(
        profiles.select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))).filter("a <> b")
    roots = components(links.unionByName(equal))
    return (profiles.join(roots, profiles["doc_id"] == roots["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
