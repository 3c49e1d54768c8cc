"""Hard negatives: for an anchor and each of its positives, other-label rows that score nearly as high.

Vectors are scaled and rounded down to whole numbers, so a score, the inner product with the
anchor, is exact.  All rows are written in the order of a Hilbert curve, as Parquet rows that
hold blocks of BLOCK vectors with the least and greatest value of every dimension.  Interval
arithmetic on those bounds tells between which scores all rows of a block lie; an anchor reads
only the blocks that can hold its positives, then only those that reach one of its windows
``low * positive <= 100 * negative <= high * positive``.

Rows with a null vec_id or label, a null vector or a null or non-finite component take no part.
Of rows that repeat a vec_id, the one with the smallest label and vector counts.  Vectors of
different lengths are compared as if zeros followed the shorter one.  Equal scores rank by
vec_id.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.llm.tables import stored

BLOCK = 256  # vectors whose bounds are kept together
PART = 64  # blocks that one task reads for a group of anchors
ANCHORS = 1024  # anchors in a group
CURVE_BITS = 4
_EXACT = 2.0**53
_BLOCKS = "ids array<long>, labels array<string>, low binary, high binary, vectors binary, anchors array<struct<" \
          "anchor_id: long, label: string, vector: binary, froms: array<double>, tos: array<double>>>"
_SCORES = "anchor_id long, other_id long, score long"


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (dimensions x cells, ``bits`` bits each) on a Hilbert curve, as rows of bytes."""
    cells = cells.astype(np.uint8)
    # From the coarsest bit on, the turn that the curve takes in each cell is undone.
    for bit in range(bits - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for dim in range(len(cells)):
            upper = (cells[dim] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (cells[0] ^ cells[dim]) & below).astype(np.uint8)
            cells[0] ^= np.where(upper, below, swap)
            cells[dim] ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=0)
    turn = np.zeros(cells.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    cells ^= turn
    return np.packbits(np.concatenate([cells >> bit & 1 for bit in range(bits - 1, -1, -1)]), axis=0).T


def curve_places(vectors: np.ndarray) -> list[bytes]:
    """Where each vector's direction lies on the curve through all dimensions."""
    rows, dims = vectors.shape
    if not dims:
        return [b""] * rows
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = vectors / np.where(length > 0, length, 1) * np.sqrt(dims) / 3
    cells = np.clip((unit + 1) * 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1)
    return [row.tobytes() for row in curve_keys(cells.T, CURVE_BITS)]


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Stored vectors as rows, with zeros after the shorter ones."""
    rows = [np.frombuffer(v, np.float64) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :dims], right[:, :dims]
    if dims * np.abs(left).max(initial=0) * np.abs(right).max(initial=0) < _EXACT:
        return left @ right.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(left) @ whole(right).T


def _placed(scale: float):
    """Whole-number vectors and their places on the curve."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("vector").value_lengths().to_numpy()
                flat = np.floor(scale * batch.column("vector").flatten().to_numpy())
                vectors = [part.tobytes() for part in np.split(flat, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), batch.column("anchor"), pa.array(vectors, pa.binary()),
                     pa.array(curve_places(_matrix(vectors)), pa.binary())], ["vec_id", "label", "anchor", "vector", "place"])

    return task


def _packed(positives: int):
    """Blocks of neighbours on the curve; anchors come with a score that their last positive reaches."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels, stored_vectors = (batch.column(c).to_pylist() for c in ("vec_id", "label", "vector"))
            vectors, kinds = _matrix(stored_vectors), np.unique(labels, return_inverse=True)[1]
            chosen = np.flatnonzero(batch.column("anchor").to_numpy(zero_copy_only=False))
            anchors = {}
            for at, scores in zip(chosen, _products(vectors[chosen], vectors)):
                same = kinds == kinds[at]
                same[at] = False
                scores = np.sort(scores[same].astype(float))
                reached = scores[-positives] if len(scores) >= positives else -np.inf
                anchors[at] = {"anchor_id": ids[at], "label": labels[at], "vector": stored_vectors[at],
                               "froms": [reached], "tos": [np.inf]}
            rows = []
            for at in range(0, len(ids), BLOCK):
                part = vectors[at : at + BLOCK]
                rows.append({"ids": ids[at : at + BLOCK], "labels": labels[at : at + BLOCK], "low": part.min(0).tobytes(),
                             "high": part.max(0).tobytes(), "vectors": part.tobytes(),
                             "anchors": [anchors[i] for i in range(at, at + len(part)) if i in anchors]})
            anchor = pa.struct([("anchor_id", pa.int64()), ("label", pa.string()), ("vector", pa.binary()),
                                ("froms", pa.list_(pa.float64())), ("tos", pa.list_(pa.float64()))])
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("low", pa.binary()), ("high", pa.binary()),
                 ("vectors", pa.binary()), ("anchors", pa.list_(anchor))]))

    return task


def _reachable_blocks(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
    """The blocks whose bounds reach a window of at least one of the anchors."""
    found = []
    if anchors.num_rows and blocks.num_rows:
        vectors = _matrix(anchors["vector"].to_pylist())
        low, high = (_matrix(blocks[side].to_pylist()) for side in ("low", "high"))
        dims = min(vectors.shape[1], low.shape[1])
        vectors, low, high = vectors[:, :dims], low[:, :dims], high[:, :dims]
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        least, most = above @ low.T + below @ high.T, above @ high.T + below @ low.T
        slack = np.maximum(np.abs(least), np.abs(most)) * 1e-9  # covers the rounding of huge values
        needed = np.zeros(blocks.num_rows, bool)
        for row, (froms, tos) in enumerate(zip(anchors["froms"].to_pylist(), anchors["tos"].to_pylist())):
            for start, end in zip(froms, tos):
                needed |= (start <= end) & (most[row] + slack[row] >= start) & (least[row] - slack[row] <= end)
        found = blocks["block"].to_numpy()[needed]
    return pa.table({"block": pa.array(found, pa.int64()),
                     "chunk": pa.array([anchors["chunk"][0].as_py()] * len(found) if len(found) else [], pa.int32())})


def _rows_of(anchors: pa.Table, blocks: pa.Table):
    """Each anchor with its label, scores and windows, and the ids and labels of all rows of the blocks."""
    ids = np.array([i for row in blocks["ids"].to_pylist() for i in row], np.int64)
    labels = [x for row in blocks["labels"].to_pylist() for x in row]
    kinds = {x: n for n, x in enumerate(dict.fromkeys(labels))}
    labels = np.array([kinds[x] for x in labels])
    parts = [np.frombuffer(v, np.float64).reshape(len(i), -1) for v, i in zip(blocks["vectors"].to_pylist(), blocks["ids"].to_pylist())]
    wide = max(p.shape[1] for p in parts)
    rows = np.concatenate([np.pad(p, ((0, 0), (0, wide - p.shape[1]))) for p in parts])
    order = np.argsort(ids, kind="stable")
    ids, labels, rows = ids[order], labels[order], rows[order]
    for at in range(0, anchors.num_rows, 128):
        group = anchors.slice(at, 128)
        scores = _products(_matrix(group["vector"].to_pylist()), rows)
        for anchor, own in zip(group.drop_columns(["vector", "froms", "tos"]).to_pylist(), scores):
            yield anchor, own, ids, labels == kinds.get(anchor["label"], -1)


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones, those that come first."""
    if len(scores) > count:
        last = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= last)
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")][:count]


def _positives(count: int):
    def task(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        out = [[], [], []]
        if anchors.num_rows and blocks.num_rows:
            for anchor, scores, ids, same in _rows_of(anchors, blocks):
                places = np.flatnonzero(same & (ids != anchor["anchor_id"]))
                for place in places[_first(scores[places], count)]:
                    for column, value in zip(out, (anchor["anchor_id"], int(ids[place]), int(scores[place]))):
                        column.append(value)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["anchor_id", "other_id", "score"])

    return task


def _negatives(count: int, low: int, high: int):
    def task(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if anchors.num_rows and blocks.num_rows:
            for anchor, scores, ids, same in _rows_of(anchors, blocks):
                for target in anchor["targets"]:
                    places = np.flatnonzero(~same & (100 * scores >= low * target) & (100 * scores <= high * target))
                    for place in places[_first(scores[places], count)]:
                        for column, value in zip(out, (anchor["anchor_id"], target, int(ids[place]), int(scores[place]))):
                            column.append(value)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["anchor_id", "positive_score", "other_id", "score"])

    return task


def _ranked(scores: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _search(anchors: DataFrame, blocks: DataFrame, task, schema: str) -> DataFrame:
    """What ``task`` finds for each group of anchors in the blocks that one of them needs."""
    groups = anchors.agg(F.max("chunk")).first()[0] or 0
    bounds = blocks.select("block", "low", "high", F.floor(F.col("block") / (64 * PART)).alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups))).alias("chunk"))

    def meet(rows: DataFrame, work, result: str) -> DataFrame:
        places = anchors.join(rows.select("chunk", "part").distinct(), "chunk")
        places = places.toDF(*places.columns)  # columns of its own, apart from those of ``rows``
        return (places.groupBy("chunk", "part").cogroup(rows.groupBy("chunk", "part")).applyInArrow(work, result))

    wanted = stored(meet(bounds, _reachable_blocks, "block long, chunk int"), "wanted-blocks")
    return meet(blocks.select("block", "ids", "labels", "vectors").join(wanted, "block")
                .withColumn("part", F.floor(F.col("block") / PART)).drop("block"), task, schema)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: float = 256.0) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of the hard negatives.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on its rows.  An anchor's
    positives are the ``positives`` rows of its own label that score highest with it.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                             F.col("embedding").cast("array<double>"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
              .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
              .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
              .select("vec_id", "row.label", F.col("row.embedding").alias("vector"), "row.anchor"))
    placed = chosen.mapInArrow(_placed(scale), "vec_id long, label string, anchor boolean, vector binary, place binary")
    blocks = stored(placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
                    .mapInArrow(_packed(positives), _BLOCKS)
                    .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    anchor_rows = blocks.select("block", F.explode("anchors").alias("anchor")).select("block", "anchor.*")
    groups = anchor_rows.count() // ANCHORS + 1
    # Anchors that lie together on the curve need the same blocks.
    grouped = stored(anchor_rows.repartitionByRange(groups, "block", "anchor_id")
                     .withColumn("chunk", F.spark_partition_id()).drop("block"), "anchors")
    best = stored(_ranked(_search(grouped, blocks, _positives(positives), _SCORES), ["anchor_id"], positives), "positives")

    targets = best.groupBy("anchor_id").agg(F.collect_set("score").alias("targets"))
    windows = stored(grouped.drop("froms", "tos").join(targets, "anchor_id")
                     .withColumn("froms", F.transform("targets", lambda t: t * float(low) / 100))
                     .withColumn("tos", F.transform("targets", lambda t: t * float(high) / 100)), "windows")
    found = _ranked(_search(windows, blocks, _negatives(negatives, low, high),
                            "anchor_id long, positive_score long, other_id long, score long"),
                    ["anchor_id", "positive_score"], negatives)
    return (best.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(found, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
