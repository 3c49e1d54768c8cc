"""Exact copies of documents, found by content-defined chunk recipes.

A text is cut where its own content says so, which gives equal texts equal
chunks.  Each chunk gets a short identifier; the chunks themselves meet once,
in a distributed aggregation that proves no identifier stands for two different
chunks.  Documents are then compared by their ordered identifier lists alone,
so long texts do not travel again.

Blanks (space and ``\\t \\n \\v \\f \\r``) don't count: texts are equal when they are
identical without them.  Of equal texts the row with the most code points in its
original text stays, then the smallest ``doc_id`` (a null one last), then any one
of fully repeated rows.  A null text counts as empty, and all empty texts are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propflow.llm.tables import stored
from propflow.llm.textcodes import BLANKS

MEAN_BITS = 11  # a cut every 2,048 bytes on average
SMALLEST, LARGEST = 256, 1 << 15
_STEP = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> Iterator[bytes]:
    """Cut ``data`` after every 8-byte window whose hash starts with MEAN_BITS zeros.

    Chunks have SMALLEST to LARGEST bytes; the last one may be shorter.
    """
    start = 0
    for at in range(0, max(len(data) - 7, 0), _STEP):
        count = min(_STEP, len(data) - 7 - at)
        windows = np.ndarray(count, "<u8", data, at, (1,))
        hits = np.flatnonzero((windows * _MULTIPLIER) >> np.uint64(64 - MEAN_BITS) == 0)
        for cut in (hits + (at + 8)).tolist():
            while cut - start > LARGEST:
                yield data[start : start + LARGEST]
                start += LARGEST
            if cut - start >= SMALLEST:
                yield data[start:cut]
                start = cut
    while start < len(data):
        yield data[start : start + LARGEST]
        start += LARGEST


def _without_blanks(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.binary()).to_pylist():
        yield (text or b"").translate(None, BLANKS)


def _recipes(id_bytes: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, recipes = [], []
            for data in _without_blanks(batch.column("text")):
                digests.append(hashlib.sha256(data).hexdigest())
                recipes.append(b"".join(xxhash.xxh3_128_digest(c)[:id_bytes] for c in chunks(data)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_points"), pa.array(digests, pa.string()),
                 pa.array(recipes, pa.binary())], ["doc_id", "n_points", "text_sha256", "recipe"])

    return task


def _chunk_rows(id_bytes: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for data in _without_blanks(batch.column("text")) for c in chunks(data)}
            contents = list(found)
            ids = [xxhash.xxh3_128_digest(c)[:id_bytes] for c in contents]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(contents, pa.binary())],
                                             ["chunk_id", "content"])

    return task


def _identifiers_hold(docs: DataFrame, id_bytes: int) -> bool:
    """Whether every identifier of ``id_bytes`` bytes stands for one chunk only."""
    distinct = (docs.select("text").mapInArrow(_chunk_rows(id_bytes), "chunk_id binary, content binary")
                .groupBy("chunk_id", "content").agg(F.lit(1).alias("one")))
    clashes = distinct.groupBy("chunk_id").count().filter("count > 1")
    return clashes.limit(1).count() == 0


def mark_copies(docs: DataFrame, id_bytes: int = 8) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Identifiers start at ``id_bytes`` bytes and double until the chunks prove them
    unique.  Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without blanks).
    """
    while id_bytes < 16 and not _identifiers_hold(docs, id_bytes):
        id_bytes *= 2
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points"),
                       "text")
    recipes = stored(
        rows.mapInArrow(_recipes(id_bytes), "doc_id long, n_points long, text_sha256 string, recipe binary")
        .withColumn("row_no", F.monotonically_increasing_id()), "recipes")
    rank = F.struct("n_points", (-F.col("doc_id")).alias("low_id"), (-F.col("row_no")).alias("low_row"))
    groups = recipes.groupBy("recipe").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", (-F.col("best.low_id")).alias("keep_id"), "group_size",
        (F.col("row_no") == -F.col("best.low_row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    def row_key(doc_id, digest):
        return F.concat_ws(":", doc_id.cast("string"), digest)

    kept = mark_copies(docs).filter("kept").select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row"))
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), BLANKS.decode(), ""), 256)
    # Rows that repeat both doc_id and text share a key; one of them stays.
    same_row = Window.partitionBy("_row").orderBy(F.length("text").desc_nulls_last())
    return (docs.withColumn("_row", row_key(F.col("doc_id"), digest)).join(kept, "_row", "left_semi")
            .withColumn("_place", F.row_number().over(same_row)).filter("_place = 1").drop("_row", "_place"))
