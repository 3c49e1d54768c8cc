"""Passages of evaluation items inside documents, found by SimHash windows.

Texts are compared word by word after A-Z are lower-cased.  Windows of a document have
the size of an item.  Only a window that shares a shingle with some item, in the same
place, can be similar to one, so windows are laid where such a shingle stands.  Each
window and each item gets a 64-bit SimHash of its shingles.  Fingerprints are cut into
RADIUS + 1 blocks: two that differ in at most RADIUS bits agree in at least one whole
block, so a join on blocks meets every pair within the radius.  The pairs are then
decided by the weighted Jaccard similarity of their shingles (a shingle weighs as often
as it occurs).

At a similarity of 0.8 two fingerprints differ in about 10 bits; RADIUS is more than
three standard deviations above that, and equal passages always have distance 0.
Everything is a column expression: no Python runs on executors.

An item or window of fewer than SHINGLE words is one shingle.  Null and blank texts
hold nothing.  A window that the end of a document cuts short keeps the words it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.llm.tables import stored

SHINGLE = 5
RADIUS = 19
_BLOCKS = RADIUS + 1


def _words(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", "abcdefghijklmnopqrstuvwxyz     ")
    return F.filter(F.split(lower, " "), lambda w: w != "")


def _shingle_at(words: Column, at: Column) -> Column:
    """The code of the SHINGLE words from index ``at`` (0-based), or of all there are."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE)])


def _shingles(words: Column) -> Column:
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda at: _shingle_at(words, at))


def _fingerprint(shingles: Column) -> Column:
    """SimHash as an array of 64 bits: the majority of each bit over all shingles."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda total, s: total + F.getbit(s, bit).cast("int"))
        return (2 * ones > F.size(shingles)).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(63)), majority)


def _blocks(bits: Column) -> Column:
    """(block number, its bits) for every block of a fingerprint."""
    def block(k: Column) -> Column:
        start = F.floor(k * 64 / _BLOCKS).cast("int")
        end = F.floor((k + 1) * 64 / _BLOCKS).cast("int")
        return F.struct(k.alias("block"), F.array_join(F.slice(bits, start + 1, end - start), "").alias("value"))

    return F.transform(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)), block)


def _weighted_similarity(one: Column, two: Column) -> Column:
    """Sum of the smaller weights over the sum of the larger ones."""
    def times(shingles: Column, s: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == s))

    common = F.aggregate(F.array_intersect(one, two), F.lit(0),
                         lambda total, s: total + F.least(times(one, s), times(two, s)))
    return common / (F.size(one) + F.size(two) - common)


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, position, similarity): items that documents hold.

    One row per document and item, with its most similar window; ``position`` is the
    index of the window's first word.
    """
    items = (items.select("item_id", _words(F.col("text")).alias("item_words")).filter(F.size("item_words") > 0)
             .select("item_id", F.size("item_words").alias("length"), _shingles(F.col("item_words")).alias("item_shingles")))
    anchors = (items.select("length", F.posexplode("item_shingles").alias("offset", "shingle")).distinct())

    words = docs.filter("text is not null").select("doc_id", _words(F.col("text")).alias("words"))
    last = F.greatest(F.size("words") - SHINGLE, F.lit(0))
    places = words.filter(F.size("words") > 0).select("doc_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    end = F.col("at") - F.col("offset") + F.col("length")
    windows = (places.withColumn("shingle", _shingle_at(F.col("words"), F.col("at"))).join(anchors, "shingle")
               .select("doc_id", "length", start.alias("position"),
                       F.slice("words", start + 1, end - start).alias("window")).distinct())
    # Written once: the fingerprint is used for the blocks and for the distance.
    windows = stored(windows.withColumn("shingles", _shingles(F.col("window"))).drop("window")
                     .withColumn("bits", _fingerprint(F.col("shingles"))), "windows")
    prints = items.withColumn("item_bits", _fingerprint(F.col("item_shingles")))

    pairs = (windows.withColumn("part", F.explode(_blocks(F.col("bits"))))
             .join(prints.withColumn("part", F.explode(_blocks(F.col("item_bits")))), ["length", "part"]))
    distance = F.aggregate(F.zip_with("bits", "item_bits", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    return (pairs.filter(distance <= RADIUS)
            .withColumn("similarity", _weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("position")).alias("low"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.low")).alias("position"), "best.similarity"))


def drop_leaked(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leaked = benchmark_leaks(docs, items, similarity).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
