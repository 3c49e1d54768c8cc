"""Near copies of documents: an LSH forest finds candidates, full shingle sets decide.

Texts are lower-cased (A-Z) and compared by their sets of distinct word shingles;
two documents are linked when ``100 * intersection >= 80 * union``.  Documents with
equal sets form one class, represented by its smallest doc_id, so a group of copies
costs one entry.  Every class has a MinHash signature, read in TREES different orders
of DEPTH values.  Sorting an order brings the longest common prefixes together; each
class is compared with its next REACH neighbours for as long as they share at least
SHALLOW values; of those that share the whole order, the nearest comes first.  A small sketch of both
sets rules out most pairs that can't be linked before any set is fetched.  That links
most copies.  Regions (classes that share SHALLOW values of an order) in which it left pairs
out are then searched in full, except for pairs that are already connected.  A pair of
similarity 0.8 shares a region in at least one of the orders with probability 0.999997.

Rows without words are linked with nothing.  Rows that repeat a doc_id count as one
document, and a row without doc_id stays on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.components import components
from propflow.llm.tables import stored
from propflow.llm.textcodes import shingle_set, word_codes

TREES, DEPTH, SHALLOW = 24, 8, 4
REACH = 16
CROWD = 1 << 20  # shingles, with ROW_COST more per document, on each side of a full comparison
ROW_COST = 500
_COMMON = 32  # shingles that more rows hold are counted by matrix products
LIKELY = 0.6  # estimated similarity below which a pair is not fetched: 4.5 standard errors under 0.8
_HASHES = TREES * DEPTH
_BIT_BYTES, _PARITY_BYTES = _HASHES // 8, 32
_ORDER_BYTES, _SKETCH_BYTES = 2 * DEPTH, _BIT_BYTES + _PARITY_BYTES + 4
_REGION_BYTES = 1 + 2 * SHALLOW
_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint16)


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values cut to 16 bits in the forest's orders, then a sketch of the whole set.

    The sketch has one more bit of each value, whether 256 cells hold an odd number of shingles, and the set's size.
    """
    low = np.full(_HASHES, ~np.uint64(0))
    for at in range(0, len(shingles), 1024):
        hashed = shingles[at : at + 1024, None] * _FACTORS
        low = np.minimum(low, hashed.min(0))
    # The minimum itself is small, so its top bits are nearly constant: spread it again.
    spread = (low * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
    odd = np.bincount(shingles >> np.uint64(56), minlength=8 * _PARITY_BYTES) & 1
    return (spread.astype(">u2").tobytes() + np.packbits((spread >> np.uint64(16)) & np.uint64(1)).tobytes()
            + np.packbits(odd.astype(bool)).tobytes() + len(shingles).to_bytes(4, "big"))


def _possible(one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these sketches can be linked: each cell that is odd in one only holds a differing shingle."""
    parity = slice(_BIT_BYTES, _BIT_BYTES + _PARITY_BYTES)
    sizes = sum(np.ascontiguousarray(s[:, parity.stop :]).view(">u4")[:, 0].astype(np.int64) for s in (one, two))
    return (100 + percent) * _ONES[one[:, parity] ^ two[:, parity]].sum(1, dtype=np.int64) <= (100 - percent) * sizes


def _profiles(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_set(word_codes(text), size)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])

    return task


def _neighbours(percent: int):
    """Pairs of neighbours in sorted (place, doc_id) rows, and the regions where pairs were left out.

    Each batch overlaps the one before.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id").to_numpy()
            width = 1 + _ORDER_BYTES + _SKETCH_BYTES
            rows = np.frombuffer(b"".join(batch.column("place").to_pylist()), np.uint8).reshape(-1, width)
            old = 0
            if held is not None:
                old, ids, rows = len(held[0]), np.concatenate([held[0], ids]), np.concatenate([held[1], rows])
            orders, sketches = np.ascontiguousarray(rows[:, : 1 + _ORDER_BYTES]), rows[:, 1 + _ORDER_BYTES :]
            open_ = np.arange(len(ids))
            met = np.zeros(len(ids), bool)  # whether a neighbour that shares the whole order was found
            found, crowded = [], np.zeros(len(ids), bool)
            for step in range(1, REACH + 1):
                open_ = open_[open_ + step < len(ids)]
                after = open_ + step
                near = (orders[open_, :_REGION_BYTES] == orders[after, :_REGION_BYTES]).all(1)
                open_, after = open_[near], after[near]
                if not len(open_):
                    break
                whole = (orders[open_] == orders[after]).all(1)
                passed = whole & met[open_]
                crowded[open_[passed]] = True
                new = (after >= old) & ~passed
                met[open_] |= whole
                left, right = open_[new], after[new]
                one, two = sketches[left], sketches[right]
                differing = _ONES[one[:, :_BIT_BYTES] ^ two[:, :_BIT_BYTES]].sum(1)
                alike = 1 - 2 * differing / _HASHES
                good = (alike >= LIKELY) & (ids[left] != ids[right]) & _possible(one, two, percent)
                found.append((np.minimum(ids[left], ids[right])[good], np.maximum(ids[left], ids[right])[good], alike[good]))
            crowded[open_] = True
            held = ids[-REACH:], rows[-REACH:]
            if found:
                a, b, alike = map(np.concatenate, zip(*found))
                regions = sorted({row.tobytes() for row in orders[crowded, :_REGION_BYTES]})
                none = pa.nulls(len(regions), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([pa.array(a), none]), pa.concat_arrays([pa.array(b), none]),
                     pa.concat_arrays([pa.array(alike), pa.nulls(len(regions), pa.float64())]),
                     pa.concat_arrays([pa.nulls(len(a), pa.binary()), pa.array(regions, pa.binary())])],
                    ["a", "b", "alike", "region"])

    return task


def _shingle_arrays(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(word_codes(t), size).view(np.int64) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])

    return task


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two"))
    common = F.size(F.array_intersect("one", "two"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .withColumn("common", common)
            .filter(100 * F.col("common") >= percent * (F.size("one") + F.size("two") - F.col("common")))
            .select("a", "b"))


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs whose documents ``links`` don't connect, with both components (low, high)."""
    roots = components(links)
    one, two = F.coalesce("root_a", "a"), F.coalesce("root_b", "b")
    return (pairs.select("a", "b", "alike")
            .join(roots.select(F.col("node").alias("a"), F.col("component").alias("root_a")), "a", "left")
            .join(roots.select(F.col("node").alias("b"), F.col("component").alias("root_b")), "b", "left")
            .filter(one != two).select("a", "b", "alike", F.least(one, two).alias("low"), F.greatest(one, two).alias("high")))


def _common_shingles(sets: pa.ListArray, left: np.ndarray) -> np.ndarray:
    """How many shingles each set of the left side shares with each one of the right side."""
    sizes = sets.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(sets)), sizes)
    _, kind, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
    common = np.zeros((left.sum(), (~left).sum()), np.float32)

    rare = np.flatnonzero((times[kind] > 1) & (times[kind] <= _COMMON))
    rare = rare[np.argsort(kind[rare], kind="stable")]
    for step in range(1, _COMMON):
        one, two = rare[:-step], rare[step:]
        same = (kind[one] == kind[two]) & (left[row[one]] != left[row[two]])
        one, two = row[one[same]], row[two[same]]
        np.add.at(common, (place[np.where(left[one], one, two)], place[np.where(left[one], two, one)]), 1)

    number = np.cumsum(times > _COMMON) - 1
    often = np.flatnonzero(times[kind] > _COMMON)
    often = often[np.argsort(kind[often], kind="stable")]
    column = number[kind[often]]
    for at in range(0, number[-1] + 1 if len(number) else 0, 2048):
        part = slice(*np.searchsorted(column, [at, at + 2048]))
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[often[part]], column[part] - at] = 1
        common += held[left] @ held[~left].T
    return common


def _crowd_links(percent: int):
    """Links that connect all similar documents of the two sides of a table, at most one per row."""
    def task(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, left = table.column("doc_id").to_numpy(), table.column("left").to_numpy()
        sets = table.column("shingles").combine_chunks()
        sets = sets.chunk(0) if isinstance(sets, pa.ChunkedArray) else sets
        sizes = sets.value_lengths().to_numpy()
        common = _common_shingles(sets, left).astype(np.int64)
        one, two = np.nonzero(100 * common >= percent * (sizes[left][:, None] + sizes[~left] - common))
        one, two = np.flatnonzero(left)[one], np.flatnonzero(~left)[two]
        lowest, before = ids.copy(), None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            np.minimum.at(lowest, one, lowest[two])
            np.minimum.at(lowest, two, lowest[one])
        linked = lowest != ids
        return pa.table({"a": lowest[linked], "b": ids[linked]})

    return task


def _search_crowds(docs: DataFrame, classes: DataFrame, regions: DataFrame, links: DataFrame,
                   size: int, percent: int) -> DataFrame | None:
    """Links between all similar classes of the regions that ``links`` leave unconnected.

    Every class outside a region's largest component meets all of the region.  Both sides
    are dealt out to parts of about CROWD shingles, so a large region takes many tasks.
    """
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    region = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")),
                      F.expr(f"substring(signature, tree * {_ORDER_BYTES} + 1, {_REGION_BYTES - 1})"))
    members = stored(classes.select("doc_id", "n_shingles", "signature", trees)
                     .select("doc_id", (F.col("n_shingles") + ROW_COST).alias("cost"), region.alias("region"))
                     .join(regions, "region", "left_semi")
                     .join(components(links), F.col("doc_id") == F.col("node"), "left")
                     .select("region", "doc_id", "cost", F.coalesce("component", "doc_id").alias("root")), "members")
    crowds = stored(members.groupBy("region", "root").agg(F.sum("cost").alias("cost"))
                    .groupBy("region").agg(F.max(F.struct("cost", "root")).alias("main"), F.sum("cost").alias("cost"))
                    .filter(F.col("cost") > F.col("main.cost"))
                    .select("region", F.col("main.root").alias("main"), F.ceil(F.col("cost") / CROWD).alias("parts"),
                            F.ceil((F.col("cost") - F.col("main.cost")) / CROWD).alias("other_parts")), "crowds")
    if crowds.isEmpty():
        return None
    members = members.join(crowds, "region")

    def side(rows: DataFrame, left: bool, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(own)
        return rows.select("region", "doc_id", F.lit(left).alias("left"), part,
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    sides = side(members.filter("root <> main"), True, "other_parts", "parts").unionByName(
        side(members, False, "parts", "other_parts"))
    sets = (docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
            .mapInArrow(_shingle_arrays(size), "doc_id long, shingles array<long>"))
    return (sides.join(sets, "doc_id").groupBy("region", "parts", "other_parts")
            .applyInArrow(_crowd_links(percent), "a long, b long"))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links, itself included.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(docs.mapInArrow(_profiles(shingle_words),
                                      "doc_id long, n_shingles long, set_key binary, signature binary"), "profiles")
    classes = stored(profiles.filter("doc_id is not null and set_key is not null").groupBy("set_key")
                     .agg(F.min(F.struct("doc_id", "signature", "n_shingles")).alias("first"))
                     .select("set_key", "first.*"), "classes")

    orders = classes.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    place = F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")),
                     F.expr(f"substring(signature, tree * {_ORDER_BYTES} + 1, {_ORDER_BYTES})"),
                     F.expr(f"substring(signature, {2 * _HASHES + 1}, {_SKETCH_BYTES})"))
    found = stored(orders.select(place.alias("place"), "doc_id").repartitionByRange("place", "doc_id")
                   .sortWithinPartitions("place", "doc_id")
                   .mapInArrow(_neighbours(percent), "a long, b long, alike double, region binary")
                   .groupBy("a", "b", "region").agg(F.max("alike").alias("alike")), "pairs")
    pairs = found.filter("region is null").drop("region")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.join(wanted, "doc_id", "left_semi")
                  .mapInArrow(_shingle_arrays(shingle_words), "doc_id long, shingles array<long>"), "sets")
    # The likeliest partner of each document comes first, then the likeliest pair between any two
    # components, then all pairs that still lie in different ones.
    likeliest = pairs.groupBy("b").agg(F.max(F.struct("alike", "a")).alias("best")).select("best.a", "b")
    links = stored(_confirmed(likeliest, sets, percent), "links")
    apart = stored(_apart(pairs, links), "apart")
    bridges = stored(apart.groupBy("low", "high").agg(F.max(F.struct("alike", "a", "b")).alias("best")).select("best.a", "best.b"),
                     "bridges")
    links = stored(links.unionByName(_confirmed(bridges, sets, percent)), "links")
    apart = _apart(apart.join(bridges, ["a", "b"], "left_anti"), links)
    links = stored(links.unionByName(_confirmed(apart, sets, percent)), "links")
    crowded = _search_crowds(docs, classes, found.filter("region is not null").select("region"), links,
                             shingle_words, percent)
    if crowded is not None:
        links = links.unionByName(crowded)
    # Documents of one doc_id that lie in several classes tie those classes together.
    members = (profiles.filter("doc_id is not null").join(classes.select("set_key", F.col("doc_id").alias("first_id")), "set_key"))
    links = links.unionByName(members.filter("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    roots = components(links)
    component = F.coalesce("component", "doc_id")
    return (profiles.join(roots, profiles["doc_id"] == roots["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay, one document of each component, with all their columns."""
    dropped = near_copies(docs, shingle_words, percent).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
