"""How far the word use of each source lies from the other sources of its language.

Terms are runs of ASCII letters and characters outside ASCII, with A-Z lower-cased.  A language
keeps the terms that at least ``least_documents`` of its documents hold.  A group of documents
(language and source) gives a kept term that occurs ``count`` times in it the chance
``1 + floor(10**9 * (count + 2) / (total + 2 * kept))``; two chances p and q diverge by
``floor((p - q)**2 / (p + q))``.  All of it is whole-number arithmetic.

For the terms that set a group apart, no chance is needed to drop most of them: the divergence
of a term grows with its count in the group and falls with its count in the language.  A term
with k others ahead of it in both (and in UTF-8 order, which breaks ties) can't be among the
first k.  Partitions keep only their skyband, the terms with fewer than k such others; skybands
are merged, and what is left is ranked exactly.

Every row is a document, repeated rows too.  A null text, language or source counts as empty.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.llm.tables import stored

SCALE = 1_000_000_000
TILE = 256  # sources of one language that a task compares with as many others
SLICE = 1 << 20  # rows of term counts for one task, about
_HELD = 1 << 19  # terms counted in memory before they are passed on
_LONG = 1 << 24  # bytes of text cut into terms at once
_MERGES = 64
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size."""
    at = 0
    while at < len(text):
        part = text[at : at + _LONG].translate(_LETTERS)
        if at + _LONG < len(text):
            part = part[: part.rfind(b" ") + 1] or text[at:].translate(_LETTERS)
        yield part.split()
        at += len(part)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source; a null term marks the group itself."""
    times, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in times.items():
            names = [None, *found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names, pa.binary()),
                 pa.array([0, *found.values()], pa.int64()),
                 pa.array([0, *map(documents[lang, source].__getitem__, found)], pa.int64())],
                ["lang", "source", "term", "times", "documents"])

    for batch in batches:
        columns = (batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                   batch.column("text").cast(pa.binary()).to_pylist())
        for lang, source, text in zip(*columns):
            group, seen = times[lang, source], set()
            before = len(group)
            for part in terms(text):
                group.update(part)
                seen.update(part)
            documents[lang, source].update(seen)
            held += len(group) - before
            if held > _HELD:
                yield from counted()
                times.clear(), documents.clear()
                held = 0
    yield from counted()


def _chance(count: str, total: str, kept: str) -> Column:
    scaled = f"cast({SCALE} as decimal(10, 0)) * (cast({count} as decimal(20, 0)) + 2)"
    return F.expr(f"if({kept} = 0, 0, 1 + ({scaled}) div (cast({total} as decimal(20, 0)) + 2 * {kept}))")


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // np.maximum(p + q, 1)


def _compare_sources(table: pa.Table) -> pa.Table:
    """Divergences between two tiles of sources, summed over the terms of one slice.

    A row with a term holds its chance in a source.  A row without one names a source and the
    chance of terms that it doesn't hold; the first slice adds those for all kept terms at once.
    """
    lang, low, high = (table[c][0].as_py() for c in ("lang", "tile", "other_tile"))
    named = table.filter(pc.is_null(table["term"]))
    names = named["source"].to_pylist()
    tiles, absent, kept = (named[c].to_numpy() for c in ("own_tile", "chance", "kept"))
    left, right = np.flatnonzero(tiles == low), np.flatnonzero(tiles == high)
    without = _divergence(absent[left][:, None], absent[right])
    sums = without * kept.max()

    held = table.filter(pc.is_valid(table["term"])).combine_chunks()
    term = held["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, chance = term[order], held["chance"].to_numpy()[order]
    source = pc.index_in(held["source"], pa.array(names, pa.string())).to_numpy()[order]
    count = term[-1] + 1 if len(term) else 0
    step = max(1, (1 << 20) // len(names))
    for at in range(0, count, step):
        part = slice(*np.searchsorted(term, [at, at + step]))
        chances = np.tile(absent, (min(step, count - at), 1))
        chances[term[part] - at, source[part]] = chance[part]
        for row, place in enumerate(left):
            sums[row] += _divergence(chances[:, place, None], chances[:, right]).sum(0) - len(chances) * without[row]

    one, two = (places.ravel() for places in np.meshgrid(left, right, indexing="ij"))
    value = sums.ravel()
    if low != high:
        one, two, value = np.concatenate([one, two]), np.concatenate([two, one]), np.tile(value, 2)
    one, two, value = (places[one != two] for places in (one, two, value))
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array([names[i] for i in one], pa.string()),
                     "item": pa.array([names[i] for i in two], pa.string()), "value": pa.array(value, pa.int64())})


def source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (each other source of the language) and value, the summed divergence."""
    groups = groups.join(groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"),
                                                    F.ceil((F.max("present") + 1) / SLICE).alias("slices")), "lang")
    held = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "tiles", "term", _chance("times", "total", "kept").alias("chance"), F.lit(0).cast("long").alias("kept"),
        F.pmod(F.xxhash64("term"), "slices").alias("slice"))
    named = groups.select(
        "lang", "source", "tiles", F.lit(None).cast("binary").alias("term"), _chance("0", "total", "kept").alias("chance"),
        "kept", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    named = named.withColumn("kept", F.when(F.col("slice") == 0, F.col("kept")).otherwise(0))
    rows = (held.unionByName(named).withColumn("own_tile", F.pmod(F.xxhash64("source"), "tiles"))
            .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .withColumn("tile", F.least("own_tile", "met")).withColumn("other_tile", F.greatest("own_tile", "met")))
    return (rows.groupBy("lang", "tile", "other_tile", "slice")
            .applyInArrow(_compare_sources, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def skyband(count: np.ndarray, common: np.ndarray, limit: int) -> np.ndarray:
    """Places of the terms that fewer than ``limit`` others dominate.

    Terms come in UTF-8 order; one dominates another with a ``count`` as high, a ``common`` as
    low, and an earlier place.
    """
    order = np.lexsort((common, -count))
    kept = np.empty(0, np.int64)
    for at in range(0, len(order), 512):
        part = order[at : at + 512]
        ahead = (common[kept] <= common[part][:, None]) & (kept < part[:, None])
        part = part[ahead.sum(1) < limit]
        # Only terms ahead in the order can dominate, and those already dropped are not needed to tell.
        ahead = (common[kept] <= common[part][:, None]) & (kept < part[:, None])
        among = (common[part] <= common[part][:, None]) & (part < part[:, None]) & np.tri(len(part), k=-1, dtype=bool)
        kept = np.concatenate([kept, part[ahead.sum(1) + among.sum(1) < limit]])
    return kept


def _keep_skybands(limit: int):
    def kept(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])
        groups = pa.chunked_array(table["lang"]).dictionary_encode().combine_chunks().indices.to_numpy().astype(np.int64)
        sources = table["source"].dictionary_encode().combine_chunks().indices.to_numpy()
        borders = np.flatnonzero(np.diff(groups) | np.diff(sources)) + 1
        count, common = table["times"].to_numpy(), table["common"].to_numpy()
        places = [start + skyband(count[start:end], common[start:end], limit)
                  for start, end in zip([0, *borders], [*borders, len(table)])]
        return table.take(np.concatenate(places)) if len(table) else table

    return kept


def _partition_skybands(limit: int):
    keep = _keep_skybands(limit)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = [], SLICE
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= least:
                held = keep(pa.Table.from_batches(held)).combine_chunks().to_batches()
                least = max(SLICE, 2 * sum(map(len, held)))
        if held:
            yield from keep(pa.Table.from_batches(held)).to_batches()

    return task


def telling_terms(counts: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """lang, source, item and value of the terms more likely in a group than in its language, first ``ranks``."""
    columns = ["lang", "source", "term", "times", "common"]
    schema = "lang string, source string, term binary, times long, common long"
    bands = (counts.select(columns).mapInArrow(_partition_skybands(ranks), schema)
             .withColumn("merge", F.spark_partition_id() % _MERGES)
             .groupBy("lang", "source", "merge")
             .applyInArrow(lambda table: _keep_skybands(ranks)(table.select(columns)), schema))
    chances = (bands.join(groups.select("lang", "source", "total", "kept", "common_total"), ["lang", "source"])
               .select("lang", "source", F.col("term").cast("string").alias("item"),
                       _chance("times", "total", "kept").alias("p"), _chance("common", "common_total", "kept").alias("q"))
               .filter("p > q"))
    return chances.select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, ranks: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` ranks all other sources of the language by their divergence from the source;
    part ``term`` the first ``ranks`` terms that the source uses more than the language does.
    """
    clean = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = stored(clean.mapInArrow(_term_counts, "lang string, source string, term binary, times long, documents long")
                   .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")),
                   "term-counts")
    common = (found.filter("term is not null").groupBy("lang", "term")
              .agg(F.sum("times").alias("common"), F.sum("documents").alias("documents"))
              .filter(F.col("documents") >= least_documents).drop("documents"))
    counts = stored(found.drop("documents").join(common, ["lang", "term"]), "kept-terms")
    langs = (counts.groupBy("lang", "term").agg(F.first("common").alias("common"), F.count(F.lit(1)).alias("present"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("common").alias("common_total"),
                                  F.sum("present").alias("present")))
    groups = stored(found.filter("term is null").select("lang", "source")
                    .join(counts.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "sources")
    both = source_pairs(counts, groups).withColumn("part", F.lit("pair")).unionByName(
        telling_terms(counts, groups, ranks).withColumn("part", F.lit("term")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (both.withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= ranks))
            .select("lang", "source", "part", "item", "value", "rank"))
