"""Language identification by compression.

Each language has a zstandard raw-content dictionary made of sample texts.  A text
belongs to the language whose dictionary compresses it best; when the runner-up is
nearly as good, the answer is marked as uncertain.

Only letters count: A-Z are lower-cased and runs of other ASCII characters become one
space.  Texts are read whole, in pieces of PIECE bytes, each compressed on its own: a
long text would otherwise become its own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.textcodes import LOWER

SAMPLES = 60  # samples of full length that fill a language's dictionary
SAMPLE_CHARS = 500
PIECE = 2048
NARROW = 0.005  # least share by which the best dictionary must beat the next
UNKNOWN = "und"
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in LOWER)
# Matches of four bytes count, so that word endings do; a greedy search would miss them.
_SETTINGS = dict(strategy=zstandard.STRATEGY_LAZY, min_match=4, window_log=18, chain_log=14, hash_log=14,
                 search_log=3, target_length=32, write_content_size=False, write_dict_id=False)
# A short text alone would be stored as it is, with equal sizes for every language.
_PADDING = b" " * 200


def letters_only(text: bytes) -> bytes:
    return b" ".join(text.translate(_LETTERS).split())


def _first_samples(chars: int):
    """Of each language, the distinct samples with the smallest places that hold ``chars`` characters."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, dict[int, str]] = {}
        last: dict[str, int] = {}  # the largest place still needed, where a language has enough
        for batch in batches:
            for lang, place, sample in zip(*(batch.column(k).to_pylist() for k in ("lang", "place", "sample"))):
                if lang not in last or place < last[lang]:
                    kept.setdefault(lang, {})[place] = sample
            for lang, own in kept.items():
                places = sorted(own)
                ends = np.cumsum([len(own[p]) for p in places])
                needed = int(np.searchsorted(ends, chars)) + 1
                if needed <= len(places):
                    last[lang] = places[needed - 1]
                    kept[lang] = {p: own[p] for p in places[:needed]}
        rows = [(lang, place, sample) for lang, own in kept.items() for place, sample in own.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "place", "sample"])

    return task


def learn_dictionaries(labelled: DataFrame, samples: int = SAMPLES) -> dict[str, bytes]:
    """A dictionary per language, from ``samples * SAMPLE_CHARS`` characters of its (text, lang).

    Each text gives up to SAMPLE_CHARS characters from anywhere in it; texts of any length
    count, so a language of short ones has more of them in its dictionary.  The texts with
    the smallest hashes are taken, whatever the order of rows; equal samples count once.
    At most one sample per language more than the dictionary needs reaches the driver.
    """
    text, letter = F.trim("text"), r"\p{L}"
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    part = F.substr(text, start.cast("int"), F.lit(SAMPLE_CHARS))
    # A part without letters teaches nothing: then the sample starts at the first letter.
    sample = F.when(part.rlike(letter), part).otherwise(
        F.regexp_extract("text", f"(?s){letter}.{{0,{SAMPLE_CHARS - 1}}}", 0))
    first, schema = _first_samples(samples * SAMPLE_CHARS), "lang string, place long, sample string"
    # Each task passes on only what a dictionary could need.
    found = (labelled.filter("lang is not null and text is not null").select("lang", sample.alias("sample"))
             .filter("sample <> ''").select("lang", F.xxhash64("sample").alias("place"), "sample")
             .mapInArrow(first, schema).repartition("lang").mapInArrow(first, schema).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(found):
        texts.setdefault(row["lang"], []).append(row["sample"])
    return {lang: letters_only(" ".join(t).encode()) for lang, t in texts.items()}


def _classifier(dictionaries: dict[str, bytes]):
    languages = sorted(dictionaries)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang in languages:
            data = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            coders.append(zstandard.ZstdCompressor(
                dict_data=data, compression_params=zstandard.ZstdCompressionParameters(**_SETTINGS)))
        for batch in batches:
            texts = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_pylist()
            found, scores, sure = [], [], []
            for text, has_letter in zip(texts.cast(pa.binary()).to_pylist(), letters):
                if not has_letter or not coders:
                    found.append(UNKNOWN), scores.append(0.0), sure.append(False)
                    continue
                text = letters_only(text)
                pieces = [text[at : at + PIECE] for at in range(0, max(len(text), 1), PIECE)]
                pieces[-1] += _PADDING
                sizes = np.array([sum(len(coder.compress(p)) for p in pieces) for coder in coders], float)
                order = np.argsort(sizes, kind="stable")
                best = sizes[order[0]]
                margin = (sizes[order[1]] - best) / sizes[order[1]] if len(order) > 1 else 1.0
                # A likelihood per language: one bit saved per 32 bytes compressed doubles the odds.
                odds = np.exp2((best - sizes) * 256 / max(best, 32.0))
                found.append(languages[order[0]]), scores.append(float(1 / odds.sum())), sure.append(margin >= NARROW)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(batch.num_columns)), pa.array(found, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "sure"])

    return task


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and sure.

    ``sure`` is false where margins are narrow.  A text that is null or has no letter is
    ``und`` with score 0.  Earlier columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "sure")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "lang_pred string, score double, sure boolean"])
    return docs.mapInArrow(_classifier(dictionaries), schema)
