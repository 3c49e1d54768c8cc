"""Language-model scores of whole texts.

A text is a row of words (A-Z lower-cased) and one end.  The model mixes three views of a
word: how often it follows the word before it, how often the training texts use it, and how
its letters follow each other.  Two n-gram tries hold the first and the last.  Each view keeps
back a part of its counts for the next one, so frequent words keep their share and new ones
get a chance.  Texts repeat themselves, so a word also gets likelier each time it occurs:
words are drawn from an urn that holds MEMORY balls in the model's shares and gains one ball
of each word drawn.

The vocabulary and the pairs of words stay distributed and grow with the corpus.  The scores of
the FREQUENT most used words go to every task.  Any other word makes up less than 1/FREQUENT of
all tokens, so no key of the join that scores these holds many rows.  Likewise, the PAIRS most
used pairs of frequent words go to every task.  Every other pair, however rare, is counted
where its uses meet: what the frequent pairs leave of a context is shared out by these
counts, with TRUST and more for single words.  The trie of letters has at most 2**25 n-grams,
whatever the corpus.  A null text counts as empty; rows that repeat a doc_id count as one
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.llm.ngram_trie import ORDER, SYMBOL_BITS, NgramTrie, build_trie
from propflow.llm.tables import shared_file, stored
from propflow.llm.textcodes import LOWER, mix, word_codes
from propflow.llm.word_pairs import WordPairs, build_pairs

WORD_BITS = 17
FREQUENT = 1 << WORD_BITS
PAIRS = 1 << 22
MEMORY = 1000.0
TRUST = 20.0  # uses that single words count for after a word, next to those of its pairs
TRUST_SHARE = 3.0  # and, after a frequent word, for each use of its rarer pairs
DISCOUNT = 0.5
_HELD = 1 << 21  # words or n-grams that a task gathers before it passes them on
_SCORED = 1 << 19  # words whose texts a task scores at once
# Many rows travel, so they are narrow.  Only a text's own row has totals.  A use of a word or pair has marks:
# three flags, how often the text had the word before (30 bits) and the word's place in it.
_POSTINGS = ("context long, code long, lower float, marks long, doc_id long, "
             "totals struct<n_tokens: long, n_known: long, base: double, score: double>")
_IS_WORD, _TRAIN, _FOLLOWED = 1, 2, 4
_BEFORE, _PLACE = 3, 33  # where these begin in the marks
# Symbols: 0 ends a word, 1-26 are letters, then digits, three kinds of marks and two of UTF-8 bytes.
_SYMBOL = np.array([0 if b == 32 else b - 96 if 97 <= b <= 122 else 27 if 48 <= b <= 57 else 28 if b in b".,;:!?"
                    else 31 if b >= 192 else 30 if b >= 128 else 29 for b in range(256)], np.int64)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the times that training texts use it, summed over many texts."""
    codes, trained, words, count = [], [], [], 0

    def gathered():
        all_codes = np.concatenate(codes)
        unique, kind = np.unique(all_codes, return_inverse=True)
        place = np.empty(len(unique), np.int64)  # of any of a word's uses
        place[kind] = np.arange(len(all_codes))
        times = np.bincount(kind, np.concatenate(trained), len(unique)).astype(np.int64)
        flat = [w for own in words for w in own]
        return pa.RecordBatch.from_arrays(
            [pa.array(unique.view(np.int64)), pa.array([flat[k] for k in place.tolist()], pa.binary()), pa.array(times)],
            ["code", "word", "times"])

    for batch in batches:
        for text, train in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("train").to_pylist()):
            own = word_codes(text)
            if len(own):
                codes.append(own)
                trained.append(np.full(len(own), float(train)))
                words.append(text.translate(LOWER).split())
                count += len(own)
            if count >= _HELD:
                yield gathered()
                codes, trained, words, count = [], [], [], 0
    if count:
        yield gathered()


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram of every letter and word end, the letters themselves, and each word's number."""
    gap = b" " * (ORDER - 1)
    data = np.frombuffer(gap + gap.join(words) + gap, np.uint8)
    symbols = _SYMBOL[data]
    codes = np.zeros(len(data), np.int64)
    for back in range(ORDER):
        codes[back:] |= symbols[: len(data) - back] << (SYMBOL_BITS * back)
    counts = (symbols > 0)
    ends = np.zeros(len(data), bool)
    ends[1:] = counts[:-1] & ~counts[1:]
    places = np.flatnonzero(counts | ends)
    number = np.cumsum(ends) - ends
    return codes[places], data[places], number[places]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, code, times): n-grams of symbols (0) and single bytes (1) of the vocabulary."""
    held, letters, size = [], np.zeros(256, np.int64), 0

    def gathered():
        codes, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.zeros(len(codes), np.int32)), pa.array(codes), pa.array(times)],
                                          ["kind", "code", "times"])

    for batch in batches:
        codes, data, _ = _spelling(batch.column("word").to_pylist())
        held.append(codes)
        letters += np.bincount(data, minlength=256)
        size += len(codes)
        if size >= _HELD:
            yield gathered()
            held, size = [], 0
    if size:
        yield gathered()
    yield pa.RecordBatch.from_arrays([pa.array(np.ones(256, np.int32)), pa.array(np.arange(256)), pa.array(letters)],
                                     ["kind", "code", "times"])


@lru_cache(maxsize=1)
def _trie(path: str) -> NgramTrie:
    return NgramTrie(path)


def _spell(file: str, letters: np.ndarray):
    """Add ``spelled``: log10 of the chance that the trie gives a word's letters."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(SparkFiles.get(file))
        for batch in batches:
            codes, data, number = _spelling(batch.column("word").to_pylist())
            distinct, where = np.unique(codes, return_inverse=True)
            sums = np.bincount(number, trie.logs(distinct)[where] + letters[data], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("code"), batch.column("times"), pa.array(sums)],
                                             ["code", "times", "spelled"])

    return task


@lru_cache(maxsize=1)
def _pairs(path: str) -> WordPairs:
    return WordPairs(path)


def _numbers(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Each word's number among the sorted codes of frequent words, or -1."""
    if not len(known):
        return np.full(len(codes), -1)
    place = np.searchsorted(known, codes)
    place[place == len(known)] = 0
    return np.where(known[place] == codes, place, -1)


def _count_pairs(frequent_words: Broadcast):
    """(pair, times): a frequent word right after another, summed over many texts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = frequent_words.value["codes"], [], 0

        def gathered():
            pairs, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])

        for batch in batches:
            texts = [word_codes(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            distinct, which = np.unique(np.concatenate(texts), return_inverse=True)
            words, end = _numbers(known, distinct)[which], 0
            for text in texts:
                own, end = words[end : end + len(text)], end + len(text)
                both = (own[:-1] >= 0) & (own[1:] >= 0)
                held.append(own[:-1][both] << WORD_BITS | own[1:][both])
                size += len(held[-1])
                if size >= _HELD:
                    yield gathered()
                    held, size = [], 0
        if size:
            yield gathered()

    return task


def _postings(frequent_words: Broadcast, pairs_file: str):
    """Per text, a row that sums up all that is known here, and one for each use of another word or pair."""
    def scored(ids: list, trained: list, texts: list[np.ndarray], table: dict, pairs: WordPairs) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        codes, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        distinct, which = np.unique(codes, return_inverse=True)
        words = _numbers(table["codes"], distinct)[which]
        # Equal words of one text side by side, in their order in the text.
        order = np.sort(which << 31 | np.arange(len(codes))) & ((1 << 31) - 1)
        begins = np.flatnonzero((np.diff(which[order], prepend=-1) != 0) | (np.diff(text[order], prepend=-1) != 0))
        before = np.empty(len(codes), np.int64)
        before[order] = np.arange(len(codes)) - np.repeat(begins, np.diff(begins, append=len(codes)))

        frequent, first = words >= 0, place == 0
        single = (table["weight"][words] + before) / (MEMORY + place)  # of frequent words only
        after = np.flatnonzero(~first[1:] & frequent[:-1]) + 1
        distinct, which = np.unique(words[after - 1] << WORD_BITS | np.maximum(words[after], 0), return_inverse=True)
        given, left = (chance[which] for chance in pairs.chances(distinct >> WORD_BITS, distinct & ((1 << WORD_BITS) - 1)))
        given[words[after] < 0] = 0
        trust = np.full(len(codes), TRUST)
        trust[after] = table["trust"][words[after - 1]]
        known = np.where(frequent & first, single, 1.0)
        known[after] = left / (table["rest"][words[after - 1]] + trust[after])
        listed = after[given > 0]
        known[listed] = given[given > 0] + known[listed] * trust[listed] * single[listed]

        unlisted = frequent & ~first
        unlisted[listed] = False
        sent = np.concatenate([np.flatnonzero(unlisted), np.flatnonzero(~frequent)])
        rare = ~frequent[sent]
        previous = np.where(first[sent], np.uint64(0), codes[sent - 1])
        # Two frequent words are known by their numbers, other pairs by a code.
        numbers = np.where(words[sent - 1] >= 0, words[sent - 1] << WORD_BITS | words[sent],
                           mix(mix(previous) + codes[sent]).view(np.int64))
        # A text's own row has a code of its own that no word is likely to share.
        keys = np.random.default_rng(len(codes)).integers(-(1 << 63), (1 << 63) - 1, len(texts))
        number = np.concatenate([np.arange(len(texts)), text[sent]])
        train = np.array(trained, bool)[text[sent]]
        followed = rare & (place[sent] + 1 < sizes[text[sent]])
        marks = train * _TRAIN | rare * (_IS_WORD | before[sent] << _BEFORE | place[sent] << _PLACE) | followed * _FOLLOWED

        def column(of_texts: np.ndarray | int, of_words: np.ndarray, kind: type) -> pa.Array:
            return pa.array(np.concatenate([np.broadcast_to(of_texts, len(texts)), of_words]).astype(kind, copy=False))

        def summed(values: np.ndarray, kind: type) -> pa.Array:
            return pa.array(np.bincount(text, values, len(texts)).astype(kind))

        totals = pa.StructArray.from_arrays(
            [pa.array(sizes), summed(frequent, np.int64), summed(table["base"][words], float), summed(np.log10(known), float)],
            ["n_tokens", "n_known", "base", "score"])
        return pa.RecordBatch.from_arrays(
            [column(0, np.where(rare, previous, np.uint64(0)).view(np.int64), np.int64),
             column(keys, np.where(rare, codes[sent].view(np.int64), numbers), np.int64),
             column(0, trust[sent] * np.where(rare, 1, single[sent]), np.float32),
             column(0, marks, np.int64), pa.array(ids, pa.int64()).take(pa.array(number)),
             pa.concat_arrays([totals, pa.nulls(len(sent), totals.type)])],
            ["context", "code", "lower", "marks", "doc_id", "totals"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pairs = frequent_words.value, _pairs(SparkFiles.get(pairs_file))
        ids, trained, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, train in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                                           batch.column("train").to_pylist()):
                ids.append(doc_id)
                trained.append(train)
                texts.append(word_codes(text))
                size += len(texts[-1])
                if size >= _SCORED:
                    yield scored(ids, trained, texts, table, pairs)
                    ids, trained, texts, size = [], [], [], 0
        if ids:
            yield scored(ids, trained, texts, table, pairs)

    return task


def _most_used(counted: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``times``, ``most`` at most; rows used equally often stay or go together."""
    used = counted.filter("times > 0")
    # Few different counts exist: n of them take n * n / 2 uses at least.
    sizes = used.groupBy("times").agg(F.count(F.lit(1)).alias("rows")).toArrow().sort_by([("times", "descending")])
    times, fits = sizes.column("times").to_numpy(), np.cumsum(sizes.column("rows").to_numpy()) <= most
    return used.filter(F.col("times") >= int(times[fits][-1])) if fits.any() else used.limit(0)


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text in ``docs``.

    The model learns from the rows where ``train`` holds.  ``base_score`` is the log10
    probability under word counts with 0.5 added to each; ``score`` is the model's.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    vocabulary = stored(docs.select("text", "train").mapInArrow(_words, "code long, word binary, times long")
                        .groupBy("code", "word").agg(F.sum("times").alias("times")), "vocabulary")
    seen = F.col("times") > 0
    totals = vocabulary.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(seen)).first()
    ends = docs.filter("train").count()
    tokens, kinds = totals[0] + ends, totals[1] + (ends > 0)
    running = max(totals[0], 1)
    new = DISCOUNT * totals[1] / running if totals[1] else 1.0

    # At most 2**25 n-grams exist, and 256 bytes.
    grams = (vocabulary.filter(seen).select("word").mapInArrow(_count_ngrams, "kind int, code long, times long")
             .groupBy("kind", "code").agg(F.sum("times").alias("times")).toArrow().sort_by("code"))
    kind, code, times = (grams.column(c).to_numpy() for c in ("kind", "code", "times"))
    if not (kind == 0).any():  # nothing to learn from: every symbol is as likely
        kind, code, times = (np.append(a, v) for a, v in ((kind, 0), (code, 0), (times, 1)))
    file = shared_file(spark, "letters.trie", build_trie(code[kind == 0], times[kind == 0].astype(float)))
    letters = np.full(256, 0.5)
    letters[code[kind == 1]] += times[kind == 1]
    letters = np.log10(letters / np.bincount(_SYMBOL, letters, 32)[_SYMBOL])
    letters[32] = 0

    spelled = F.pow(F.lit(10.0), F.greatest("spelled", F.lit(-300.0)))
    base = F.log10(F.col("times") + 0.5)
    weight = MEMORY * (F.greatest(F.col("times") - DISCOUNT, F.lit(0.0)) / running + new * spelled)
    words = stored(vocabulary.mapInArrow(_spell(file, letters), "code long, times long, spelled double")
                   .select("code", seen.cast("long").alias("word_known"), "times", base.alias("word_base"), weight.alias("weight")), "words")
    frequent = _most_used(words, FREQUENT).toArrow()
    codes = frequent.column("code").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    codes, uses = codes[order], frequent.column("times").to_numpy()[order]
    counted = stored(docs.filter("train").select("text")
                     .mapInArrow(_count_pairs(spark.sparkContext.broadcast({"codes": codes})), "pair long, times long")
                     .groupBy("pair").agg(F.sum("times").alias("times")), "word-pairs")
    pairs = _most_used(counted, PAIRS).toArrow()  # the others are counted below
    pair, times = pairs.column("pair").to_numpy(), pairs.column("times").to_numpy()
    pairs_file = shared_file(spark, "words.trie", build_pairs(pair >> WORD_BITS, pair & ((1 << WORD_BITS) - 1), times, uses))
    rest = uses - np.bincount(pair >> WORD_BITS, times, len(uses))  # uses before anything but a frequent pair's second word
    # The last entry is for words that aren't frequent.
    table = spark.sparkContext.broadcast(
        {"codes": codes, "base": np.append(frequent.column("word_base").to_numpy()[order], 0.0),
         "weight": np.append(frequent.column("weight").to_numpy()[order], 0.0),
         "rest": rest, "trust": TRUST + TRUST_SHARE * rest})

    def marked(flag: int) -> Column:
        return F.col("marks").bitwiseAND(F.lit(flag)) != 0

    # All uses of a pair meet here, next to those of its second word.
    together = F.count_if(marked(_TRAIN)).over(Window.partitionBy("code", "context"))
    rows = (docs.mapInArrow(_postings(table, pairs_file), _POSTINGS)
            .repartition("code").withColumn("together", together).join(words, "code", "left"))
    is_word, place = marked(_IS_WORD), F.shiftright("marks", _PLACE)
    before = F.shiftright("marks", _BEFORE).bitwiseAND(F.lit((1 << (_PLACE - _BEFORE)) - 1))
    single = (F.col("weight") + before) / (place + MEMORY)
    lower = F.col("lower") * F.when(is_word, single).otherwise(1.0)
    drawn = (F.when(is_word & (place == 0), F.log10(single)).otherwise(F.log10(F.col("together") + lower))
             - F.when(marked(_FOLLOWED), F.log10(F.col("times") + TRUST)).otherwise(0.0))

    def total(own: str, word: str) -> Column:
        return F.sum(F.coalesce(F.col(f"totals.{own}"), F.when(is_word, F.col(word)).otherwise(0)))

    end_base, end_score = np.log10(ends + 0.5), np.log10((ends + 0.5) / (tokens + 1))
    goes_on = float(np.log10((totals[0] + 0.5) / (tokens + 1)))  # a text that doesn't end has another word
    texts = F.count("totals")  # each text has one end
    smoothed = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return (rows.groupBy("doc_id")
            .agg((F.sum("totals.n_tokens") + texts).alias("n_tokens"),
                 (total("n_known", "word_known") + texts * int(ends > 0)).alias("n_known"),
                 (total("base", "word_base") + texts * float(end_base)).alias("base"),
                 (F.sum(F.coalesce("totals.score", drawn)) + texts * float(end_score)).alias("score"))
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * smoothed).alias("base_score"),
                    (F.col("score") + (F.col("n_tokens") - 1) * goes_on).alias("score")))
