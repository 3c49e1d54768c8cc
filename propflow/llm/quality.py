"""Document quality from trusted good texts and unlabelled web text.

Only good examples are labelled.  The classifier is a logistic model of simple text
statistics, fitted by positive-unlabelled learning: with the share of good texts (the
class prior) known, the loss on bad texts is the loss on unlabelled text minus what the
good ones contribute to it.  That difference can't be negative for a real risk, so steps
that would make it so are turned back (non-negative risk).  The prior itself is estimated
from how thin unlabelled text gets where good texts are densest.

Fitting uses at most SAMPLE good and SAMPLE unlabelled documents, chosen by the hash of
their doc_id; scoring reads every whole text.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.textcodes import is_blank, word_codes

SAMPLE = 4000
STEPS, RATE, DECAY = 600, 0.05, 1e-4


def features(text: bytes | None) -> np.ndarray:
    """Shares of each ASCII character and of other bytes, word repetition and lengths."""
    data = np.frombuffer(text or b"", np.uint8)
    shares = np.bincount(np.minimum(data, 128), minlength=129) / max(len(data), 1)
    words = word_codes(text)
    breaks = is_blank(data)
    marks = ~breaks & (data < 128) & ~((data | 32) - np.uint8(97) < 26) & ~(data - np.uint8(48) < 10)
    ends = np.count_nonzero(marks[:-1] & breaks[1:]) if len(data) else 0
    count = max(len(words), 1)
    return np.concatenate([np.sqrt(shares), [len(np.unique(words)) / count, ends / count,
                                             np.log1p(len(words)), np.log1p(len(data) / count)]])


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        logits = np.clip((rows - self.centre) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-logits))


def _fit(good: np.ndarray, mixed: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with logistic loss; rows are standardised."""
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    w = np.zeros(good.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p, u = 1 / (1 + np.exp(-good @ w)), 1 / (1 + np.exp(-mixed @ w))
        as_bad = (u @ mixed) / len(u) - prior * (p @ good) / len(p)
        bad_risk = np.mean(-np.log1p(-np.minimum(u, 1 - 1e-12))) + prior * np.mean(np.log1p(-np.minimum(p, 1 - 1e-12)))
        gradient = -as_bad if bad_risk < 0 else prior * ((p - 1) @ good) / len(p) + as_bad
        gradient = gradient + DECAY * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in ``mixed``, from scores that tell the two samples apart.

    Where bad texts are rare, ``mixed`` holds the prior times the share that ``good`` has
    above a score; the estimate is the median over the upper scores of good texts.
    """
    cuts = np.quantile(good, np.linspace(0.05, 0.5, 25))
    return float(np.clip(np.median([np.mean(mixed >= c) / np.mean(good >= c) for c in cuts]), 0.05, 0.98))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(rows, pa.list_(pa.float64()))], ["good", "features"])


def learn_quality(docs: DataFrame, good_ids: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` of ``good_ids`` (doc_id) and as many of all ``docs``.

    Without any good document nothing can be told apart: the model then scores every text 0.5.
    """
    def chosen(ids: DataFrame, good: bool) -> DataFrame:
        ids = ids.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        return ids.withColumn("good", F.lit(good))

    wanted = F.broadcast(chosen(good_ids, True).unionByName(chosen(docs, False)))  # at most 2 * sample ids
    rows = docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(
        _feature_rows, "good boolean, features array<double>").toArrow()
    is_good = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
    if not is_good.any():
        width = len(features(None))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.5)
    table = np.array(rows.column("features").to_pylist())
    centre, scale = table.mean(0), table.std(0) + 1e-3
    table = np.clip((table - centre) / scale, -8, 8)
    good, mixed = table[is_good], table[~is_good]
    weights, bias = _fit(good, mixed, 0.5)
    prior = estimate_prior(good @ weights + bias, mixed @ weights + bias)
    weights, bias = _fit(good, mixed, prior)
    return QualityModel(centre, scale, weights, bias, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; a higher score means a likelier good text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t) for t in batch.column("text").cast(pa.binary()).to_pylist()])
            scores = model.score(rows) if len(rows) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, score double")
