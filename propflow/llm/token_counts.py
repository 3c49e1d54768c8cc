"""Token counts of whole texts under a unigram piece vocabulary.

The distinct pre-tokens of a batch share one trie; the best score of every prefix is found
once, and the node where a pre-token ends has its number of tokens.  A document's count is
the sum over its pre-tokens.  A null text has no tokens; an empty one has none either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.pieces import build_lattice, default_model, load_vocabulary, portions, pretokens
from propflow.llm.tables import shared_file


def token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_pretokens) of every row of ``docs``."""
    with open(model_path or default_model(), "rb") as source:
        file = shared_file(docs.sparkSession, "pieces.model", source.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(SparkFiles.get(file))
        for batch in portions(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            words = pretokens(texts, vocabulary)
            lattice = build_lattice(words, vocabulary, edges=False)
            sums = np.concatenate([[0], np.cumsum(lattice.tokens[lattice.ends][words.kind])])
            filled = np.array([bool(t) for t in texts], np.int64)
            counts = np.diff(sums[words.texts]) * filled
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.diff(words.texts) * filled, pa.int64())],
                ["doc_id", "n_tokens", "n_pretokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, n_tokens long, n_pretokens long")
