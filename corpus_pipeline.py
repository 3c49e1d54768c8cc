"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, sf_dir) over all that the stage before kept;
what it returns is written as Parquet and read again as the next one's ``docs``.  All but
the last return the columns of ``docs``; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.benchmark_leaks import drop_leaked
from propflow.llm.exact_copies import drop_copies
from propflow.llm.language import UNKNOWN, identify, learn_dictionaries
from propflow.llm.near_copies import drop_near_copies
from propflow.llm.sampled_pieces import sample_pieces
from propflow.llm.tables import prepare, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters or with a narrow margin go."""
    prepare(spark)
    judged = identify(docs, learn_dictionaries(docs))
    return judged.filter(F.col("sure") & (F.col("lang_pred") != UNKNOWN)).select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    prepare(spark)
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    prepare(spark)
    return drop_near_copies(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    prepare(spark)
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document into vocabulary pieces."""
    prepare(spark)
    return sample_pieces(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of ``sf_dir``."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
