"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.benchmark_leaks import benchmark_leaks
from propflow.llm.exact_copies import mark_copies
from propflow.llm.language import identify, learn_dictionaries
from propflow.llm.near_copies import near_copies
from propflow.llm.quality import learn_quality, score_quality
from propflow.llm.repeated_passages import drop_repeated_passages
from propflow.llm.sampled_pieces import sample_pieces
from propflow.llm.shingle_join import join_by_shingles
from propflow.llm.source_divergence import source_divergence
from propflow.llm.tables import prepare
from propflow.llm.text_scores import score_texts
from propflow.llm.token_counts import token_counts
from propflow.llm.url_filter import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return mark_copies(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_copies(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the rest."""
    return drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out(fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from dictionaries of four fifths of them."""
    docs = _table(spark, folder, "documents")
    dictionaries = learn_dictionaries(docs.filter(~_held_out(0)))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", _held_out(0).alias("held_out"), "lang_pred", "score", "sure")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from good ones of four fifths of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_quality(docs.filter(~_held_out(0)), labels.filter("quality = 1").filter(~_held_out(0)))
    return score_quality(docs, model).select(
        "doc_id", _held_out(0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


#: Sites to leave out and their exceptions.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(_table(spark, folder, "documents"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of every document."""
    return sample_pieces(_table(spark, folder, "documents"), samples=2)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    return score_texts(_table(spark, folder, "documents"), ~_held_out(1)).select(
        "doc_id", _held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and the terms that tell it apart."""
    return source_divergence(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return join_by_shingles(_table(spark, folder, "documents"), shingle_words=4, percent=85)
