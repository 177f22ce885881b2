"""The corpus operators over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonboard.llm.articles import extract_articles
from lessonboard.llm.encoding import default_tokenizer
from lessonboard.llm.filters import filter_interactions
from lessonboard.llm.idfiles import read_checksums, write_ids
from lessonboard.llm.jaccard import near_copies
from lessonboard.llm.languages import predict_languages
from lessonboard.llm.leaks import find_leaks
from lessonboard.llm.lengths import context_limits, length_histogram
from lessonboard.llm.mixing import mix_sources, source_rates
from lessonboard.llm.pitman_yor import score
from lessonboard.llm.quality import quality_verdicts
from lessonboard.llm.repeats import removal_digests
from lessonboard.llm.sharding import assign_shards
from lessonboard.llm.tables import documents
from lessonboard.session import run_dir

SHARDS = 8
END_ID = 1


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token-id files and lists what they hold."""
    path = run_dir(spark, "token-ids")
    write_ids(documents(spark, tables_dir), path, default_tokenizer(), END_ID)
    return read_checksums(spark, path)


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight equal shards of all documents, stable under growth."""
    return assign_shards(documents(spark, tables_dir), [1.0] * SHARDS)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return quality_verdicts(documents(spark, tables_dir)).select("doc_id", *columns, "base_failed", "kept")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return context_limits(length_histogram(documents(spark, tables_dir), default_tokenizer()))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 50 words stay only in the first document that has them."""
    return removal_digests(documents(spark, tables_dir), min_words=50)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(documents(spark, tables_dir))


def _part(of: int) -> Column:
    """A stable part, 0 to ``of - 1``, for each ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model that never saw one seventh of them."""
    return score(documents(spark, tables_dir), held_out=_part(7) == 2)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain a benchmark item."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted, in random order."""
    docs = documents(spark, tables_dir)
    return mix_sources(docs, source_rates(docs))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of every document, learned from four fifths of them."""
    return predict_languages(documents(spark, tables_dir), held_out=_part(5) == 0)


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, alone and together, per source."""
    return filter_interactions(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet"))
