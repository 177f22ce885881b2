"""Turns the documents table into sharded training data, in five stages.

Each stage takes all documents that the one before has kept, and its result is
written to the shared work folder before the next one reads it, so a lost
executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonboard.llm.jaccard import drop_near_copies
from lessonboard.llm.leaks import drop_leaks
from lessonboard.llm.mixing import mix_sources, source_rates
from lessonboard.llm.quality import keep_good
from lessonboard.llm.sharding import place_documents
from lessonboard.llm.tables import documents, stored

SHARDS = 8


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the basic rules or their group's limits."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins documents so that small sources weigh more, in random order."""
    return mix_sources(docs, source_rates(docs)).select(docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds each document's shard and its place there."""
    return place_documents(docs, [1.0] * SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
