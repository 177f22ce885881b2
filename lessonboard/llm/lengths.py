"""Exact token totals for every context limit, from one histogram of lengths.

Documents are encoded whole and counted per length, so a corpus of any size
becomes one row per distinct length. Suffix sums over those rows then answer
how many tokens there are, which share of documents fits into a context, and
how many tokens are left if every document is cut at a limit.

A null or empty text has no tokens and counts as a document of length 0. An
empty table gives an empty histogram.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.llm.encoding import share_tokenizer, word_encoder
from lessonboard.llm.tables import map_arrow


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``n_tokens`` and ``n_docs`` for each encoded length."""
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = word_encoder(tokenizer).lengths(batch["text"])
        return pa.RecordBatch.from_pydict({"n_tokens": pa.array(lengths)})

    lengths = map_arrow(docs.select("text"), run, "n_tokens BIGINT")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit.

    ``docs_within`` documents fit whole and ``docs_longer`` do not;
    ``share_within`` is the quantile of this length; ``tokens_within`` is the
    total of the fitting documents, ``tokens_truncated`` the total after
    cutting the longer ones at the limit, and ``tokens_total`` the whole
    corpus. The window holds one row per distinct length, which the longest
    document bounds.
    """
    up = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    longer = F.coalesce(F.sum("n_docs").over(down), F.lit(0))
    beyond = F.coalesce(F.sum(tokens).over(down), F.lit(0))
    within = F.sum(tokens).over(up)
    return histogram.select(
        "n_tokens",
        "n_docs",
        F.sum("n_docs").over(up).alias("docs_within"),
        longer.alias("docs_longer"),
        (F.sum("n_docs").over(up) / (F.sum("n_docs").over(up) + longer)).alias("share_within"),
        within.alias("tokens_within"),
        (within + F.col("n_tokens") * longer).alias("tokens_truncated"),
        (within + beyond).alias("tokens_total"),
    )


def limit_at(limits: DataFrame, context: int) -> DataFrame:
    """One row for any context limit, also between the lengths that occur."""
    longest = limits.where(F.col("n_tokens") <= context).agg(
        F.max_by(F.struct("docs_within", "docs_longer", "tokens_within"), "n_tokens").alias("at")
    )
    everything = limits.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("n"))
    within = F.coalesce("at.docs_within", F.lit(0))
    return longest.join(everything).select(
        F.lit(context).cast("long").alias("context"),
        within.alias("docs_within"),
        (F.col("n") - within).alias("docs_longer"),
        (F.coalesce("at.tokens_within", F.lit(0)) + context * (F.col("n") - within)).alias("tokens_truncated"),
    )


def quantile(limits: DataFrame, share: float) -> DataFrame:
    """The least length within which at least ``share`` of the documents fit."""
    return limits.where(F.col("share_within") >= share).agg(F.min("n_tokens").alias("n_tokens"))
