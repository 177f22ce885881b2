"""Stable shards by rendezvous hashing.

Every shard draws a number from the record's key and its own, and the record
goes to the shard with the highest draw. Adding a shard therefore moves only
the records that the new one wins, about one in n + 1, and removing one moves
only its own. With weights, a draw ``u`` between 0 and 1 counts as
``-weight / ln(u)``, which gives each shard records in proportion.

Everything is a column expression, so keys and groups of any size stay spread.
A null key is a key like any other; repeated keys share a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in ranges of about this many, so no task holds a whole shard.
ROWS_PER_RANGE = 100_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a key; a shard with weight 0 gets nothing."""
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            draw = (bits.cast("double") + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.lit(float(weight)) / F.ln(draw)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Numbers the rows of each group from 0 without gaps, in an order set by hashes of ``key``.

    Groups are cut into hash ranges; a range's first number is the size of the
    ranges before it, from a small table with one row per range.
    """
    ranges = 1 + df.count() // ROWS_PER_RANGE
    own = F.struct(*(c for c in df.columns if c != name)).alias("row")  # apart from the columns used here
    rows = df.select(own, F.col(group).alias("of"), F.col(key).alias("key"))
    rows = rows.withColumn("range", F.pmod(F.xxhash64("key", F.lit("slot")), F.lit(ranges)))
    sizes = rows.groupBy("of", "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("of", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("of", "range").orderBy("key")
    place = F.col("start") + F.row_number().over(inside) - 1
    return rows.join(starts, ["of", "range"]).select("row", place.alias("place")).select("row.*", F.col("place").alias(name))


def assign_shards(docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0) -> DataFrame:
    """The shard of every document by its ``doc_id``, its place there, and its shard after growth.

    ``size`` is the text's length in UTF-8 bytes plus 1 (null: 1),
    ``text_crc32`` the checksum of those bytes, ``slot`` a number from 0
    without gaps in each shard, and ``grown_shard`` the shard if one more of
    ``new_weight`` is added.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, new_weight]).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return number_within(rows, "shard", "doc_id", "slot").select(columns)


def place_documents(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, which replace columns of these names."""
    return number_within(docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)), "shard", "doc_id", "slot")
