"""Mixes sources to target weights by repeating documents at random.

A source that should weigh more than it has text for is repeated, one with too
much is thinned. Each document draws its number of copies from a Poisson
distribution whose mean is the source's repetition rate, by inverting the
distribution at a number hashed from the seed and ``doc_id``: a rerun gives the
same mix, and a document's copies do not depend on any other document.

A mean above ``DRAWN_MEAN`` is the sum of several such draws with smaller
means, which has the same distribution. A row without ``doc_id`` draws by its
text, so equal ones are repeated alike. A null source is a source of its own. A
null text has no length, so a source of nothing but null texts keeps each
document once on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.tables import stored

DRAWN_MEAN = 64


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7, passes: float = 1.0) -> DataFrame:
    """``source`` and ``rate``, its mean repetitions, so that the mix has ``passes`` times the corpus' text.

    ``weights`` gives each source's share of the mix, 0 for those it does not
    name. Without it shares follow the sources' sizes to the ``power``, which
    lifts small sources.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    weight = F.pow("size", F.lit(power))
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = passes * F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size"))
    return sizes.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(float(passes))).alias("rate"))


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... as an array, up to where it is 1."""
    first = F.exp(-mean)
    steps = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))

    def add(so_far: Column, k: Column) -> Column:
        chance = so_far["chance"] * mean / k
        total = F.element_at(so_far["total"], -1) + chance
        return F.struct(chance.alias("chance"), F.concat(so_far["total"], F.array(total)).alias("total"))

    return F.aggregate(steps, F.struct(first.alias("chance"), F.array(first).alias("total")), add)["total"]


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """The copies of all documents in random order, numbered from 1 in ``copy`` after their own columns.

    If the documents have a column ``copy``, it stays, and the number is in ``copy_number``.
    """
    draws = F.greatest(F.ceil(F.col("rate") / DRAWN_MEAN), F.lit(1))
    table = rates.select("source", draws.alias("draws"), _distribution(F.col("rate") / draws).alias("chances"))
    key = F.xxhash64(F.col("doc.doc_id"), F.when(F.col("doc.doc_id").isNull(), F.col("doc.text")))

    def drawn(number: Column) -> Column:
        place = F.xxhash64("key", F.lit(seed), number)
        draw = (F.shiftrightunsigned(place, 11).cast("double") + 0.5) / float(1 << 53)
        return F.size(F.filter("chances", lambda chance: chance < draw))

    n = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), lambda total, number: total + drawn(number))
    # Rates are one small row per source: stored, Spark sees their size and chooses the join.
    copies = (
        docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"))
        .join(stored(table, "source-rates"), F.col("of").eqNullSafe(F.col("source")))
        .select("doc", key.alias("key"), "draws", "chances")
        .select("doc", "key", n.alias("n"))
        .where("n > 0")
        .select("doc", "key", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
        .withColumn("order", F.xxhash64("key", "copy", F.lit(seed)))
    )
    name = "copy_number" if "copy" in docs.columns else "copy"
    return copies.repartition("order").sortWithinPartitions("order").select("doc.*", F.col("copy").alias(name))
