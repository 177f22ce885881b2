"""How quality filters interact: what each removes after, before and besides the others.

Five filters judge every whole text; a null text counts as empty:

- A: fewer than 50 words
- B: distinct words are under 65 % of all words
- C: capitals A-Z are over 5 % of all characters
- D: a character of ``#$%&*|``
- E: the same text as a document with a smaller ``doc_id``

A document's failures make one of 32 masks. Counts per mask add up to every
figure of every order of the filters, so the texts are read once and never
again for another order.

E needs equal texts to meet, but most texts are unique. A counting Bloom filter
tells which: two counters per text, summed over all tasks. A text with a
counter of one is unique for certain, and only the others are shuffled, to
find the smallest id of each exact text. The filter has 16 counters per
document up to ``MAX_BITS``; beyond that more texts are shuffled, with equal results.

Rows without ``doc_id`` have no order and never fail E; a repeated row fails it
only if a smaller id has the text. A document without labels is in no label
count, and one labelled twice counts once. A null source is the empty one.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.llm.bitmaps import bitmap_of, may_contain
from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import find_words, mix

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
MIN_BITS, MAX_BITS = 16, 30  # counters of the Bloom filter, as powers of two: 8 KB to 128 MB of bits

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def text_failures(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    words = find_words(texts)

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[words.offsets])

    first = np.unique(words.hash ^ mix(words.row.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(words.row[first], minlength=words.n_rows)
    body = words.body
    failures = [
        words.counts < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words.counts,
        100 * total((body >= 65) & (body <= 90)) > MAX_CAPITAL_PERCENT * total((body & 0xC0) != 0x80),
        total(_IS_SYMBOL[body]) > 0,
    ]
    return sum(failed.astype(np.int32) << bit for bit, failed in enumerate(failures))


def _counters(key: Column) -> list[Column]:
    """A text's two counters: one of the even and one of the odd ones."""
    return [F.shiftleft(key, 1), F.shiftleft(F.shiftright(key, 32), 1) + 1]


def _shared_counters(keys: DataFrame):
    """Bitmap of the counters that more than one text has raised."""
    size = max(keys.count(), 1)
    bits = min(max((16 * size - 1).bit_length(), MIN_BITS), MAX_BITS)
    low = F.lit((1 << bits) - 1)
    counters = keys.select(F.explode(F.array(*(c.bitwiseAND(low) for c in _counters(F.col("key"))))).alias("counter"))
    shared = counters.groupBy("counter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return bitmap_of(shared, F.col("counter"), bits)


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``mask``, the bits of all filters each document fails."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("key"))
    shared = _shared_counters(rows.select("key"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = batch["key"].to_numpy().view(np.uint64)
        odd = (batch["key"].to_numpy() >> 32).view(np.uint64)
        maybe = may_contain(shared.value, key << np.uint64(1)) & may_contain(shared.value, (odd << np.uint64(1)) + np.uint64(1))
        repeat = batch["text"].take(pa.array(np.arange(len(maybe)), mask=~maybe))  # null where certainly unique
        columns = {name: batch[name] for name in ("doc_id", "part", "key")}
        return pa.RecordBatch.from_pydict(columns | {"mask": pa.array(text_failures(batch["text"])), "repeat": repeat})

    id_type = dict(docs.dtypes)["doc_id"]
    judged = stored(
        map_arrow(rows, run, f"doc_id {id_type}, part STRING, key BIGINT, mask INT, repeat STRING"), "filter-masks"
    )
    shared.unpersist()
    first = judged.where("repeat is not null and doc_id is not null").groupBy("repeat", "key").agg(F.min("doc_id").alias("doc_id"))
    first = first.select("doc_id", "key", F.lit(True).alias("is_first"))
    copy = F.col("repeat").isNotNull() & F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    mask = F.col("mask") + F.when(copy, F.lit(1 << FILTERS.index("E"))).otherwise(F.lit(0))
    return judged.join(first, ["doc_id", "key"], "left").select("doc_id", "part", mask.alias("mask"))


def mask_counts(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs``, ``good`` and ``toxic`` per part and mask."""
    flags = [F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy("doc_id").agg(*flags)
    return failures.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))
    )


def _bits(letters: Column) -> Column:
    return sum((F.when(F.instr(letters, f) > 0, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(FILTERS)), F.lit(0))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each step of every order of the filters does, per part; see :func:`filter_interactions`."""
    # Documents that pass a set of filters are those whose mask has none of them.
    passed = F.filter(F.sequence(F.lit(0), F.lit(ALL)), lambda s: s.bitwiseAND(F.col("mask")) == 0)
    sums = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    passing = counts.select("*", F.explode(passed).alias("filters")).groupBy("part", "filters").agg(*sums)
    entry = F.struct("filters", F.struct("docs", "good", "toxic"))
    parts = passing.groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("passing"))

    def left(filters: Column, what: str = "docs") -> Column:
        return F.coalesce(F.try_element_at("passing", filters)[what], F.lit(0))

    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = parts.select("*", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    steps = steps.select(
        "*",
        F.substr("filter_order", "step", F.lit(1)).alias("filter"),
        _bits(F.substr("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
    )
    here = _bits(F.col("filter"))
    after = F.col("before") + here
    removed = left(F.col("before")) - left(after)
    all_orders = Window.partitionBy("part", "filter")
    return steps.select(
        "part",
        "filter_order",
        "step",
        "filter",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(here) - removed).alias("redundant"),
        (left(ALL - here) - left(F.lit(ALL))).alias("unique_fails"),
        *((left(F.col("before"), c) - left(after, c)).alias(f"{c}_lost") for c in ("good", "toxic")),
    ).select("*", F.sum("removed").over(all_orders).alias("shapley")).drop("filter")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` (1 to 5, whose filter is that letter of the order).

    Counts of documents: ``kept`` after the step; ``removed`` by it;
    ``redundant``, failing its filter but removed before; ``unique_fails``,
    failing its filter alone; ``good_lost`` and ``toxic_lost``, removed here
    with that label; ``shapley``, removed by its filter in all orders together.
    """
    return filter_orders(stored(mask_counts(document_failures(docs), labels), "mask-counts"))
