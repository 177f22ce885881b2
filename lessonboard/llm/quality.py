"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs fit one kind of text: German words are longer than English ones
and code has more symbols than prose. Here every (language, source) pair gets
its own limits, read from KLL quantile sketches of its documents' measures.
Sketches are built per task and merged, so a source that holds a third of the
corpus costs one small record per task. A pair's limits are averaged with those
of its language, whose sketch is the merge of its sources' sketches; the more
documents a pair has, the more its own limits weigh, so no single document
changes them much.

A null or empty text has no words and fails the basic rule. Null language or
source is a group of its own. Repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import find_words, mix, range_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# A measure may exceed its group's upper quartile by this many quartile ranges.
SPREADS = 6.0
# The limits of the language weigh as much as so many documents of the group.
LANGUAGE_WEIGHT = 20
# The least quartile range of each measure, so that uniform groups keep normal variation.
LEAST_SPREAD = {"word_length": 0.5, "symbol_share": 0.01, "repeat_share": 0.05, "dup_line_share": 0.015}

METRICS = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(SYMBOLS)] = 1


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring positions of ``at``."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text, as described in :func:`text_measures`."""
    words = find_words(texts)
    body, offsets = words.body, words.offsets
    inside = np.zeros(len(body) + 1, np.int64)
    np.add.at(inside, words.start, 1)
    np.subtract.at(inside, words.end, 1)
    inside = np.cumsum(inside)[:-1] > 0

    # Lines end at a line feed or with the text.
    breaks = np.flatnonzero(body == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(body)]
    row = np.searchsorted(offsets, start, "right") - 1
    line_end = np.minimum(np.concatenate((start[1:], [len(body)]))[: len(start)], offsets[row + 1])
    line_end = line_end - ((line_end > start) & (body[line_end - 1] == 10))
    has_word = np.diff(np.searchsorted(words.start, np.stack((start, line_end)), "left"), axis=0)[0] > 0
    row = row[has_word]
    keys = range_hashes(body, start[has_word], line_end[has_word]) ^ mix(row.astype(np.uint64))
    first = np.unique(keys, return_index=True)[1]
    lines = np.bincount(row, minlength=words.n_rows) - np.bincount(row[first], minlength=words.n_rows)

    at, windows = words.windows(REPEAT_WINDOW)
    at = at[_repeated(windows ^ mix(words.row[at].astype(np.uint64)))]
    cover = np.bincount(at, minlength=len(words.row) + 1) - np.bincount(
        at + REPEAT_WINDOW, minlength=len(words.row) + 1
    )
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _sums(inside & ((body & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_IS_SYMBOL[body], offsets),
        "n_dup_lines": lines.astype(np.int64),
        "n_repeat_words": _sums(np.cumsum(cover)[:-1] > 0, words.first),
    }


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the measures of each whole text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal
    an earlier line; ``n_repeat_words``, the words inside eight-word windows
    that the text contains at least twice.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: batch[name] for name in ("doc_id", "lang", "source")}
        return pa.RecordBatch.from_pydict(columns | {k: pa.array(v) for k, v in measure(batch["text"]).items()})

    kinds = dict(docs.dtypes)
    head = ", ".join(f"{name} {kinds[name]}" for name in ("doc_id", "lang", "source"))
    return map_arrow(docs.select("doc_id", "lang", "source", "text"), run, f"{head}, {METRICS}")


def base_failed() -> Column:
    """Too short, or made of repeats."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def shares() -> dict[str, Column]:
    """The measures per word or character whose limits adapt."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / words,
    }


def limits(measures: DataFrame) -> DataFrame:
    """One row per language and source with the highest accepted value of each share."""
    columns = shares()
    usable = measures.where(~base_failed()).select("lang", "source", *(c.alias(k) for k, c in columns.items()))
    sketches = usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in columns)
    )
    by_lang = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in columns))
    joined = sketches.join(by_lang.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))

    def highest(name: str, sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + SPREADS * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))

    def limit(name: str) -> Column:
        both = F.col("n") * highest(name, name) + LANGUAGE_WEIGHT * highest(name, f"lang_{name}")
        return (both / (F.col("n") + LANGUAGE_WEIGHT)).alias(f"max_{name}")

    return joined.select("lang", "source", *map(limit, columns))


def judge(measures: DataFrame, group_limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the measures.

    A group whose documents all fail the basic rule has no limits; none of it is kept.
    """
    known = group_limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = F.lit(True)
    for name, value in shares().items():
        within = within & (value <= F.col(f"max_{name}"))
    return (
        measures.join(known, same, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
        .drop("_lang", "_source")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures, limits and verdict of every document; see the module's description."""
    measures = stored(text_measures(docs), "quality-measures")
    return judge(measures, stored(limits(measures), "quality-limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows that pass all rules, with their own columns.

    Each row is judged by its own text, so ``doc_id`` may be null or repeated.
    """
    group_limits = stored(limits(text_measures(docs)), "quality-limits")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {"doc": batch.to_struct_array(), "lang": batch["lang"], "source": batch["source"]}
        return pa.RecordBatch.from_pydict(columns | {k: pa.array(v) for k, v in measure(batch["text"]).items()})

    fields = StructType([StructField("doc", docs.schema), docs.schema["lang"], docs.schema["source"]])
    rows = map_arrow(docs, run, StructType([*fields, *StructType.fromDDL(METRICS)]))
    return judge(rows, group_limits).where("kept").select("doc.*")
