"""Tells the languages of documents, also of those that mix several.

Each language is a distribution over byte trigrams, counted over all its
labelled documents. A document is cut into segments of a few words, whose
likelihood under each language is known. Its languages are chosen by penalised
likelihood: the best single one first, then one more as long as the gain
exceeds the penalty. The shares of several languages are estimated by
expectation-maximisation over the segments.

A text without any letter, and a null text, is ``und`` with score 0. A language
has one row of 65,536 numbers, so the model's size depends on their number
alone. Without labelled documents every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.tables import map_arrow
from lessonboard.llm.words import find_words, slices

SLOTS = 1 << 16
SEGMENT_WORDS = 8
STEPS = 25
SMOOTHING = 0.5
# One more language must raise the log likelihood by this and by half the log of the segments.
PENALTY = 10.0
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def trigrams(body: np.ndarray) -> np.ndarray:
    """Slot of the three bytes from each position on; the last two positions have none."""
    x = _LOWER[body]
    if len(x) < 3:
        return np.zeros(0, np.int64)
    return (((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    names: list[str]
    prior: np.ndarray
    log_chance: np.ndarray  # per language and slot


def learn(docs: DataFrame) -> LanguageModel:
    """Counts the trigrams of all documents that have a ``lang``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            words = find_words(batch["text"])
            grams = trigrams(words.body)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))[: len(grams)]
            codes = batch["lang"].dictionary_encode()
            # A text's last two positions would reach into the next one.
            inside = np.arange(len(grams)) < words.offsets[row + 1] - 2
            code = np.where(inside, codes.indices.to_numpy()[row], -1)
            for k, name in enumerate(codes.dictionary.to_pylist()):
                counts.setdefault(name, np.zeros(SLOTS, np.int64))
                counts[name] += np.bincount(grams[code == k], minlength=SLOTS)
        for name, n in counts.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(slot), pa.string()), "slot": pa.array(slot), "n": pa.array(n[slot])})

    labelled = docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = labelled.mapInArrow(run, "lang STRING, slot BIGINT, n BIGINT").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow().to_pydict()
    names = sorted(set(table["lang"]))
    place = {name: i for i, name in enumerate(names)}
    n = np.zeros((len(names), SLOTS))
    n[[place[x] for x in table["lang"]], table["slot"]] = table["n"]
    total = n.sum(axis=1, keepdims=True)
    return LanguageModel(names, total[:, 0] / max(total.sum(), 1), np.log((n + SMOOTHING) / (total + SMOOTHING * SLOTS)))


def _shares(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares of the columns and the log likelihood, by expectation-maximisation."""
    top = likelihood.max(axis=1, keepdims=True)
    chance = np.exp(likelihood - top)
    share = np.full(chance.shape[1], 1 / chance.shape[1])
    for _ in range(STEPS):
        part = chance * share
        share = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
    return share, float((np.log(chance @ share) + top[:, 0]).sum())


def choose(likelihood: np.ndarray, prior: np.ndarray) -> list[tuple[int, float]]:
    """The languages of one document, from its segments' log likelihoods, and their shares."""
    single = likelihood.sum(axis=0)
    chosen = [int(np.argmax(single + np.log(prior)))]
    share, reached = np.ones(1), single[chosen[0]]
    penalty = PENALTY + 0.5 * np.log(len(likelihood))
    while len(chosen) < len(prior):
        best = likelihood[:, chosen].max(axis=1, keepdims=True)
        gain = np.maximum(likelihood - best, 0).sum(axis=0)  # no mixture gains more
        gain[chosen] = -1
        more = int(np.argmax(gain))
        if gain[more] <= penalty:
            break
        wider, now = _shares(likelihood[:, [*chosen, more]])
        if now - reached <= penalty:
            break
        chosen, share, reached = [*chosen, more], wider, now
    return sorted(zip(chosen, share.tolist(), strict=True), key=lambda x: (-x[1], x[0]))


def identify(model: LanguageModel, texts: pa.Array, has_letter: np.ndarray) -> list[list[tuple[int, float]]]:
    """Languages and shares of each text; none without a letter."""
    words = find_words(texts)
    count = -(-words.counts // SEGMENT_WORDS)
    row = np.repeat(np.arange(words.n_rows), count)
    rank = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    first = words.first[row] + rank * SEGMENT_WORDS
    last = np.minimum(first + SEGMENT_WORDS, words.first[row + 1]) - 1
    start, end = words.start[first], words.end[last]
    end = np.maximum(end - 2, start)
    grams = trigrams(words.body)
    likelihood = np.zeros((len(row), len(model.names)))
    for k in range(len(model.names)):
        total = np.zeros(len(words.body) + 1)
        np.cumsum(model.log_chance[k][grams], out=total[1 : len(grams) + 1])
        likelihood[:, k] = total[end] - total[start]
    at = np.searchsorted(row, np.arange(words.n_rows + 1))
    known = has_letter & (count > 0) & (len(model.names) > 0)
    return [choose(likelihood[at[i] : at[i + 1]], model.prior) if known[i] else [] for i in range(words.n_rows)]


def predict_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learns from the labelled documents outside ``held_out`` and predicts all.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, the language with the
    largest share, ``score``, that share, and ``languages`` with all shares.
    """
    docs = docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False)))
    model = docs.sparkSession.sparkContext.broadcast(learn(docs.where("not _held_out")))
    shares = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = model.value.names
        letters = batch["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
        found = identify(model.value, batch["text"], letters)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "held_out": batch["held_out"],
            "lang_pred": pa.array([names[x[0][0]] if x else UNKNOWN for x in found], pa.string()),
            "score": pa.array([min(1.0, x[0][1]) if x else 0.0 for x in found], pa.float64()),
            "languages": pa.array([[{"lang": names[k], "share": s} for k, s in x] for x in found], shares),
        })

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, held_out BOOLEAN, lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"
    return map_arrow(docs.select("doc_id", F.col("_held_out").alias("held_out"), "text", letter), run, schema)
