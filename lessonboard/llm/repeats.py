"""Removes long passages that an earlier document already has.

A passage counts if ``min_words`` consecutive words also start in a document
with a smaller ``doc_id``. Looking up every such window would move several
times the corpus, so windows are found by doubling: only where a window of half
the length occurs in two documents is it extended to twice that length, until
the wanted length is reached or no candidate is left.

At a shorter length, one window stands for each longer one around it: the one
with the least hash. Equal long windows have equal ones inside, so nothing is
missed, and neighbours mostly share theirs, which leaves a few per hundred
words. Longer repeats need no levels of their own, as they consist of repeats
of the wanted length.

Null and empty texts have no words and lose none. Rows with a null ``doc_id``
keep everything and are no one's earlier copy. Repeated rows are one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.bitmaps import bitmap_of, may_contain
from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import Words, find_words, mix, signed


def lengths(min_words: int, levels: int) -> list[int]:
    """Window lengths of the levels, each at most twice the one before."""
    found = [min_words]
    while len(found) < levels and found[0] > 1:
        found.insert(0, -(-found[0] // 2))
    return found


def stand_ins(words: Words, length: int, around: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of ``around`` words, and the least hash of the shorter windows inside."""
    if len(words.row) < around:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, hashes = words.windows(length)
    least = np.zeros(len(words.row), np.uint64)
    least[at] = hashes
    reach, done = around - length + 1, 1
    while done < reach:  # least[i] covers `done` windows from i on
        step = min(done, reach - done)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        done += step
    at = np.arange(len(words.row) - around + 1)
    at = at[words.row[at] == words.row[at + around - 1]]
    return at, least[at]


def _candidates(words: Words, levels: list[int], known: list[Broadcast], around: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``around`` words that no earlier level rules out, with their stand-ins at the last one."""
    at, keep, inside = None, None, None
    for length, bitmap in zip(levels, known, strict=True):
        at, inside = stand_ins(words, length, around)
        passed = may_contain(bitmap.value, inside)
        keep = passed if keep is None else keep & passed
    return (at, inside) if keep is None else (at[keep], inside[keep])


def repeated_windows(docs: DataFrame, min_words: int, levels: int = 2) -> DataFrame:
    """``doc_id`` and ``start``, the first word, of every window that an earlier document also has."""
    plan, known = lengths(min_words, levels), []
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    kind = dict(docs.dtypes)["doc_id"]
    for length, around in zip(plan[:-1], plan[1:], strict=True):

        def shorter(batch: pa.RecordBatch, length=length, around=around, known=tuple(known)) -> pa.RecordBatch:
            words = find_words(batch["text"])
            at, inside = stand_ins(words, length, around)
            if known:
                allowed, _ = _candidates(words, plan[: len(known)], known, around)
                keep = np.isin(at, allowed, assume_unique=True)
                at, inside = at[keep], inside[keep]
            row = words.row[at]
            one = np.unique(inside ^ mix(row.astype(np.uint64)), return_index=True)[1]
            return pa.RecordBatch.from_pydict(
                {"hash": pa.array(signed(inside[one])), "doc_id": batch["doc_id"].take(pa.array(row[one]))}
            )

        rows = map_arrow(texts, shorter, f"hash BIGINT, doc_id {kind}")
        shared = rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        known.append(bitmap_of(shared.where("first < last"), F.col("hash")))

    def wanted(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch["text"])
        at, hashes = words.windows(min_words)
        if known:
            allowed, _ = _candidates(words, plan[:-1], known, min_words)
            keep = np.isin(at, allowed, assume_unique=True)
            at, hashes = at[keep], hashes[keep]
        row = words.row[at]
        return pa.RecordBatch.from_pydict({
            "hash": pa.array(signed(hashes)), "doc_id": batch["doc_id"].take(pa.array(row)),
            "start": pa.array((at - words.first[row]).astype(np.int32)),
        })

    windows = map_arrow(texts, wanted, f"hash BIGINT, doc_id {kind}, start INT")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    return windows.join(first, "hash").where("doc_id > first").select("doc_id", "start")


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    ``kept_text`` has the remaining words joined by one space, as UTF-8 binary.
    """
    return _rebuild(docs, min_words, "kept_text BINARY", lambda kept: kept)


def removal_digests(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """As :func:`remove_repeats`, with the SHA-256 of the kept text, ``kept_sha256``, instead of it."""
    return _rebuild(docs, min_words, "kept_sha256 STRING", lambda kept: hashlib.sha256(kept).hexdigest())


def _rebuild(docs: DataFrame, min_words: int, column: str, value) -> DataFrame:
    name = column.split()[0]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_removed, kept = [], [], []
        starts = batch["starts"]
        for i, text in enumerate(batch["text"].to_pylist()):
            words = (text or "").encode("utf-8", "replace").split()
            n_words.append(len(words))
            if starts[i].is_valid:
                edge = np.zeros(len(words) + 1, np.int32)
                at = np.unique(starts[i].values.to_numpy())
                edge[at] += 1
                edge[at + min_words] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(value(b" ".join(words)))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), name: pa.array(kept),
        })

    repeated = repeated_windows(docs, min_words).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    texts = docs.select("doc_id", "text").join(stored(repeated, "repeated-windows"), "doc_id", "left")
    return map_arrow(texts, run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words BIGINT, n_removed BIGINT, {column}")
