"""Finds benchmark items inside training documents.

Every passage of every document is a query against a BM25 index of the items.
A score counts relative to the item's score against itself, so one threshold
fits short and long items. The index prunes as block-max WAND does, for a whole
slice of passages at once:

1. A block keeps the highest impact of each word over its items. An item's most
   common words, up to a third of its score, are left aside at first: a passage
   whose other words do not reach the rest of the threshold in a block is
   skipped there.
2. All words then bound the block's best score, which skips most of the others.
3. The items of the remaining blocks are scored exactly.

Items above the threshold are verified: the passage must also have half of the
three-word sequences of both the question and the answer. An item's answer is
its last sentence; an item of one sentence is both. Items of similar length share
an index with passages of two and a half to five times their own length, which
overlap by half: a copy with a quarter more words is whole in one of them, and
words far apart never count together.

Items of fewer than eight words match where their whole word sequence stands. In
scripts without spaces between words, each character counts as a word. Items
without any word never match, nor do null texts. Items go through in blocks of a fixed number,
so their index has a bound; word frequencies and the mean length are those of all
items, so a score does not depend on the block. Repeated items and documents match alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import PUNCTUATION, Words, find_words, mix, signed

K1, B = 1.2, 0.75
THRESHOLD = 0.6
COMMON = 0.33  # the part of an item's score that its most common words may make up
OVERLAP = 0.5
MIN_ITEM_WORDS = 8
SEQUENCE = 3
BLOCK_ITEMS = 8
ITEMS_AT_ONCE = 20_000


@dataclass
class ItemIndex:
    """Impacts per item, as a share of the item's own score, in blocks of items."""

    ids: list = field(default_factory=list)
    questions: list[np.ndarray] = field(default_factory=list)
    answers: list[np.ndarray] = field(default_factory=list)
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    block_keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # block * len(words) + word
    block_max: np.ndarray = field(default_factory=lambda: np.zeros(0))
    item_keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    impacts: np.ndarray = field(default_factory=lambda: np.zeros(0))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # each word's first posting
    posting_block: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    posting_max: np.ndarray = field(default_factory=lambda: np.zeros(0))
    stride: int = 32


@dataclass
class ShortItems:
    """Items of one length, too short for scores, by the hash of their whole word sequence."""

    length: int
    ids: list
    hashes: np.ndarray  # sorted


@dataclass
class Statistics:
    """What scores need to know of all longer items; ``words`` are sorted, and ``frequency`` counts the items with each."""

    n_items: int
    mean_length: float
    words: np.ndarray
    frequency: np.ndarray


def _split(texts: pa.Array) -> Words:
    return find_words(texts, lower=True, breaks=PUNCTUATION, characters=True)


def _sequences(words: Words) -> np.ndarray:
    """Distinct three-word sequences of one text, or its whole sequence if it is shorter."""
    return np.unique(words.windows(SEQUENCE)[1] if len(words.row) >= SEQUENCE else words.whole())


def build_indexes(items: list[tuple], statistics: Statistics) -> list[ItemIndex | ShortItems]:
    """Indexes of (id, text) pairs: one for each length of short items and each passage length of others."""
    found = [(i, text, _split(pa.array([text]))) for i, text in items if text]
    indexes = []
    for length in range(1, MIN_ITEM_WORDS):
        short = sorted((int(words.whole()[0]), k) for k, (_, _, words) in enumerate(found) if len(words.row) == length)
        if short:
            indexes.append(ShortItems(length, [found[k][0] for _, k in short], np.array([h for h, _ in short], np.uint64)))
    groups = defaultdict(list)
    for x in found:
        if len(x[2].row) >= MIN_ITEM_WORDS:
            groups[1 << (5 * len(x[2].row) // 4).bit_length()].append(x)
    return indexes + [_scored(group, stride, statistics) for stride, group in sorted(groups.items())]


def _scored(found: list[tuple], stride: int, statistics: Statistics) -> ItemIndex:
    """Index of items, given as id, text and words, for passages of twice ``stride`` words."""
    split = lambda text: _split(pa.array([text]))
    lengths = np.array([len(w.row) for _, _, w in found])
    item = np.repeat(np.arange(len(found)), lengths)
    vocabulary, word = np.unique(np.concatenate([w.hash for _, _, w in found]), return_inverse=True)
    size = len(vocabulary)
    keys, tf = np.unique(item * size + word, return_counts=True)
    item, word = keys // size, keys % size
    df = statistics.frequency[np.searchsorted(statistics.words, vocabulary)]
    idf = np.log(1 + (statistics.n_items - df + 0.5) / (df + 0.5))
    impact = idf[word] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / statistics.mean_length))
    impact /= np.bincount(item, impact)[item]

    order = np.lexsort((-df[word], item))  # each item's most common words first
    total = np.cumsum(impact[order])
    before = np.concatenate(([0], total))[np.searchsorted(item[order], item[order])]
    rare = order[total - before > COMMON]

    def highest(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, back = np.unique(keys, return_inverse=True)
        top = np.zeros(len(distinct))
        np.maximum.at(top, back, values)
        return distinct, top

    block_keys, block_max = highest(item // BLOCK_ITEMS * size + word, impact)
    n_blocks = -(-len(found) // BLOCK_ITEMS)
    postings, posting_max = highest(word[rare] * n_blocks + item[rare] // BLOCK_ITEMS, impact[rare])
    index = ItemIndex(
        words=vocabulary, block_keys=block_keys, block_max=block_max, item_keys=keys, impacts=impact,
        first=np.searchsorted(postings // n_blocks, np.arange(size + 1)),
        posting_block=postings % n_blocks, posting_max=posting_max, stride=stride,
    )
    for i, text, words in found:
        parts = [p for p in re.split(r"(?<=[.?!])\s+|\n+", text) if len(split(p).row)]
        index.ids.append(i)
        index.questions.append(_sequences(split(" ".join(parts[:-1])) if len(parts) > 1 else words))
        index.answers.append(_sequences(split(parts[-1])))
    return index


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0.0)


def search(indexes: list[ItemIndex | ShortItems], texts: pa.Array) -> list[tuple]:
    """Row, first word, item id, score, question and answer overlap of all matches."""
    words = _split(texts)
    if not len(words.row):
        return []
    return [x for index in indexes for x in (_whole if isinstance(index, ShortItems) else _passages)(index, words)]


def _whole(index: ShortItems, words: Words) -> list[tuple]:
    """The first place in each text of every short item."""
    at, hashes = words.windows(index.length)
    here = np.isin(hashes, index.hashes)
    at, hashes = at[here], hashes[here]
    first = np.unique(np.stack((words.row[at].astype(np.uint64), hashes)), axis=1, return_index=True)[1] if len(at) else at
    found = []
    for k in first:
        row = int(words.row[at[k]])
        same = range(*(int(np.searchsorted(index.hashes, hashes[k], side)) for side in ("left", "right")))
        found += [(row, int(at[k] - words.first[row]), index.ids[i], 1.0, 1.0, 1.0) for i in same]
    return found


def _passages(index: ItemIndex, words: Words) -> list[tuple]:
    """All verified matches of longer items."""
    size, stride = len(index.words), index.stride
    place = np.minimum(np.searchsorted(index.words, words.hash), size - 1)
    word = np.where(index.words[place] == words.hash, place, -1)

    # The rarer words of each passage, once each; a word stands in two passages.
    at = np.flatnonzero((word >= 0) & (np.diff(index.first)[word] > 0))
    part = (at - words.first[words.row[at]]) // stride
    begin = at - (at - words.first[words.row[at]]) % stride
    second = part > 0
    seen = np.unique(np.concatenate((begin, begin[second] - stride)) * size + np.concatenate((word[at], word[at][second])))
    begin, rare = seen // size, seen % size

    n = np.diff(index.first)[rare]
    posting = np.repeat(index.first[rare] - np.cumsum(n) + n, n) + np.arange(n.sum())
    n_blocks = -(-len(index.ids) // BLOCK_ITEMS)
    keys = np.repeat(begin, n) * n_blocks + index.posting_block[posting]
    order = np.argsort(keys)
    keys, start = np.unique(keys[order], return_index=True)
    reached = np.add.reduceat(index.posting_max[posting][order], start) if len(start) else np.zeros(0)
    pairs = keys[reached >= THRESHOLD - COMMON - 1e-9]
    begin, block = pairs // n_blocks, pairs % n_blocks

    found = []
    at_once = max(1, (1 << 18) // stride)
    for some in range(0, len(pairs), at_once):
        start, blocks = begin[some : some + at_once], block[some : some + at_once]
        end = np.minimum(start + 2 * stride, words.first[words.row[start] + 1])
        cells = start[:, None] + np.arange(2 * stride)
        inside = np.where(cells < end[:, None], word[np.minimum(cells, len(word) - 1)], -1)
        inside.sort(axis=1)
        inside[:, 1:][inside[:, 1:] == inside[:, :-1]] = -1
        bound = np.where(inside >= 0, _look_up(index.block_keys, index.block_max, blocks[:, None] * size + inside), 0)
        for k in np.flatnonzero(bound.sum(axis=1) >= THRESHOLD):
            here = np.unique(inside[k][inside[k] >= 0])
            sequences = None
            for item in range(blocks[k] * BLOCK_ITEMS, min((blocks[k] + 1) * BLOCK_ITEMS, len(index.ids))):
                score = _look_up(index.item_keys, index.impacts, item * size + here).sum()
                if score < THRESHOLD:
                    continue
                if sequences is None:
                    passage = np.arange(start[k], end[k])
                    sequences = _passage_sequences(words, passage)
                question, answer = (np.isin(x[item], sequences).mean() for x in (index.questions, index.answers))
                if min(question, answer) >= OVERLAP:
                    row = int(words.row[start[k]])
                    found.append((row, int(start[k] - words.first[row]), index.ids[item], float(score), float(question), float(answer)))
    return found


def _passage_sequences(words: Words, at: np.ndarray) -> np.ndarray:
    """Hashes of all runs of one to three words of a passage, as short parts have fewer than three."""
    one = Words(words.body, words.offsets, np.zeros(len(at), np.int64), words.start[at], words.end[at], words.hash[at], np.array([0, len(at)]))
    return np.concatenate([one.windows(n)[1] for n in range(1, SEQUENCE + 1)])


def _item_words(items: DataFrame) -> DataFrame:
    """The distinct words of each longer item, and one null ``word`` with its ``length``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _split(batch["text"])
        lengths = words.counts[words.counts >= MIN_ITEM_WORDS]
        at = np.flatnonzero(words.counts[words.row] >= MIN_ITEM_WORDS)
        at = at[np.unique(words.hash[at] ^ mix(words.row[at].astype(np.uint64)), return_index=True)[1]]
        return pa.RecordBatch.from_pydict({
            "word": pa.concat_arrays([pa.array(signed(words.hash[at])), pa.nulls(len(lengths), pa.int64())]),
            "length": pa.array(np.concatenate((np.zeros(len(at), np.int64), lengths))),
        })

    return map_arrow(items.select("text"), run, "word BIGINT, length BIGINT")


def _indexes(items: DataFrame) -> Iterator[Broadcast]:
    """The indexes of each block of items."""
    parts = 1 + items.count() // ITEMS_AT_ONCE
    frequency = _item_words(items).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("length"))
    frequency = stored(frequency, "item-words")
    n_items, length = (frequency.where("word is null").select("n", "length").first() or (0, 0))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        here = frequency.join(_item_words(rows).select("word"), "word", "left_semi").select("word", "n").toArrow()
        words = here["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        statistics = Statistics(n_items, length / max(n_items, 1), words[order], here["n"].to_numpy()[order])
        texts = [tuple(r) for r in rows.orderBy("item_id", "text").collect()]
        yield items.sparkSession.sparkContext.broadcast(build_indexes(texts, statistics))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it.

    ``start`` is the first word of the best passage, ``score`` its share of the
    item's own BM25 score, and ``question_overlap`` and ``answer_overlap`` the
    shares of their word sequences.
    """
    kinds = dict(docs.dtypes) | dict(items.dtypes)
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, start BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items):

        def run(batch: pa.RecordBatch, index=index) -> pa.RecordBatch | None:
            matches = search(index.value, batch["text"])
            if not matches:
                return None
            row, start, item, score, question, answer = zip(*matches, strict=True)
            item_type = pa.int64() if kinds["item_id"] == "bigint" else None
            return pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "item_id": pa.array(item, item_type),
                "start": pa.array(start), "score": pa.array(score),
                "question_overlap": pa.array(question), "answer_overlap": pa.array(answer),
            })

        found = found.unionByName(map_arrow(docs.select("doc_id", "text"), run, schema))
    best = F.max(F.struct("score", (-F.col("start")).alias("start"), "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.score", "best.question_overlap", "best.answer_overlap"
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows without any benchmark item, with their own columns.

    Each row is judged by its own text, so ``doc_id`` may be null or repeated.
    """
    for index in _indexes(items):

        def clean(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            keep = np.ones(batch.num_rows, bool)
            keep[[match[0] for match in search(index.value, batch["text"])]] = False
            return batch.filter(pa.array(keep))

        docs = map_arrow(docs, clean, docs.schema)
    return docs
