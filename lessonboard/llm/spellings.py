"""Groups spelling variants: rare words one edit away from a much more common word.

Near words are found with an index of variable-length grams. Every word is
framed by two end marks. Its gram at a position starts with two characters and
grows while the gram so far is frequent in the vocabulary, up to ``MAX_GRAM``
characters. The dictionary holds the frequent grams alone, so it has a bounded
size, and the lists of words under the other grams are short.

Whether a gram grows depends on its own characters alone. So one inserted,
deleted or replaced character affects only the grams that cover it, and a near
word keeps all others, at the same distance from the word's beginning or end.
A word is listed under its rarest grams, as many as are needed for no single
edit to affect them all: of the grams that two near words share, the rarest is
then in the lists of both. Words that meet in a list are verified by their edit
distance.

Texts that are null or have no words add nothing. Repeated rows count as often
as they occur. The documents' other columns are not read.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.tables import stored
from lessonboard.llm.words import slices

# For each Latin-1 byte, itself if it is one of the letters A-Z, a-z and À-ÿ, A-Z in lower case, or else a space.
LETTERS = bytes(b if bytes([b]).isalpha() or b >= 0xC0 else 0x20 for b in range(256)).lower()
MIN_GRAM, MAX_GRAM = 2, 6
# A gram grows while more places of the vocabulary than this have it; more than this where the
# dictionary could otherwise pass its largest size.
FREQUENT = 400
MAX_DICTIONARY = 500_000
# Different words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000


def only_letters(text: str) -> bytes:
    """One Latin-1 byte for each character: its letter, A-Z in lower case, or a space between words."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, min_length: int = 1, min_count: int = 1) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, with A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                counts.update(only_letters(text or "").split())
            if len(counts) > COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
        yield counted()

    words = docs.select("text").mapInArrow(run, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    return words.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def frequent_grams(words: DataFrame, max_gram: int) -> dict[str, int]:
    """The dictionary: frequent grams of the framed words with their number of places, at most ``MAX_DICTIONARY``."""
    framed = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("framed"))
    starts = framed.select("framed", F.explode(F.sequence(F.lit(1), F.length("framed") - 1)).alias("at"))
    sizes = F.sequence(F.lit(MIN_GRAM), F.least(F.lit(max_gram), F.length("framed") - F.col("at") + 1))
    grams = starts.select("framed", "at", F.explode(sizes).alias("size")).select(F.substr("framed", "at", "size").alias("gram"))
    places = (words.agg(F.sum(F.length("word") + 1)).first()[0] or 0) * (max_gram - MIN_GRAM + 1)
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("places"))
    return dict(counts.where(F.col("places") > max(FREQUENT, places // MAX_DICTIONARY)).toPandas().itertuples(index=False))


def listed_grams(word: str, frequent: dict[str, int], max_gram: int) -> list[tuple[str, int]]:
    """The word's rarest grams, no single edit affecting them all, with their places in the framed word."""
    framed = f"^{word}$"
    grams = []
    for at in range(len(framed) - 1):
        end = at + MIN_GRAM
        while framed[at:end] in frequent and end < min(at + max_gram, len(framed)):
            end += 1
        gram = framed[at:end]
        # Grams outside the dictionary are equally rare; a checksum gives them an order.
        grams.append((frequent.get(gram, 0), zlib.crc32(gram.encode()), gram, at, end))
    first, last = 1, len(framed) - 1  # the characters that all grams so far cover; end marks are never edited
    for n, (_, _, _, at, end) in enumerate(sorted(grams), 1):
        first, last = max(first, at), min(last, end)
        if first >= last:
            break
    return [(gram, at) for _, _, gram, at, _ in sorted(grams)[:n]]


def _index(words: DataFrame, max_gram: int) -> DataFrame:
    """Each ``word`` under its listed grams, by distance from either end of the word."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, max_gram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (word, gram, place)
                for word in batch["word"].to_pylist()
                for gram, at in listed_grams(word, frequent.value, max_gram)
                for place in (at, at - len(word) - 2)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "gram", "place"])

    listed = words.select("word").mapInArrow(run, "word STRING, gram STRING, place BIGINT")
    return listed.select("word", F.length("word").alias("length"), F.xxhash64("gram", "place").alias("list"))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """Both directions ``word``, ``near`` of all pairs one edit apart; words have at least ``min_length`` characters."""
    if min_length < MIN_GRAM:
        raise ValueError(f"words need at least {MIN_GRAM} characters")
    index = stored(_index(words, min(MAX_GRAM, min_length)), "gram-index")
    other = index.withColumnsRenamed({"word": "near", "length": "near_length"})
    close = (F.abs(F.col("length") - F.col("near_length")) <= 1) & (F.col("word") < F.col("near"))
    met = index.join(other, "list").where(close)
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()
    pairs = stored(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form; chains have up to ``steps`` links.

    Every join doubles the links that a row has followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = stored(roots, "word-roots")
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with its more common spelling.

    Words have at least ``min_length`` characters and ``min_count``
    occurrences ``n``. ``n_near`` counts the words one edit away. ``form`` is
    the most common of them (of equals the smallest) if it occurs at least
    ``ratio`` times as often as the word, ``form_n`` its occurrences, and
    ``root`` the word at which following forms ends: the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as its variant")
    words = stored(count_words(docs, min_length, min_count), "words")
    counted = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words, min_length).join(counted, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.order") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    # Each link multiplies the occurrences, which bounds the length of a chain.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.where("form is not null"), int(math.log(most, ratio)) + 1)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
