"""Scores texts with a hierarchical Pitman-Yor language model.

A restaurant stands for a context: the word before. Every word seen in training
has one. A word's occurrences after a context are customers who sit at tables;
each table is one customer of the parent restaurant, which all contexts share
and which backs off to an even distribution over the known words and one unknown
word. Frequent combinations thus keep their own counts, rare ones follow the
parent.

**Seating** is Gibbs sampling in blocks: all customers of one word in one
context leave and are seated anew, given the tables of everyone else after the
last sweep; a sweep seats all blocks side by side. Up to 64
customers are drawn from the exact distribution of their number of tables; more
are added in doubling groups. A single customer always has one table, so only
combinations seen twice or more are drawn. Draws come from hashes, so a task
that runs again seats the same. Predictive probabilities are averaged over
several samples, which are chains of their own.

**Size**: combinations and words are tables that Spark groups and joins; no part
of the model has to fit into one machine. A combination seen once always has one
table, so only those seen more often, or once and in a text that is not learned
from, are stored; the single ones of a word are its count less the others. Up to
a fixed number of frequent words have numbers in place of hashes, and their
figures are broadcast, like the most frequent combinations and a bitmap of the
stored ones. With these most tokens are scored where their text is read; only the
others are shuffled.

Texts are lower-cased (A-Z) words and one end each; a null text has the end
alone. Rows that share a ``doc_id`` are one document, with the mean of their
figures. Without training text every word is unknown and all scores are 0.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.llm.bitmaps import bitmap_of, may_contain
from lessonboard.llm.tables import map_arrow, stored
from lessonboard.llm.words import find_words, mix, signed

HEAD_PAIRS = 1 << 20
WORD_BITS = 19
HEAD_WORDS = 1 << WORD_BITS
SAMPLES = 4
SWEEPS = 3
STRENGTH = 1.0
EXACT = 64
END = np.uint64(0xE4D << 52)  # far from the numbers of frequent words


def _log_tables(discount: float) -> np.ndarray:
    """Log number of weighted seatings of ``c`` customers at ``t`` tables, for all up to ``EXACT``."""
    log = np.full((EXACT + 1, EXACT + 1), -np.inf)
    log[1, 1] = 0
    t = np.arange(EXACT + 1)
    with np.errstate(divide="ignore"):
        for c in range(1, EXACT):
            log[c + 1] = np.log(np.maximum(c - t * discount, 0)) + log[c]
            log[c + 1, 1:] = np.logaddexp(log[c + 1, 1:], log[c, :-1])
    return log


def _uniform(key: np.ndarray) -> np.ndarray:
    return ((mix(key) >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def seat(customers: np.ndarray, fresh: np.ndarray, key: np.ndarray, discount: float, log_tables: np.ndarray) -> np.ndarray:
    """Draws the number of tables of each block; ``fresh`` is the weight of a new table."""
    tables = np.ones(len(customers))
    several = np.flatnonzero(customers > 1)
    several = several[np.argsort(customers[several])]  # few customers need few columns
    c, draw = customers[several], _uniform(key[several])
    for at in range(0, len(several), 1 << 14):
        part = slice(at, at + (1 << 14))
        most = int(min(c[part][-1], EXACT))
        weight = log_tables[np.minimum(c[part], EXACT), 1 : most + 1]
        weight = weight + np.arange(1, most + 1) * np.log(fresh[several[part]])[:, None]
        share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[several[part]] = 1 + (share < (draw[part] * share[:, -1])[:, None]).sum(axis=1)
    seated = EXACT
    while len(many := np.flatnonzero(customers > seated)):
        group = np.minimum(customers[many] - seated, seated)
        chance = fresh[many] / (fresh[many] + seated + group / 2 - discount * tables[many])
        noise = np.sqrt(12) * (_uniform(key[many] + np.uint64(seated)) - 0.5) * np.sqrt(group * chance)
        tables[many] += np.clip(np.rint(group * chance + noise), 0, group)
        seated *= 2
    return np.minimum(tables, customers)


@dataclass
class Model:
    """Everything that is the same for all words."""

    n_tokens: int
    n_words: int
    discount: float
    root_discount: float
    unknown: float  # share of the even distribution that goes to the unknown word
    totals: list[float]  # tables of all contexts, per sample
    frequent: Broadcast  # sorted hashes of the frequent words

    def root(self, tables, total: float):
        """The parent's probability of known words (an array or a column) with so many tables in all contexts."""
        spread = (STRENGTH + self.root_discount * self.n_words) * (1 - self.unknown) / max(self.n_words, 1)
        return (tables + (spread - self.root_discount)) / (STRENGTH + total)

    def root_unknown(self) -> np.ndarray:
        return (STRENGTH + self.root_discount * self.n_words) * self.unknown / (STRENGTH + np.array(self.totals))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a slice: their text's row and the word."""
    words = find_words(texts, lower=True)
    return np.repeat(np.arange(words.n_rows), words.counts + 1), np.insert(words.hash, words.first[1:], END)


def _number(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each frequent word's place among the sorted hashes ``frequent``; all others keep their hash."""
    if not len(frequent):
        return words
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[place] == words, place.astype(np.uint64), words)


def _hashes(numbers: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Turns numbers back into hashes, so that draws do not depend on which words are frequent."""
    hashes, known = numbers.copy(), numbers < HEAD_WORDS
    hashes[known] = frequent[numbers[known]]
    return np.where(hashes == END, END >> np.uint64(52), hashes)


def _is_frequent(word: str) -> Column:
    return F.col(word).between(0, HEAD_WORDS - 1)


def _before(words: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The word before each; the first one follows an end."""
    return np.concatenate((end, words[:-1]))


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context) ^ word)


def _count_words(texts: DataFrame) -> DataFrame:
    """``word``, a hash, and its count ``n``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        word, n = np.unique(_tokens(batch["text"])[1], return_counts=True)
        return pa.RecordBatch.from_pydict({"word": pa.array(signed(word)), "n": pa.array(n)})

    return map_arrow(texts.select("text"), run, "word BIGINT, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def _count_pairs(texts: DataFrame, frequent: Broadcast, learn: bool) -> DataFrame:
    """The pairs of each slice with their count: ``n`` in texts to learn from, ``others`` in all others.

    Two frequent words share the BIGINT ``context``, and ``word`` is null: these rows take half the room in a shuffle.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        word = _number(_tokens(batch["text"])[1], frequent.value)
        context = _before(word, _number(np.full(1, END), frequent.value))
        _, at, n = np.unique(_pair(context, word), return_index=True, return_counts=True)
        context, word = context[at], word[at]
        both = (context < HEAD_WORDS) & (word < HEAD_WORDS)
        context = np.where(both, context << np.uint64(WORD_BITS) | word, context)
        return pa.RecordBatch.from_pydict({
            "context": pa.array(signed(context)), "word": pa.array(signed(word), mask=both),
            "n": pa.array(n * learn), "others": pa.array(n * (not learn)),
        })

    return map_arrow(texts.select("text"), run, "context BIGINT, word BIGINT, n BIGINT, others BIGINT")


def _with_words(pairs: DataFrame, own: DataFrame, parent: DataFrame) -> DataFrame:
    """``pairs`` with the figures ``own`` of their ``context`` and ``parent`` of their ``word``, null for unknown ones.

    Those of frequent words are broadcast, so that only pairs with another word are shuffled.
    """
    frequent = _is_frequent("context") & _is_frequent("word")
    near = pairs.where(frequent)
    for words, key in (own, "context"), (parent, "word"):
        near = near.join(F.broadcast(words.where(_is_frequent(key))), key)
    return near.unionByName(pairs.where(~frequent).join(own, "context", "left").join(parent, "word", "left"))


def _draw(pairs: DataFrame, seats: DataFrame, model: Model, sweep: int) -> DataFrame:
    """Seats the customers of all pairs anew: ``context``, ``word``, ``n`` and the tables per sample, ``t0`` and so on.

    ``pairs`` has the tables they leave; with none, as before the first sweep, nobody has been seated yet.
    """

    def run(batches):
        log_tables = _log_tables(model.discount)
        for batch in batches:
            context, word = (batch[k].to_numpy().view(np.uint64) for k in ("context", "word"))
            n, drawn = batch["n"].to_numpy(), {}
            key = _pair(_hashes(context, model.frequent.value), _hashes(word, model.frequent.value))
            for s, total in enumerate(model.totals):
                left = batch[f"t{s}"].to_numpy()
                others = batch[f"k{s}"].to_numpy() - left
                # A word that no one else has a table for is as likely as the even distribution has it.
                fresh = STRENGTH + model.discount * (batch[f"c{s}"].to_numpy() - left)
                fresh = fresh * model.root(np.maximum(others, model.root_discount), total - left)
                tables = seat(n, fresh, key + np.uint64((sweep * SAMPLES + s) << 32), model.discount, log_tables)
                drawn[f"t{s}"] = pa.array(tables.astype(np.int64))
            yield pa.RecordBatch.from_pydict({k: batch[k] for k in ("context", "word", "n")} | drawn)

    own = seats.select(F.col("word").alias("context"), *(f"c{s}" for s in range(SAMPLES)))
    parent = seats.select("word", *(f"k{s}" for s in range(SAMPLES)))
    tables = ", ".join(f"t{s} BIGINT" for s in range(SAMPLES))
    return _with_words(pairs, own, parent).mapInArrow(run, f"context BIGINT, word BIGINT, n BIGINT, {tables}")


def _seats(words: DataFrame, drawn: DataFrame) -> DataFrame:
    """Tables per word and sample: ``c0`` and so on in its own restaurant, ``k0`` and so on that serve it in all.

    A word is a context as often as it occurs, and each customer has a table, less those who share one.
    """
    each, none = range(SAMPLES), F.lit(0).cast("long")
    shared = [F.col(f"t{s}") - F.col("n") for s in each]
    own = F.struct(F.col("context").alias("word"), *(k.alias(f"c{s}") for s, k in enumerate(shared)), *(none.alias(f"k{s}") for s in each))
    served = F.struct("word", *(none.alias(f"c{s}") for s in each), *(k.alias(f"k{s}") for s, k in enumerate(shared)))
    rows = drawn.select(F.explode(F.array(own, served)).alias("row")).select("row.*", none.alias("n"))
    alone = words.select("word", *(F.col("n").alias(f"{k}{s}") for k in "ck" for s in each), "n")
    names = ["n", *(f"{k}{s}" for k in "ck" for s in each)]
    return stored(rows.unionByName(alone).groupBy("word").agg(*(F.sum(k).alias(k) for k in names)), "seats")


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The least ``n`` from which on at most ``most`` rows are left."""
    least, total = None, 0
    for n, size in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        total += size
        if total > most:
            return least or n + 1
        least = n
    return least or 1


def train(texts: DataFrame, others: DataFrame | None = None) -> tuple[Model, DataFrame, DataFrame]:
    """The model, the table of word pairs and the word table.

    Pairs have ``context``, ``word``, their count ``n`` and ``tables``, the mean
    over all samples. Those seen once are there only if ``others`` have them too.
    Words have their count ``n`` and, per sample, ``parent``, their probability
    in the parent, and ``back_off``, the probability that the parent chooses the
    word after them.
    """
    counts = stored(_count_words(texts), "word-counts")
    size = lambda k: F.coalesce(F.sum((F.col("n") == k).cast("long")), F.lit(0))
    n_tokens, n_words, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), size(1), size(2)).first()
    head = counts.where(F.col("n") >= _least_frequent(counts, HEAD_WORDS)).select("word").toArrow()
    frequent = texts.sparkSession.sparkContext.broadcast(np.sort(head["word"].to_numpy().view(np.uint64)))

    def number(batches):
        for batch in batches:
            word = _number(batch["word"].to_numpy().view(np.uint64), frequent.value)
            yield pa.RecordBatch.from_pydict({"word": pa.array(signed(word)), "n": batch["n"]})

    words = counts.mapInArrow(number, "word BIGINT, n BIGINT")
    every = _count_pairs(texts, frequent, True)
    every = every.unionByName(_count_pairs(others, frequent, False)) if others is not None else every
    every = every.groupBy("context", "word").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))
    pairs = stored(every.where("n > 1 or n = 1 and others > 0").select(
        F.when(F.col("word").isNull(), F.shiftright("context", WORD_BITS)).otherwise(F.col("context")).alias("context"),
        F.coalesce("word", F.col("context").bitwiseAND(F.lit((1 << WORD_BITS) - 1))).alias("word"), "n",
    ), "word-pairs")
    several, doubles = pairs.where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)), size(2)).first()
    singles = n_tokens - several
    discount = min(0.95, max(0.1, singles / max(1, singles + 2 * doubles)))
    root_discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
    # Words seen once tell how often the next word is a new one.
    unknown = min(0.9, max(once, 1) / max(1.0, discount * root_discount * n_words)) if n_words else 1.0
    model = Model(n_tokens, n_words, discount, root_discount, unknown, [float(n_tokens)] * SAMPLES, frequent)

    each, none = range(SAMPLES), F.lit(0).cast("long")
    guess = F.least(F.col("n").cast("double"), F.pow("n", F.lit(0.8))).cast("long")
    seats = words.select("word", *(guess.alias(f"c{s}") for s in each), *(F.col("n").alias(f"k{s}") for s in each))
    drawn = pairs.where("n > 1").select("context", "word", "n", *(none.alias(f"t{s}") for s in each))
    for sweep in range(SWEEPS):
        drawn = stored(_draw(drawn, seats, model, sweep), "tables")
        seats = _seats(words, drawn)
        totals = seats.agg(*(F.coalesce(F.sum(f"k{s}"), F.lit(0)) for s in each)).first()
        model = replace(model, totals=[float(t) for t in totals])

    parent = F.array(*(model.root(F.col(f"k{s}"), t) for s, t in enumerate(model.totals)))
    back_off = F.array(*((STRENGTH + discount * F.col(f"c{s}")) / (STRENGTH + F.col("n")) for s in each))
    mean = sum((F.col(f"t{s}") for s in each), F.lit(0)) / SAMPLES
    tables = drawn.select("context", "word", "n", mean.alias("tables")).unionByName(
        pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    )
    return model, tables, seats.select("word", "n", parent.alias("parent"), back_off.alias("back_off"))


def _chances(model: Model, tokens: DataFrame, words: DataFrame) -> DataFrame:
    """``tokens`` with ``n_known`` (1 if training has the word) and both log10 probabilities."""
    own = words.select(F.col("word").alias("context"), F.col("n").alias("customers"), "back_off")
    parent = words.select("word", F.col("n").alias("n_word"), "parent")
    customers, n_word = (F.coalesce(k, F.lit(0)) for k in ("customers", "n_word"))
    chance = (F.col("n") - model.discount * F.col("tables")) / (STRENGTH + customers)
    for s, unknown in enumerate(model.root_unknown().tolist()):
        chance += F.coalesce(F.col("back_off")[s], F.lit(1.0)) * F.coalesce(F.col("parent")[s], F.lit(unknown)) / SAMPLES
    return _with_words(tokens, own, parent).withColumns({
        "n_known": F.col("n_word").isNotNull().cast("long"),
        "base_score": F.log10((n_word + 1) / F.lit(float(model.n_tokens + model.n_words + 1))),
        "score": F.log10(chance),
    })


@dataclass
class Shared:
    """What tasks need to score most tokens by themselves; the first three are of frequent words, by number."""

    customers: np.ndarray
    back_off: np.ndarray
    parent: np.ndarray
    pairs: np.ndarray  # sorted hashes of the most frequent pairs
    seated: np.ndarray  # their counts, less the discounts


def _share(model: Model, pairs: DataFrame, words: DataFrame) -> Shared:
    rows = words.where(_is_frequent("word")).select(
        "word", F.col("n").cast("double").alias("n"), F.col("parent").cast("array<float>"), F.col("back_off").cast("array<float>")
    ).toArrow()
    at, flat = np.argsort(rows["word"].to_numpy()), lambda k: rows[k].combine_chunks().flatten().to_numpy().reshape(-1, SAMPLES)
    seated = F.col("n") - model.discount * F.col("tables")
    head = pairs.where(F.col("n") >= _least_frequent(pairs, HEAD_PAIRS)).select("context", "word", seated.alias("seated")).toArrow()
    known = _pair(*(head[k].to_numpy().view(np.uint64) for k in ("context", "word")))
    order = np.argsort(known)
    return Shared(rows["n"].to_numpy()[at], flat("back_off")[at], flat("parent")[at], known[order], head["seated"].to_numpy()[order])


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learns from the documents outside ``held_out`` and scores all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` (log10 probability by
    counts plus one) and ``score`` (the model's).
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, pairs, words = train(docs.where("not held_out"), docs.where("held_out"))
    share = docs.sparkSession.sparkContext.broadcast(_share(model, pairs, words))

    def hashes(batches):
        for batch in batches:
            pair = _pair(*(batch[k].to_numpy().view(np.uint64) for k in ("context", "word")))
            yield pa.RecordBatch.from_pydict({"pair": pa.array(signed(pair))})

    in_table = bitmap_of(pairs.select("context", "word").mapInArrow(hashes, "pair BIGINT"), F.col("pair"))

    def look_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """All tokens, which of them can be scored here, and their customers less the discount."""
        head, (row, word) = share.value, _tokens(batch["text"])
        word = _number(word, model.frequent.value)
        context = _before(word, _number(np.full(1, END), model.frequent.value))
        # A pair outside the table was seen once if its text was learned from, else never.
        seated = ~batch["held_out"].to_numpy(zero_copy_only=False)[row] * (1 - model.discount)
        here = np.flatnonzero((context < HEAD_WORDS) & (word < HEAD_WORDS))
        pair = _pair(context[here], word[here])
        kept = may_contain(in_table.value, pair)
        pair, asked, here = pair[kept], here[kept], here[~kept]
        if len(head.pairs):
            place = np.minimum(np.searchsorted(head.pairs, pair), len(head.pairs) - 1)
            found = head.pairs[place] == pair
            seated[asked[found]] = head.seated[place[found]]
            here = np.concatenate((here, asked[found]))
        return row, context, word, here, seated

    def near(batch: pa.RecordBatch) -> pa.RecordBatch:
        head, size = share.value, batch.num_rows
        row, context, word, here, seated = look_up(batch)
        before, after, known = context[here], word[here], np.flatnonzero(word < HEAD_WORDS)
        chance = seated[here] / (STRENGTH + head.customers[before])
        chance += np.einsum("ij,ij->i", head.back_off[before], head.parent[after]) / SAMPLES
        base = np.log10((head.customers[word[known]] + 1) / (model.n_tokens + model.n_words + 1))
        # Without any such token, numpy would count in whole numbers.
        total = lambda at, x: pa.array(np.bincount(row[at], x, size).astype(np.float64))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "held_out": batch["held_out"], "copies": pa.array(np.ones(size, np.int64)),
            "n_tokens": pa.array(np.bincount(row, minlength=size)), "n_known": pa.array(np.bincount(row[known], minlength=size)),
            "base_score": total(known, base), "score": total(here, np.log10(chance)),
        })

    def rest(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, context, word, here, _ = look_up(batch)
        left = np.ones(len(row), bool)
        left[here] = False
        at = pa.array(row[left])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(at), "once": pc.invert(batch["held_out"]).take(at).cast(pa.int64()),
            "context": pa.array(signed(context[left])), "word": pa.array(signed(word[left])),
        })

    kind = dict(docs.dtypes)["doc_id"]
    sums = "copies BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
    far = map_arrow(docs, rest, f"doc_id {kind}, once BIGINT, context BIGINT, word BIGINT").join(pairs, ["context", "word"], "left")
    far = far.withColumns({"n": F.coalesce("n", "once"), "tables": F.coalesce("tables", "n", "once")})
    # What depends on a frequent word alone has been counted with its text.
    new, none = ~_is_frequent("word"), F.lit(0).cast("long")
    far = _chances(model, far, words).select(
        "doc_id", F.lit(None).cast("boolean").alias("held_out"), none.alias("copies"), none.alias("n_tokens"),
        F.when(new, F.col("n_known")).otherwise(0).alias("n_known"),
        *(F.when(of, F.col(k)).otherwise(0).cast("float").cast("double").alias(k) for k, of in (("base_score", new), ("score", F.lit(True)))),
    )
    names = ["copies", "n_tokens", "n_known", "base_score", "score"]
    total = map_arrow(docs, near, f"doc_id {kind}, held_out BOOLEAN, {sums}").unionByName(far)
    total = total.groupBy("doc_id").agg(F.max("held_out").alias("held_out"), *(F.sum(k).alias(k) for k in names))
    return total.select(
        "doc_id", "held_out", *((F.col(k) / F.col("copies")).cast("long").alias(k) for k in names[1:3]),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), *((F.col(k) / F.col("copies")).alias(k) for k in names[3:]),
    )
