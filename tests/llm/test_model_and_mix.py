"""Language-model counts and source mixing in cases that small or odd slices and high rates bring about."""

import math
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonboard.llm.languages import learn
from lessonboard.llm.mixing import mix_sources
from lessonboard.llm.pitman_yor import score
from lessonboard.llm.sharding import place_documents

DOCS = "doc_id BIGINT, text STRING, source STRING, copy STRING"


def test_counts_and_base_score_equal_plain_python(spark):
    texts = ["The cat saw the dog", "the dog, the cat", None, "", "never seen words", "a CAT a dog a cow"]
    docs = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], DOCS).repartition(6, "doc_id")
    held_out = {2, 4}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, row in enumerate(tokens) if i not in held_out for w in row)
    n, v = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in score(docs, F.col("doc_id").isin(*held_out)).collect()}
    assert len(rows) == len(texts)
    for i, row in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(row), sum(w in counts for w in row), n)
        base = sum(math.log10((counts[w] + 1) / (n + 1 * (v + 1))) for w in row)
        assert r.base_score == pytest.approx(base, rel=1e-5) and r.score < 0


@pytest.mark.parametrize("texts", [[None], ["new words only"], [None, "one"]])
def test_scores_without_training_text(spark, texts):
    docs = spark.createDataFrame([(i, t, "s", "c") for i, t in enumerate(texts)], DOCS)
    rows = score(docs, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.score) for r in rows] == [(0, 0, 0.0)] * len(texts)


@pytest.mark.parametrize("rate", [0.5, 3.0, 400.0])
def test_copies_follow_the_poisson_distribution(spark, rate):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(None).cast("string").alias("source"))
    rates = spark.createDataFrame([(None, rate)], "source STRING, rate DOUBLE")
    drawn = dict(map(tuple, mix_sources(docs, rates).groupBy("doc_id").count().collect()))
    copies = [drawn.get(i, 0) for i in range(4000)]
    assert statistics.mean(copies) == pytest.approx(rate, rel=0.06)
    assert statistics.variance(copies) == pytest.approx(rate, rel=0.12)


def test_rows_without_id_and_own_columns(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "s", f"own {i}") for i in range(400)], DOCS)
    mixed = mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source STRING, rate DOUBLE"))
    assert mixed.columns == [*docs.columns, "copy_number"]
    rows = mixed.collect()
    assert 330 < len(rows) < 470 and 200 < len({r.text for r in rows}) < 300
    assert all(r.copy == r.text.replace("text", "own") for r in rows)


def test_language_model_does_not_depend_on_partitions(spark):
    texts = ["ab", "", "the cat", None, "die Katze", "x", "le chat et le chien", "yz"]
    docs = spark.createDataFrame([(t, "de" if i % 3 else "en") for i, t in enumerate(texts * 5)], "text STRING, lang STRING")
    one, many = learn(docs.coalesce(1)), learn(docs.repartition(7))
    assert one.names == many.names and np.array_equal(one.log_chance, many.log_chance)


def test_shards_keep_the_documents_own_columns(spark):
    docs = spark.createDataFrame([(i, "t", i, -i, "r") for i in range(50)], "doc_id BIGINT, text STRING, _range INT, start INT, row STRING")
    placed = place_documents(docs, [1.0] * 3)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = placed.collect()
    assert all((r._range, r.start, r.row) == (r.doc_id, -r.doc_id, "r") for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
