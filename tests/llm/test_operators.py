"""The corpus operators against plain Python on small made-up texts, odd rows included."""

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lessonboard.llm import idfiles, jaccard, languages, leaks, lengths, mixing, pitman_yor, quality, repeats, sharding
from lessonboard.llm.encoding import default_tokenizer
from lessonboard.llm.words import find_words

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, hash STRING, node INT"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def texts():
    base = [prose(i, 120) for i in range(12)]
    near = base[0].split()
    near[60] = "changed"
    shared = prose(99, 60)
    return [
        *base, " ".join(near), base[1], base[1].upper(), f"{prose(50, 30)}\n{shared} end", f"{shared} {prose(51, 40)}",
        None, "", " \t\n", "one", "one two three", "one two three", "x" * 50_000, prose(7, 9000), "ä é 漢字 <|endoftext|> it's",
        "same line here\n" * 40,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "a" if i % 3 else None, None, "x", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages_equal_a_search_of_all_windows(docs, empty):
    words = {i: WORD.findall(t or "") for i, t in enumerate(texts())}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    found = by_id(repeats.removal_digests(docs))
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone).encode()
        assert tuple(found[i])[1:] == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeats.removal_digests(empty).count() == 0


@pytest.mark.parametrize("n_words", [3, 7])
def test_short_text_alone_in_its_partition_keeps_its_words(spark, n_words):
    alone = spark.createDataFrame([(1, prose(1, n_words))], SCHEMA.split(", lang")[0]).coalesce(1)
    assert [r["n_removed"] for r in repeats.removal_digests(alone).collect()] == [0]


def test_near_copies_equal_all_pairs(docs, empty):
    words = [WORD.findall((t or "").lower()) for t in texts()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    name = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    found = by_id(jaccard.near_copies(docs))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(s), name[i]) for i, s in enumerate(sets)}
    assert jaccard.near_copies(empty).count() == 0


@pytest.mark.parametrize("values", [[], [7], list(range(300)), [5] * 255 + [2**32 - 1], [0, 2**31, 2**32 - 1] * 200])
def test_packed_ids_come_back(values):
    ids = np.array(values, np.uint32)
    assert (idfiles.unpack(idfiles.pack(ids), len(ids)) == ids).all()


def test_id_files_hold_what_the_tokenizer_gives(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    idfiles.write_ids(docs.distinct(), str(tmp_path / "ids"), default_tokenizer(), 1)
    start, found = 0, by_id(idfiles.read_checksums(spark, str(tmp_path / "ids")))
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    idfiles.write_ids(empty, str(tmp_path / "none"), default_tokenizer(), 1)
    assert idfiles.read_ids(spark, str(tmp_path / "none")).count() == 0
    limits = lengths.context_limits(lengths.length_histogram(docs.distinct(), default_tokenizer())).cache()
    assert {r["tokens_total"] for r in limits.collect()} == {start - len(texts())}
    whole = lengths.limit_at(limits, 10**6).first()
    assert (whole["docs_within"], whole["tokens_truncated"]) == (len(texts()), start - len(texts()))


def test_shards_are_gapless_and_grow_only_into_the_new_one(docs, spark):
    rows = sharding.assign_shards(spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")), [1.0] * 8).collect()
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 450
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {8}
    assert sharding.assign_shards(docs, [1.0, 0.0]).where("shard = 1").count() == 0


def test_quality_measures_by_hand(docs, empty):
    found = by_id(quality.quality_verdicts(docs))
    for i, text in enumerate(texts()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 5000 else set()
        covered = {j for k, w in enumerate(windows) if w in twice for j in range(k, k + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
    assert found[0]["kept"] and not found[17]["kept"] and not found[26]["kept"]
    assert quality.keep_good(empty).columns == empty.columns and quality.keep_good(empty).count() == 0


def test_limits_follow_each_group_and_its_language(spark):
    # Symbols are a fifth of one source and rare in the other; each source's own outlier goes.
    marked = lambda seed, n: " ".join(f"{w}#" if k < n else w for k, w in enumerate(prose(seed, 100).split()))
    rows = [(i, marked(i, 60 + i % 9), "en", "code") for i in range(150)] + [(1000 + i, marked(i, i % 3), "en", "news") for i in range(300)]
    rows += [(2000, marked(1, 100) + " ####" * 60, "en", "code"), (2001, marked(2, 70), "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING")
    measures = quality.text_measures(docs)
    assert {r["doc_id"] for r in quality.judge(measures, quality.limits(measures)).where("not kept").collect()} == {2000, 2001}

    shares = {}
    for r in measures.collect():
        shares.setdefault(r["source"], []).append(r["n_symbols"] / r["word_chars"])
    shares["both"] = shares["code"] + shares["news"]

    def highest(values):
        low, high = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        return high + 6 * max(high - low, 0.01)

    for r in quality.limits(measures).collect():
        own = shares[r["source"]]
        want = (len(own) * highest(own) + 20 * highest(shares["both"])) / (len(own) + 20)
        assert abs(r["max_symbol_share"] - want) < 0.05 * want


def test_language_model_is_a_distribution_and_beats_counts(spark, empty):
    # Every possible text of one word: known words and one unknown share probability 1 before the end.
    train = [(i, " ".join(["the cat sat"] * 5 + [f"w{i}"])) for i in range(40)]
    words = sorted({w for _, t in train for w in t.split()}) + ["never-seen"]
    rows = train + [(100 + i, w) for i, w in enumerate(words)] + [(999, "")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = by_id(pitman_yor.score(docs, held_out=F.col("doc_id") >= 100))
    model, contexts, table = pitman_yor.train(docs.where("doc_id < 100"))
    root = table.select(F.posexplode("parent").alias("s", "p")).groupBy("s").agg(F.sum("p").alias("p")).orderBy("s").collect()
    assert np.allclose([r["p"] for r in root] + model.root_unknown(), 1, atol=1e-6)
    assert found[0]["score"] > found[0]["base_score"] and not found[0]["held_out"]
    assert found[999]["n_tokens"] == 1 and found[100]["held_out"]
    assert pitman_yor.score(empty, held_out=F.lit(False)).count() == 0


def test_every_previous_word_has_its_own_context(spark):
    # 80 words, all equally frequent, each followed by a partner of its own.
    train = [(i, " ".join(f"a{(i + k) % 80} b{(i + k) % 80}" for k in range(0, 80, 7))) for i in range(80)]
    asked = [(1000 + i, f"a{i} b{i}") for i in range(80)] + [(2000 + i, f"a{i} b{(i + 1) % 80}") for i in range(80)]
    docs = spark.createDataFrame(train + asked, "doc_id BIGINT, text STRING")
    found = by_id(pitman_yor.score(docs, held_out=F.col("doc_id") >= 1000))
    assert all(found[1000 + i]["score"] > found[2000 + i]["score"] + 1 for i in range(80))


def test_rare_pairs_score_the_same_joined_or_broadcast(docs, monkeypatch):
    held_out = F.col("doc_id") % 4 == 1
    whole = by_id(pitman_yor.score(docs, held_out))
    monkeypatch.setattr(pitman_yor, "HEAD_PAIRS", 50)
    for i, r in by_id(pitman_yor.score(docs, held_out)).items():
        assert np.allclose(r[2:], whole[i][2:], rtol=1e-5)


def test_rare_words_score_the_same_joined_or_broadcast(docs, monkeypatch):
    held_out = F.col("doc_id") % 4 == 1
    whole = by_id(pitman_yor.score(docs, held_out))
    monkeypatch.setattr(pitman_yor, "HEAD_WORDS", 20)
    monkeypatch.setattr(pitman_yor, "HEAD_PAIRS", 50)
    for i, r in by_id(pitman_yor.score(docs, held_out)).items():
        assert r[:5] == whole[i][:5] and np.allclose(r[5:], whole[i][5:], rtol=1e-5)


def test_pairs_seen_once_are_not_stored(spark):
    docs = spark.createDataFrame([(0, "a b a b c d"), (1, "c d e f"), (2, "e f g")], "doc_id BIGINT, text STRING")
    _, pairs, words = pitman_yor.train(docs.where("doc_id < 2"), docs.where("doc_id = 2"))
    # a b and c d come twice in training; e f comes once there and in the other text.
    assert sorted(r["n"] for r in pairs.collect()) == [1, 2, 2]
    assert words.count() == 7


def test_leaks_are_found_whole_and_clean_texts_left(spark, docs, empty):
    items = spark.createDataFrame([(1, texts()[3][:200].rsplit(" ", 1)[0]), (2, prose(1234, 30)), (3, None), (4, "one two")], "item_id BIGINT, text STRING")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, items).collect()} == {(3, 1), (21, 4), (22, 4)}
    assert leaks.find_leaks(docs, items.limit(0)).count() == leaks.find_leaks(empty, items).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up questions.
    asked = ["Who wrote Emma?", "日本で一番高い山は何ですか。", "法国的首都是哪里？", "Who wrote Emma?"]
    rows = [f"{prose(1, 50)} who wrote emma {prose(2, 50)}", "昨日、日本で一番高い山は何ですかと聞かれた。", "问：法国的首都是哪里？答：巴黎。", "Emma wrote: who?", "日本の山は高い。"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id BIGINT, text STRING")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id BIGINT, text STRING")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, items).collect()} == {(0, 0), (0, 3), (1, 1), (2, 2)}


def test_scores_do_not_depend_on_the_block_of_an_item(spark, monkeypatch):
    texts = [f"{prose(i, 12, 40)} {prose(100 + i, 5 + i)}" for i in range(30)]
    docs = spark.createDataFrame([(i, t.rsplit(" ", 4)[0]) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id BIGINT, text STRING")
    scores = lambda: {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in leaks.find_leaks(docs, items).collect()}
    whole = scores()
    monkeypatch.setattr(leaks, "ITEMS_AT_ONCE", 10)
    assert len(whole) >= 20 and scores() == whole


def test_a_long_item_does_not_widen_the_search_for_short_ones(spark):
    item = [f"q{i}" for i in range(10)]
    apart = [*item[:5], *prose(1, 300).split(), *item[5:]]
    docs = spark.createDataFrame([(1, " ".join(apart)), (2, f"{prose(2, 300)} {' '.join(item)}")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(3, 5000, 9000))], "item_id BIGINT, text STRING")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, items).collect()} == {(2, 1)}


def test_rows_without_id_are_judged_by_their_text(spark):
    item = prose(1234, 30)
    rows = [(None, prose(1, 120)), (None, "too short"), (None, f"{prose(2, 60)} {item} {prose(3, 60)}"), (7, prose(4, 120))]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    good = quality.keep_good(docs)
    assert {r["text"] for r in good.collect()} == {rows[k][1] for k in (0, 2, 3)}
    items = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    assert {r["text"] for r in leaks.drop_leaks(good, items).collect()} == {rows[k][1] for k in (0, 3)}


def test_mix_reaches_its_weights_and_repeats_itself(spark, docs, empty):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") < 3000, "big").otherwise("small").alias("source"))
    rates = mixing.source_rates(rows, {"big": 0.5, "small": 0.5})
    one, two = (sorted(map(tuple, mixing.mix_sources(rows, rates, seed=3).collect())) for _ in range(2))
    assert one == two and abs(sum(r[2] == "small" for r in one) / len(one) - 0.5) < 0.05
    assert mixing.mix_sources(docs, mixing.source_rates(docs)).columns == [*docs.columns, "copy"]
    assert mixing.mix_sources(empty, mixing.source_rates(empty)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, empty):
    make = lambda letters, seed, n=60: " ".join("".join(random.Random(f"{letters}{seed}{k}").choices(letters, k=6)) for k in range(n))
    rows = [(i, make("abcdef" if i % 2 else "uvwxyz", i), "one" if i % 2 else "two") for i in range(60)]
    rows += [(100, None, None), (101, "12 34", "one"), (102, make("abcdef", "a", 80) + " " + make("uvwxyz", "b", 40), None)]
    found = by_id(languages.predict_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"), F.col("doc_id") % 5 == 0))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:60])
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"
    assert found[102]["lang_pred"] == "one" and abs(found[102]["score"] - 2 / 3) < 0.05
    assert languages.predict_languages(empty, F.lit(False)).count() == 0


def test_words_are_hashed_alike_and_in_little_memory():
    long = ["x" * 70_000, "y" * 65_535, "z"]
    text = " ".join(long + prose(3, 200_000).split())
    tracemalloc.start()
    words = find_words(pa.array([text]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * len(text)
    for i in 0, 1, 2, 3, 100_000, 200_002:
        assert words.hash[i] == find_words(pa.array([text.split()[i]])).hash[0]
