"""The whole pipeline over small made-up tables, odd rows included."""

import corpus_pipeline
from tests.llm.test_operators import prose

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def _run(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    item, copied = prose(900, 30), prose(1, 150)
    texts = {i: prose(i, 150) for i in range(1, 31)}
    texts |= {40: f"{copied} more", 41: copied, 42: "too short", 43: None, 44: "", 45: f"{prose(45, 80)} {item} {prose(46, 80)}"}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [rows[4], (None, prose(700, 150), None, None, None)]
    result = _run(spark, tmp_path, rows, [(1, item), (2, None)])
    found = result.collect()
    clean = set(range(1, 31)) | {None}
    assert {r["doc_id"] for r in found} <= clean and len({r["doc_id"] for r in found}) > 15
    assert set(result.columns) >= {*DOCS.replace(" BIGINT", "").replace(" STRING", "").split(", "), "shard"}
    for shard in range(corpus_pipeline.SHARDS):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert _run(spark, tmp_path, [], []).count() == 0
