"""Every published table runs on empty tabs and gives an empty or lookup-only result."""

import pytest

from lessonboard.__main__ import TABLES
from lessonboard.plans import queries
from lessonboard.sources.tabs import ARCHIVE_SCHEMA, LIVE_SCHEMA, SCHEDULE_SCHEMA, SNAPSHOT_SCHEMA


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tabs"))
    for name, schema in [
        ("lesson_archive", ARCHIVE_SCHEMA), ("lesson_live", LIVE_SCHEMA),
        ("test_schedule", SCHEDULE_SCHEMA), ("live_snapshots", SNAPSHOT_SCHEMA),
    ]:
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([(1, "중학기초", "commoner")], "level_rank INT, book_key STRING, level STRING").write.parquet(f"{root}/vocab_levels.parquet")
    spark.createDataFrame([("초등", 1)], "class_code STRING, class_order INT").write.parquet(f"{root}/class_orders.parquet")
    spark.createDataFrame([], "student STRING").write.parquet(f"{root}/excluded_students.parquet")
    return root


@pytest.mark.parametrize("name", TABLES)
def test_empty_tabs(spark, empty_dir, name):
    df = getattr(queries, name)(spark, empty_dir)
    rows = df.collect()
    if name == "default_date":
        assert len(rows) == 1 and rows[0].default_date is None
    else:
        assert rows == []
