"""Path spellings, odd dates, extreme ranges and captures that arrive in parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lessonboard.functions.dates import parse_date_text
from lessonboard.operators.classify import comprehensive_keys
from lessonboard.sources.tabs import SNAPSHOT_SCHEMA, read_archive
from lessonboard.streaming.live import _capture_handler


def test_paths_with_and_without_scheme_read_the_same_archive(spark, small_dir):
    counts = {read_archive(spark, f"{p}{small_dir}/lesson_archive.parquet").count() for p in ("", "file:", "file://")}
    assert len(counts) == 1 and counts.pop() > 0
    assert read_archive(spark, f"file:{small_dir}/no_such_tab.parquet").count() == 0


@pytest.mark.parametrize("text, day", [("#2026-1-5", None), ("0000-01-01", None), ("2026. 1. 5", dt.date(2026, 1, 5))])
def test_dates(spark, text, day):
    row = spark.createDataFrame([(text,)], "t STRING").select(parse_date_text(F.col("t")).alias("d")).first()
    assert row["d"] == day


def test_extreme_range_does_not_stop_the_query(spark):
    low, high = -(2**31), 2**31 - 1
    rows = [("a", dt.date(2026, 1, 5), low, high), ("b", dt.date(2026, 1, 5), 1, 10)]
    keys = comprehensive_keys(spark.createDataFrame(rows, "student STRING, test_date DATE, range_start INT, range_end INT"))
    assert "b" in {r["student"] for r in keys.collect()}


def test_capture_in_two_batches_is_published_whole(spark, tmp_path):
    seen = []
    handler = _capture_handler("", str(tmp_path), lambda s, t, capture, out: seen.append({r["row_no"] for r in capture.collect()}))
    width = len(SNAPSHOT_SCHEMA.fields)

    def batch(capture, *numbers):  # made-up capture rows with nothing but their numbers
        names = [f.name for f in SNAPSHOT_SCHEMA.fields]
        rows = [[None] * width for _ in numbers]
        for row, n in zip(rows, numbers):
            row[names.index("snapshot_id")], row[names.index("row_no")] = capture, n
        return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)

    handler(batch(1, 1), 0)
    handler(batch(2, 1, 2), 1)
    handler(batch(2, 2, 1, 1), 2)  # the same again
    handler(batch(2, 3), 3)
    handler(batch(1, 9), 4)
    handler(batch(3, 1), 5)
    assert seen == [{1}, {1, 2}, {1, 2, 3}, {1}]
