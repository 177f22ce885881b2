"""The live streams equal the batch tables on the newest capture, across batches and restarts."""

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lessonboard.operators import leaderboards
from lessonboard.plans.prepare import classify_tabs
from lessonboard.plans.publishing import published
from lessonboard.sources.tabs import SNAPSHOT_SCHEMA
from lessonboard.streaming import start_live_hero_counts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _drain(q):
    q.processAllAvailable()
    q.stop()


def _capture_file(folder, order, snapshot_id, rows):
    names = [f.name for f in SNAPSHOT_SCHEMA.fields]
    data = {n: [] for n in names}
    for r in rows:
        full = (snapshot_id, dt.datetime(2026, 3, 2, 12, order)) + r + (None,) * (len(names) - 2 - len(r))
        for n, v in zip(names, full):
            data[n].append(v)
    schema = pa.schema(
        [pa.field("snapshot_id", pa.int64()), pa.field("captured_at", pa.timestamp("us", tz="UTC")), pa.field("row_no", pa.int64())]
        + [pa.field(n, pa.string()) for n in names[3:]]
    )
    pq.write_table(pa.table(data, schema=schema), os.path.join(folder, f"{order:03d}.parquet"))


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_hero_counts_follow_edits_and_deletions(spark, per_trigger):
    work = tempfile.mkdtemp(prefix="stream-edit-")
    tabs = os.path.join(work, "tabs")
    captures = os.path.join(work, "captures")
    os.makedirs(captures)
    spark.createDataFrame([], "row_no BIGINT, lesson_date STRING, student STRING").write.parquet(f"{tabs}/lesson_archive.parquet")
    spark.createDataFrame([], "row_no BIGINT, student_name STRING, test_date STRING").write.parquet(f"{tabs}/test_schedule.parquet")
    spark.createDataFrame([(1, "중학기초", "commoner")], "level_rank INT, book_key STRING, level STRING").write.parquet(f"{tabs}/vocab_levels.parquet")
    spark.createDataFrame([("중등", 2)], "class_code STRING, class_order INT").write.parquet(f"{tabs}/class_orders.parquet")
    spark.createDataFrame([("Z",)], "student STRING").write.parquet(f"{tabs}/excluded_students.parquet")
    # Made-up student S1: entered as pending, then scored as a hero, then deleted.
    keep = (2, "2026-03-02", "S2", "중등", "출석", "100", "100", "90")
    _capture_file(captures, 0, 202603021200, [(1, "2026-03-02", "S1", "중등", "출석"), keep])
    _capture_file(captures, 1, 202603021300, [(1, "2026-03-02", "S1", "중등", "출석", "100", "100", "95"), keep])
    _capture_file(captures, 2, 202603021400, [keep])
    out = os.path.join(work, "out")
    q = start_live_hero_counts(spark, tabs, captures, out, max_files_per_trigger=per_trigger)
    _drain(q)
    rows = {(r.student, r.hero_count) for r in spark.read.parquet(f"{published(spark, out).path}/monthly_hero_counts").collect()}
    assert rows == {("S2", 1)}


def _files(folder):
    """Data files by month, with the time they were written."""
    found = {}
    for at, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(os.path.basename(at), set()).add((name, os.stat(os.path.join(at, name)).st_mtime_ns))
    return found


def test_a_capture_rewrites_only_the_months_it_changes(spark, tmp_path):
    from lessonboard.plans.prepare import LESSON_LOG_COLUMNS, read_lesson_log
    from lessonboard.plans.publishing import publish
    from lessonboard.streaming.months import refresh_lesson_log
    from tests.conftest import lesson_rows
    from tests.conftest import tables as tabs_of

    tabs, out = str(tmp_path / "tabs"), str(tmp_path / "out")
    t = tabs_of(spark, archive=[(1, "2025-12-01", "S1", "중등", "출석", "95")])
    t.archive.write.parquet(f"{tabs}/lesson_archive.parquet")
    t.schedule.write.parquet(f"{tabs}/test_schedule.parquet")

    def run(number, rows, fails=False):
        def write(path):
            lesson_rows(spark, rows).write.mode("overwrite").parquet(f"{path}/capture")
            capture = spark.read.schema(t.live.schema).parquet(f"{path}/capture")
            log = classify_tabs(type(t)(**{**t.__dict__, "live": capture})).log
            at = refresh_lesson_log(spark, tabs, log, capture, out)
            assert _same(read_lesson_log(spark, at).select(LESSON_LOG_COLUMNS), log.select(LESSON_LOG_COLUMNS))
            if fails:
                raise RuntimeError("stopped before publishing")

        publish(spark, out, write, number)
        return _files(f"{out}/lesson_log/rows")

    # Made-up lessons of three months.
    january, february, march = ((n, f"2026-0{n}-05", "S1", "중등", "출석", "90") for n in (1, 2, 3))
    first = run(1, [january, february])
    edited = run(2, [january, (*february[:5], "99")])
    changed = {month for month in first if first[month] != edited[month]}
    assert changed == {"lesson_month=2026-02-01"} and len(first) == 3
    added = run(3, [january, (*february[:5], "99"), march])
    assert {m for m in added if added[m] != edited.get(m)} == {"lesson_month=2026-03-01"}
    with pytest.raises(RuntimeError):
        run(4, [january, february, march], fails=True)
    run(5, [january, (*february[:5], "99"), march])  # as published, but the log was changed by the run that failed
    assert "lesson_month=2026-03-01" not in run(6, [january, february])
