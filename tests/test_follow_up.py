"""Hand-checked cases of retests, book progress, unit difficulty and the month-end close; plans that read and sort little."""

import datetime as dt
import re

from lessonboard.operators import board, follow_up, levels, report
from lessonboard.operators.common import key_parts, order_key
from lessonboard.operators.month_end import close_months, finished_rows
from lessonboard.plans import queries
from lessonboard.plans.prepare import classify_tabs, prepare
from pyspark.sql import functions as F

from tests.conftest import tables

D = dt.date
DAY = D(2026, 3, 15)
# Made-up lesson rows: number, date, student, class, attendance, vocabulary, spelling, reading.
FAIL, PASS = ("90", "95", "85"), ("95", "95", "85")


def _lesson(row, day, student="가나", scores=PASS, **cells):
    return (row, day, student, cells.get("group", "중등"), cells.get("attendance", "출석"), *scores)


def test_retest_is_cleared_by_the_next_pass_on_a_later_day(spark):
    live = [
        _lesson(1, "2026-03-02", scores=FAIL),
        _lesson(2, "2026-03-02"),  # a pass of the same day clears nothing
        _lesson(3, "2026-03-03", scores=FAIL),
        _lesson(4, "2026-03-03", scores=FAIL),  # entered twice
        _lesson(5, "2026-03-05"),
        _lesson(6, "2026-03-06", scores=FAIL),
        _lesson(7, "2026-03-07", scores=("85", "95", None)),
        _lesson(8, "2026-03-09", "다라", FAIL),
        _lesson(9, "2026-03-02", "마바", FAIL),
    ]
    t = tables(spark, live=live, excluded=["마바"])
    rows = follow_up.retest_follow_up(classify_tabs(t).log, t.excluded).collect()
    got = {(r.row_no, r.subject): (r.cleared_on, r.failed_since) for r in rows}
    assert got == {
        (1, "vocab"): (D(2026, 3, 5), 2),
        (3, "vocab"): (D(2026, 3, 5), 0),
        (4, "vocab"): (D(2026, 3, 5), 0),
        (6, "vocab"): (None, 1),
        (7, "vocab"): (None, 0),
        (7, "reading"): (None, 0),
        (8, "vocab"): (None, 0),
    }


def _tests(*ranges, book="고등기본", day="2026-03-02", student="가나"):
    return [(i, student, day, str(a), str(b), book) for i, (a, b) in enumerate(ranges, 1)]


def _schedule(t, spark, rows):
    names = ["row_no", "student_name", "test_date", "range_start", "range_end", "book_name"]
    given = spark.createDataFrame(rows, ", ".join(f"{n} {'BIGINT' if n == 'row_no' else 'STRING'}" for n in names))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in t.schedule.schema if f.name not in names]
    return type(t)(**{**t.__dict__, "schedule": given.select("*", *missing).select(t.schedule.columns)})


def test_book_progress_merges_ranges_and_lists_gaps(spark):
    rows = _tests((1, 3), (3, 5), (7, 7), (10, 12), (9, 8), ("", 4))
    rows += [(20, "가나", "2026-03-20", "13", "14", "고등기본"), (21, "가나", "2026-03-03", "6", "6", "고등기본")]
    rows += [(30, "가나", "2026-03-02", "1", "1", "끝없는 책"), (31, "가나", "2026-03-02", "9000000000000000000", "9000000000000000000", "끝없는 책")]
    p = classify_tabs(_schedule(tables(spark, live=[_lesson(1, "2026-03-02"), _lesson(2, "2026-03-03", attendance="결석")]), spark, rows))
    got = {r.book_name: r for r in follow_up.book_progress(p.schedule, p.log, DAY).collect()}
    r = got["고등기본"]
    assert (r.tests, r.first_unit, r.last_unit, r.units_tested, r.skipped) == (4, 1, 12, 9, ["6-6", "8-9"])
    assert got["끝없는 책"].units_tested == 2 and len(got["끝없는 책"].skipped) == 1


def test_unit_difficulty_counts_a_lesson_once_per_unit(spark):
    rows = _tests((1, 2), (2, 3)) + _tests((2, 2), student="다라") + [(9, "가나", "2026-03-02", "1", "1", "다른 책")]
    live = [_lesson(1, "2026-03-02", scores=FAIL), _lesson(2, "2026-03-02"), _lesson(3, "2026-03-02", "다라"), _lesson(4, "2026-03-04")]
    t = _schedule(tables(spark, live=live), spark, rows)
    p = classify_tabs(t)
    got = {r.unit: r[2:] for r in follow_up.unit_difficulty(p.schedule, t.levels, p.log, t.excluded).collect()}
    assert got == {1: (2, 1, 92.5, 1), 2: (3, 2, 280 / 3, 1), 3: (2, 1, 92.5, 1)}


def test_chance_lies_between_the_student_and_all(spark):
    villain = ("50", "50", "50")
    live = [_lesson(n, "2026-03-02", scores=villain) for n in (1, 2)] + [_lesson(n, "2026-03-03", "다라") for n in (3, 4)]
    live += [_lesson(5, "2026-03-16", "다라", villain), _lesson(6, "2026-03-02", "마바", villain)]
    t = tables(spark, live=live, excluded=["마바"])
    rows = follow_up.students_at_risk(classify_tabs(t).log, t.excluded, DAY).collect()
    assert {tuple(r) for r in rows} == {("가나", 2, 2, 0.7), ("다라", 2, 0, 0.3)}
    assert follow_up.students_at_risk(classify_tabs(tables(spark)).log, t.excluded, DAY).count() == 0


def test_chances_predict_the_lessons_that_follow(spark, data_root):
    folder = f"{data_root}/sf0.01"
    chances = {r.student: r for r in queries.students_at_risk(spark, folder).collect()}
    after = prepare(spark, folder).log.filter(F.col("status").isin("hero", "normal", "villain") & (F.col("lesson_date") > F.lit(DAY)))
    days = after.groupBy("student", "lesson_date").agg(F.max((F.col("status") == "villain").cast("int")).alias("villain"))
    following = days.groupBy("student").agg(F.min(F.struct("lesson_date", "villain")).alias("day")).collect()
    pairs = [(chances[r.student].chance, r.day.villain) for r in following if r.student in chances]
    same = sum(r.villains for r in chances.values()) / sum(r.lessons for r in chances.values())
    assert len(pairs) > 300
    assert sum((p - y) ** 2 for p, y in pairs) < 0.9 * sum((same - y) ** 2 for _, y in pairs)


def test_closing_a_month_moves_each_lesson_once(spark):
    twice = [_lesson(n, "2026-02-10") for n in (3, 4, 5)]
    live = [*twice, _lesson(6, "2026. 2. 11"), _lesson(7, "2026-03-01"), _lesson(8, "unknown"), _lesson(9, "2026-01-05", group=None)]
    archive = [_lesson(10, "2026/02/10"), _lesson(40, "2026-01-05", group=None), _lesson(41, "unknown")]
    t = tables(spark, live=live, archive=archive)
    new = close_months(t.archive, t.live, finished_rows(t.archive, t.live, DAY))
    moved = {r.row_no: (r.live_row_no, r.lesson_date) for r in new["archive"].collect()}
    assert moved == {
        10: (None, "2026/02/10"), 40: (None, "2026-01-05"), 41: (None, "unknown"),
        42: (4, "2026-02-10"), 43: (5, "2026-02-10"), 44: (6, "2026. 2. 11"),
    }
    assert sorted(r.row_no for r in new["live"].collect()) == [7, 8]
    assert sorted(r.row_no for r in new["copies"].collect()) == [3, 9]
    # Again, with a live tab that was never cut.
    archive = spark.createDataFrame(new["archive"].select(t.archive.columns).collect(), t.archive.schema)
    again = finished_rows(archive, t.live, DAY)
    assert again.count() == 5 and again.filter("not is_copy").count() == 0


def test_month_end_of_empty_tabs(spark):
    t = tables(spark)
    new = close_months(t.archive, t.live, finished_rows(t.archive, t.live, DAY))
    assert {name: df.count() for name, df in new.items()} == {"archive": 0, "live": 0, "copies": 0}


def test_order_key_keeps_order_and_both_parts(spark):
    pairs = [(a, b) for a in (-(2**31), -1, 0, 20000, 2**31 - 1) for b in (-(2**63), -1, 0, 7, 2**63 - 1)]
    df = spark.createDataFrame(pairs, "a INT, b BIGINT").select("a", "b", order_key(F.col("a"), F.col("b")).alias("key"))
    rows = df.select("key", *key_parts(F.col("key"))).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == pairs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_sort_below_the_first_aggregate(spark, small_dir):
    p = prepare(spark, small_dir)
    frames = [report.first_class(p.log), levels.latest_vocab_book(p.schedule, p.tables.levels, p.log), board.duplicate_lesson_entries(p.log)]
    for df in frames:
        tree = re.split(r"\n", _plan(df))
        first = max(i for i, line in enumerate(tree) if "Aggregate(" in line and "partial_" in line)
        assert "HashAggregate" in tree[first]
        assert not any("SortAggregate" in line and "lesson_archive" in line for line in tree)


def test_numbered_tables_scan_no_tab_again(spark, small_dir):
    for name in ("student_timeline", "daily_roster"):
        assert "lesson_archive" not in _plan(getattr(queries, name)(spark, small_dir))
