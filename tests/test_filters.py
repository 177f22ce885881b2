"""Day, month, range and student selections, and options of the board and report operators."""

import datetime as dt

from lessonboard.operators import board, report
from lessonboard.operators.cleaning import prepare_log
from lessonboard.operators.filters import between_dates, for_students, in_month, on_date
from lessonboard.plans.prepare import classify_tabs
from lessonboard.rules import Rules
from tests.conftest import tables

LIVE = [
    (1, "2026-02-28", "S1"), (2, "2026-03-01", "S1"), (3, "2026-03-15", "S2"),
    (4, "2026-03-31", "S3"), (5, "2026-04-01", "S1"),
]


def _log(spark):
    t = tables(spark, live=LIVE)
    return prepare_log(t.archive, t.live)


def _ids(df):
    return sorted(r.row_no for r in df.collect())


def test_date_selections(spark):
    log = _log(spark)
    assert _ids(on_date(log, dt.date(2026, 3, 15))) == [3]
    assert _ids(in_month(log, dt.date(2026, 3, 15))) == [2, 3, 4]
    assert _ids(between_dates(log, dt.date(2026, 2, 28), dt.date(2026, 3, 1))) == [1, 2]


def test_student_selection_by_list_or_table(spark):
    log = _log(spark)
    assert _ids(for_students(log, ["S1", "S3"])) == [1, 2, 4, 5]
    names = spark.createDataFrame([("S2",), ("S2",), ("S9",)], "student STRING")
    assert _ids(for_students(log, names)) == [3]


def test_heroes_only_audit(spark):
    live = [(1, "2026-03-02", "S1", "중등", "출석", "100", "100", "90"), (2, "2026-03-02", "S2", "중등", "출석", "90", "90", "90")]
    log = classify_tabs(tables(spark, live=live)).log
    none = spark.createDataFrame([], "student STRING")
    assert board.hero_audit(log, none).count() == 2
    assert [r.student for r in board.hero_audit(log, none, heroes_only=True).collect()] == ["S1"]


def test_report_for_selected_students_keeps_first_class(spark):
    t = tables(spark, archive=[(1, "2025-12-01", "S1", "초등")], live=[(2, "2026-03-02", "S1", "중등"), (3, "2026-03-02", "S2", "중등")])
    log = classify_tabs(t).log
    out = report.student_report(log, "since_2026", dt.date(2026, 3, 15), students=["S1"])
    assert [(r.student, r.class_code, r.lessons) for r in out["header"].collect()] == [("S1", "초등", 1)]
    assert out["timeline"].count() == 1


def test_date_separators_are_configurable(spark):
    from pyspark.sql import functions as F

    from lessonboard.functions import parse_date_text

    rules = Rules(date_separators=("-", "_"))
    df = spark.createDataFrame([("2026_3_5",), ("2026/3/5",), ("2026-03-05",)], "v STRING")
    got = [r[0] for r in df.select(parse_date_text(F.col("v"), rules)).collect()]
    assert got == [dt.date(2026, 3, 5), None, dt.date(2026, 3, 5)]
