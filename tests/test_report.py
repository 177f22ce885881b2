"""Report periods, hero rates, timelines, homework and the first class."""

import datetime as dt

from lessonboard.operators import board, report
from lessonboard.operators.cleaning import prepare_log
from lessonboard.plans.prepare import classify_tabs
from tests.conftest import tables

AS_OF = dt.date(2026, 3, 15)


def test_default_date(spark):
    live = [(1, "2026-03-10", "S1"), (2, "2026-03-20", "S1")]
    t = tables(spark, live=live)
    log = prepare_log(t.archive, t.live)
    assert board.default_date(log, AS_OF).first().default_date == dt.date(2026, 3, 10)
    assert board.default_date(log, dt.date(2026, 3, 1)).first().default_date == dt.date(2026, 3, 20)


def test_first_class_prefers_archive(spark):
    t = tables(spark, archive=[(9, "2026-02-27", "S1", "초등")], live=[(1, "2026-03-02", "S1", "중등")])
    assert report.first_class(prepare_log(t.archive, t.live)).first().class_code == "초등"


def test_homework_marks(spark):
    marks = [None, " ", "미제출", "미완", "X", "O", "0", " x ", "반만"]
    live = [(i, "2026-03-02", "S1", "중등", "출석", None, None, None, None, None, m) for i, m in enumerate(marks)]
    t = tables(spark, live=live)
    out = report.homework_status(prepare_log(t.archive, t.live)).filter("subject = 'context'").orderBy("row_no")
    assert [r.hw_status for r in out.collect()] == [
        "empty", "empty", "not_submitted", "incomplete", "incomplete", "done", "done", "incomplete", "done"
    ]


def test_timeline_labels_and_order(spark):
    live = [(2, "2026-03-05", "S1", "중등", "지각"), (1, "2026-03-05", "S1", "중등", "출석"), (3, "2026-03-04", "S1")]
    tl = report.student_timeline(classify_tabs(tables(spark, live=live)).log).orderBy("position").collect()
    assert [(r.row_no, r.label) for r in tl] == [(3, "3/4"), (1, "3/5"), (2, "3/5 ⏰")]


def test_custom_period_default_and_given_start(spark):
    live = [
        (1, "2025-11-01", "S1"), (2, "2025-12-20", "S1"), (3, "2026-03-10", "S1"),
        (4, "2026-03-01", "S2"), (5, "2026-03-12", "S2"),
    ]
    log = classify_tabs(tables(spark, live=live)).log
    tl = report.student_report(log, "custom", AS_OF)["timeline"]
    # S1 starts 90 days back (2025-12-15); S2's first lesson is later, so it starts there.
    assert {(r.student, r.row_no) for r in tl.collect()} == {("S1", 2), ("S1", 3), ("S2", 4), ("S2", 5)}
    given = report.student_report(log, "custom", AS_OF, custom_start=dt.date(2026, 3, 5))["timeline"]
    assert {(r.student, r.row_no) for r in given.collect()} == {("S1", 3), ("S2", 5)}
    month = report.student_report(log, "2025-12", AS_OF)["timeline"]
    assert [(r.student, r.position, r.label) for r in month.collect()] == [("S1", 1, "12/20")]


def test_class_changes(spark):
    archive = [(1, "2026-02-27", "S1", "초등"), (2, "2026-02-27", "S2", "중등")]
    live = [
        (5, "2026-02-27", "S1", "중등"),   # same day, live tab after archive: change
        (6, "2026-03-02", "S1", "중등"),
        (7, "2026-03-03", "S1", None),     # null class: change
        (8, "2026-03-04", "S1", None),     # null again: no change
        (9, "2026-03-04", "S1", "초등"),   # later row the same day: change
        (10, "2026-03-02", "S2", "중등"),
    ]
    t = tables(spark, archive=archive, live=live)
    got = sorted(
        (r.student, r.row_no, r.previous_class, r.class_code)
        for r in report.class_changes(prepare_log(t.archive, t.live)).collect()
    )
    assert got == [("S1", 5, "초등", "중등"), ("S1", 7, "중등", None), ("S1", 9, None, "초등")]
