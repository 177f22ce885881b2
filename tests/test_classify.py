"""Status, retest and daily counts on hand-checked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from lessonboard.plans.prepare import classify_tabs
from tests.conftest import tables

# Made-up results: class, attendance, vocabulary, spelling and reading, then the status and retest flag they mean.
DAY = [
    ("A", "초등", "출석", "100", "95", "80", "hero", None),
    ("B", "중등", "지각", "100", "98", None, "hero", None),
    ("C", "중등", "출석", "79", "100", "100", "villain", None),  # vocabulary under 80
    ("D", "수능", "출석", "95", "59", "90", "villain", None),  # spelling under 60
    ("E", "수능", "지각", "93", "89", "95", "villain", None),  # two missed cuts
    ("F", "정시", "출석", "95", "91", "81", "normal", False),
    ("G", "정시", "출석", "95", "89", "81", "normal", True),  # one missed cut
    ("H", "초등", "출석", None, None, None, "pending", None),
    ("I", "초등", "결석", None, None, None, "absent", None),
]

# Boundary cases: attendance, vocab, spell, reading, grammar, exam type, status, retest.
EDGES = [
    ("E01", "출석", "99.9", "94.9", "79.9", "0", None, "hero", None),
    ("E02", "출석", "100.1", "95", None, None, None, "hero", None),
    ("E03", "출석", "100.2", "100", "100", None, None, "normal", False),
    ("E04", "출석", "100", "94.8", "100", None, None, "normal", False),
    ("E05", "출석", "100", "100", "79.8", None, None, "normal", True),
    ("E06", "출석", "100", None, "100", None, None, "normal", True),
    ("E07", "출석", "98", "92", None, None, None, "normal", True),
    ("E08", "출석", "79.9", None, None, None, None, "villain", None),
    ("E09", "출석", "80", "90", "80", None, None, "normal", True),
    ("E10", "출석", "100", "59.9", "100", None, None, "villain", None),
    ("E11", "출석", "100", "60", "100", None, None, "normal", True),
    ("E12", "출석", "93.9", "89.9", None, None, None, "villain", None),
    ("E13", "출석", None, None, "0", None, None, "normal", True),
    ("E14", "출석", None, None, None, "100", None, "pending", None),
    ("E15", "출석", None, None, None, None, "총괄", "pending", None),
    ("E16", "지각", "100", "100", "100", None, "총괄", "comprehensive", None),
    ("E17", "출석", "10", "10", "10", None, " 총괄", "comprehensive", None),
    ("E18", "결석", "100", "100", "100", None, "총괄", "absent", None),
    ("E19", None, "100", "100", "100", None, None, "hero", None),
]


def _day_log(spark):
    rows = [(i, "2026-03-02", *cells[:6]) for i, cells in enumerate(DAY)]
    return classify_tabs(tables(spark, live=rows)).log


def test_statuses_of_a_day(spark):
    got = {(r.student, r.status, r.retest) for r in _day_log(spark).collect()}
    assert got == {(s[0], s[6], s[7]) for s in DAY}


def test_boundary_statuses(spark):
    rows = [(i, "2026-03-02", s, "중등", att, v, sp, rd, g, ex) for i, (s, att, v, sp, rd, g, ex, *_ ) in enumerate(EDGES)]
    got = {(r.student, r.status, r.retest) for r in classify_tabs(tables(spark, live=rows)).log.collect()}
    assert got == {(e[0], e[7], e[8]) for e in EDGES}


def test_schedule_marks_comprehensive_without_multiplying(spark):
    live = [(1, "2026-03-02", "S1", "중등", "출석", "10", "10", "10", None, "단어")]
    schedule = [
        (1, "S1", "2026-03-02", "1", "10", "독해교재 1", ""),
        (2, " S1 ", "2026. 3. 2", "1.9", "10.2", "독해교재 1", None),
        (3, "S2", "2026-03-02", "1", "9", "독해교재 1", ""),
    ]
    log = classify_tabs(tables(spark, live=live, schedule=schedule)).log
    rows = log.collect()
    assert len(rows) == 1
    assert rows[0].scheduled and not rows[0].marked and rows[0].status == "comprehensive"


@pytest.mark.parametrize("start,end,key", [("1", "10", True), ("1.9", "10.2", True), ("1", "9", False), ("10", "1", False), ("a", "10", False)])
def test_comprehensive_ranges(spark, start, end, key):
    from lessonboard.operators.classify import comprehensive_keys
    from lessonboard.operators.cleaning import clean_schedule

    t = tables(spark, schedule=[(1, "S1", "2026-03-02", start, end, "x", "")])
    assert (comprehensive_keys(clean_schedule(t.schedule)).count() == 1) == key


def test_unmarked_comprehensive(spark):
    from lessonboard.operators.classify import unmarked_comprehensive

    live = [
        (1, "2026-03-02", "S1", "중등", "출석", "90", "90", "90", None, "단어"),
        (2, "2026-03-02", "S2", "중등", "출석", "90", "90", "90", None, "총괄"),
        (3, "2026-03-02", "S3", "중등", "출석", "90", "90", "90"),
    ]
    schedule = [(1, "S1", "2026-03-02", "1", "10", "x", ""), (2, "S2", "2026-03-02", "1", "12", "x", "")]
    log = classify_tabs(tables(spark, live=live, schedule=schedule)).log
    assert [(r.student, r.exam_type) for r in unmarked_comprehensive(log).collect()] == [("S1", "단어")]


def test_duplicate_entries(spark):
    from lessonboard.operators.board import duplicate_lesson_entries

    row = ("2026-02-27", "S1", "중등", "출석", "95", "95", "90")
    archive = [(1, *row), (2, "2026-02-27", "S2", "중등", "출석", "95")]
    live = [(7, *row), (8, "2026-02-27", "S2", "중등", "출석", "96"), (9, "2026-02-27", "S2", "중등", "출석", "95")]
    log = classify_tabs(tables(spark, live=live, archive=archive)).log
    got = {(r.student, r.rows, r.in_both_tabs, r.identical) for r in duplicate_lesson_entries(log).collect()}
    assert got == {("S1", 2, True, True), ("S2", 3, True, False)}


def test_neutral_names_are_normal_after_comprehensive(spark):
    from lessonboard.operators.classify import classify, comprehensive_keys, flag_comprehensive
    from lessonboard.operators.cleaning import clean_schedule, prepare_log

    live = [
        (1, "2026-03-02", "N1", "중등", "출석", "100", "100", "90"),            # would be a hero
        (2, "2026-03-02", "N1", "중등", "출석", "10", "10", "10", None, "총괄"),  # comprehensive wins
        (3, "2026-03-02", "N1", "중등", "결석"),                               # absent wins
        (4, "2026-03-02", "S1", "중등", "출석", "100", "100", "90"),
    ]
    t = tables(spark, live=live)
    log = flag_comprehensive(prepare_log(t.archive, t.live), comprehensive_keys(clean_schedule(t.schedule)))
    got = {r.row_no: r.status for r in classify(log, neutral=["N1"]).collect()}
    assert got == {1: "normal", 2: "comprehensive", 3: "absent", 4: "hero"}
