"""Vocabulary level resolution and the roster's level tables."""

from lessonboard.operators import levels
from lessonboard.operators.cleaning import clean_schedule, prepare_log
from tests.conftest import tables


def _resolve(spark, book, options):
    t = tables(spark, schedule=[(1, "S1", "2026-03-02", "1", "2", book, options)])
    rows = levels.book_level_resolution(clean_schedule(t.schedule), t.levels).collect()
    return rows[0].level if rows else None


def test_book_rules(spark):
    assert _resolve(spark, "고등기본", "파생어 포함") == "baron"
    assert _resolve(spark, "고등기본 2판", "파생어 포함") == "merchant"
    assert _resolve(spark, "고등기본(파생어) 2판", "") == "merchant"
    assert _resolve(spark, "수능심화+중학필수", "") == "knight"
    assert _resolve(spark, "고등기본", None) == "merchant"
    assert _resolve(spark, "독해교재 1", "") is None


def test_older_vocab_test_beats_newer_other_book(spark):
    # Made-up student names for the test.
    live = [(1, "2026-03-02", "S1", "중등", "출석", "100"), (2, "2026-03-02", "S2", "중등", "출석", "100")]
    schedule = [
        (1, "S1", "2026-01-05", "1", "2", "중학기초", ""),
        (2, "S1", "2026-02-05", "1", "2", "독해교재", ""),
        (3, "S2", "2026-04-10", "1", "2", "수능필수 2판", ""),
        (4, "S2", "2026-04-10", "1", "2", "중학필수", ""),
        (5, "S3", "2026-01-05", "1", "2", "중학기초", ""),
    ]
    t = tables(spark, live=live, schedule=schedule)
    log = prepare_log(t.archive, t.live)
    got = {r.student: r.level for r in levels.student_levels(clean_schedule(t.schedule), t.levels, log).collect()}
    # S2's tie on the newest date goes to the lower row number; S3 never appears in the log.
    assert got == {"S1": "commoner", "S2": "earl"}


def test_level_groups_and_occupancy(spark):
    live = [
        (1, "2026-03-02", "가나다", "중등", "출석", "100"),
        (2, "2026-03-02", "가라", "초등", "결석"),
        (3, "2026-03-02", "가나다", "중등", "출석", "90"),
    ]
    schedule = [(1, "가나다", "2026-01-05", "1", "2", "중학기초", ""), (2, "가라", "2026-01-06", "1", "2", "중학기초", "")]
    t = tables(spark, live=live, schedule=schedule)
    log = prepare_log(t.archive, t.live)
    held = levels.student_levels(clean_schedule(t.schedule), t.levels, log)
    groups = levels.level_groups(log, held).collect()
    assert [(g.level, g.members, g.names) for g in groups] == [("commoner", 2, "가□다, 가□")]
    occ = levels.level_occupancy(log, held, t.levels).collect()
    assert len(occ) == 9 and sum(r.active for r in occ) == 1


def test_schedule_students_without_lessons(spark):
    live = [(1, "2026-03-02", "S1", "중등", "출석", "100")]
    schedule = [
        (1, " S1", "2026-01-05", "1", "2", "중학기초", ""),
        (2, "S9", "2026-01-05", "1", "2", "중학기초", ""),
        (3, "S9", "bad", "1", "2", "중학기초", ""),
        (4, "  ", "2026-01-05", "1", "2", "중학기초", ""),
    ]
    t = tables(spark, live=live, schedule=schedule)
    out = levels.schedule_students_without_lessons(clean_schedule(t.schedule), prepare_log(t.archive, t.live)).collect()
    assert [(r.student, r.tests, str(r.first_test_date)) for r in out] == [("S9", 2, "2026-01-05")]


def test_schedule_row_checks(spark):
    schedule = [
        (1, "S1", "2026-01-05", "1", "10", "중학기초 2판", ""),
        (2, "S1", "2026-01-05", "10", "1", "독해교재 1", ""),
        (3, "", "2026-01-05", "a", "10", "중학기초", None),
        (4, "S2", "nan", " 3.7 ", "12.2", "중학기초", ""),
    ]
    t = tables(spark, schedule=schedule)
    rows = {r.row_no: r for r in levels.schedule_row_checks(t.schedule, t.levels).collect()}
    assert (rows[1].span, rows[1].vocab_book, rows[1].comprehensive_key, rows[1].level_candidate) == (10, True, True, True)
    assert (rows[2].span, rows[2].vocab_book, rows[2].comprehensive_key) == (-8, False, False)
    assert (rows[3].has_student, rows[3].has_range, rows[3].span, rows[3].level_candidate) == (False, False, None, False)
    assert (rows[4].has_date, rows[4].span, rows[4].comprehensive_key, rows[4].level_candidate) == (False, 10, False, False)
