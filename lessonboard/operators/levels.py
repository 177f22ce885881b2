"""Vocabulary levels: which level a scheduled book stands for, and each student's current level.

A student's level comes from the newest scheduled test in a vocabulary book,
that is, a book whose name contains one of the level keys. The level table is a
short list that each row is tested against in place, as a subquery's value, so
the schedule is not shuffled by book. The newest row per student comes from
aggregates that combine map-side and so stay cheap for a name shared by many
children.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import is_number_text, mask_name, strip_text
from lessonboard.operators.cleaning import clean_schedule
from lessonboard.operators.common import key_parts, order_key
from lessonboard.rules import DEFAULT_RULES, Rules


def _level_list(levels: DataFrame) -> Column:
    """All levels in rank order, as one array value."""
    level = F.struct(F.col("level_rank").cast("int").alias("level_rank"), "book_key", "level")
    return levels.agg(F.sort_array(F.collect_list(level))).scalar()


def flag_vocab_books(schedule: DataFrame, levels: DataFrame) -> DataFrame:
    """Adds ``vocab_book``, whether ``book_name`` contains some level key."""
    found = F.exists("_levels", lambda level: F.contains(F.col("book_name"), level["book_key"]))
    listed = schedule.withColumn("_levels", _level_list(levels))
    return listed.withColumn("vocab_book", F.coalesce(found, F.lit(False))).drop("_levels")


def attach_level(books: DataFrame, levels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``level_rank``, ``book_key`` and ``level`` to rows with ``book_name`` and ``options``.

    The base book with a derivative-words option becomes the derivative
    edition; otherwise a book equal to a key takes it; otherwise the contained
    key with the lowest rank wins. Rows of other books are dropped.
    """
    book = F.col("book_name")
    derivative = (book == F.lit(rules.derivative_base_book)) & F.coalesce(
        F.contains(F.col("options"), F.lit(rules.derivative_option)), F.lit(False)
    )
    exact = F.exists("_levels", lambda level: level["book_key"] == book)
    key = (
        F.when(derivative, F.lit(rules.derivative_book))
        .when(exact, book)
        .otherwise(F.filter("_levels", lambda level: F.contains(book, level["book_key"]))[0]["book_key"])
    )
    columns = books.columns
    known = flag_vocab_books(books, levels).filter("vocab_book")
    keyed = known.withColumn("_levels", _level_list(levels)).withColumn("_key", key)
    return keyed.select(*columns, F.inline(F.filter("_levels", lambda level: level["book_key"] == F.col("_key"))))


def book_level_resolution(
    schedule: DataFrame, levels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The level each distinct (book_name, options) pair of the typed schedule stands for.

    Null options form their own pair.
    """
    books = schedule.select("book_name", "options").distinct()
    return attach_level(books, levels, rules).select("book_name", "options", "book_key", "level_rank", "level")


def roster_students(log: DataFrame) -> DataFrame:
    """Distinct students of the prepared log."""
    return log.select("student").distinct()


def schedule_for_roster(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Schedule rows of the students in ``roster`` (a table with a ``student`` column)."""
    return schedule.join(roster.select("student").distinct(), "student", "left_semi")


def vocab_book_rows(schedule: DataFrame, levels: DataFrame) -> DataFrame:
    """Typed schedule rows with a name and a date whose book contains some level key."""
    dated = schedule.filter(F.col("student").isNotNull() & F.col("test_date").isNotNull())
    return flag_vocab_books(dated, levels).filter("vocab_book").drop("vocab_book")


def latest_vocab_book(schedule: DataFrame, levels: DataFrame, log: DataFrame) -> DataFrame:
    """Each logged student's newest vocabulary-book test; ties go to the lowest row_no.

    ``schedule`` is the typed schedule. The test may lie after every lesson,
    and an older vocabulary test beats a newer test in another book. The
    newest row is picked per student first (a hash aggregate per book, then one
    over the few books of a student) and only then matched to the log's roster,
    which is the smaller side by then.
    """
    # The greatest key has the newest date and, as ``~row_no`` falls when ``row_no`` grows, its first row.
    at = order_key(F.unix_date("test_date"), F.bitwise_not("row_no"))
    books = vocab_book_rows(schedule, levels).groupBy("student", "book_name", "options").agg(F.max(at).alias("_at"))
    newest = books.groupBy("student").agg(F.max(F.struct("_at", "book_name", "options")).alias("r"))
    day, row = key_parts(F.col("r._at"))
    return schedule_for_roster(newest, roster_students(log)).select(
        "student",
        F.bitwise_not(row).alias("row_no"),
        F.date_from_unix_date(day).alias("test_date"),
        "r.book_name",
        "r.options",
    )


def student_levels(
    schedule: DataFrame, levels: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Current vocabulary level of each logged student who has a vocabulary test."""
    latest = latest_vocab_book(schedule, levels, log)
    return attach_level(latest, levels, rules).select("student", "book_key", "level_rank", "level")


def student_level_history(
    schedule: DataFrame, levels: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each logged student's first vocabulary level and every later move to another one.

    Of several tests on one day the lowest row number counts. The window holds
    one row per student and test day, which the calendar bounds.
    """
    tests = schedule_for_roster(vocab_book_rows(schedule, levels), roster_students(log))
    daily = tests.groupBy("student", F.col("test_date").alias("since")).agg(
        F.min(F.struct("row_no", "book_name", "options")).alias("test")
    )
    held = attach_level(daily.select("student", "since", "test.book_name", "test.options"), levels, rules)
    previous = F.lag("level_rank").over(Window.partitionBy("student").orderBy("since"))
    moves = held.withColumn("previous_rank", previous)
    return moves.filter(~F.col("previous_rank").eqNullSafe(F.col("level_rank"))).select(
        "student", "since", "level_rank", "level", "previous_rank"
    )


def level_groups(log: DataFrame, levels_of_students: DataFrame, by_class: bool = False) -> DataFrame:
    """Per lesson date (and optionally class code as stored), the roster grouped by level.

    The roster of a date is every distinct student with a row that date,
    absentees and excluded students included. ``names`` lists masked names in
    code point order of the unmasked name.
    """
    keys = ["lesson_date", "class_code"] if by_class else ["lesson_date"]
    roster = log.select(*keys, "student").distinct()
    joined = roster.join(levels_of_students, "student")
    entry = F.struct(F.col("student"), mask_name("student").alias("masked"))
    grouped = joined.groupBy(*keys, "level_rank", "level").agg(
        F.count(F.lit(1)).alias("members"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    return grouped.select(
        *keys,
        F.col("level_rank").cast("int").alias("level_rank"),
        "level",
        "members",
        F.array_join(F.transform("entries", lambda e: e["masked"]), ", ").alias("names"),
    )


def level_occupancy(log: DataFrame, levels_of_students: DataFrame, levels: DataFrame) -> DataFrame:
    """Per lesson date, every level, flagged active if someone on that day's roster holds it.

    Each date unfolds the list of levels, so no join multiplies rows.
    """
    roster = log.select("lesson_date", "student").distinct()
    occupied = (
        roster.join(levels_of_students, "student")
        .select("lesson_date", F.col("level_rank").cast("int").alias("level_rank"))
        .distinct()
        .withColumn("active", F.lit(True))
    )
    grid = (
        log.select("lesson_date")
        .distinct()
        .select("lesson_date", F.inline(_level_list(levels)))
    )
    return grid.join(occupied, ["lesson_date", "level_rank"], "left").select(
        "lesson_date",
        "level_rank",
        "book_key",
        "level",
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
    )


def schedule_row_checks(
    raw_schedule: DataFrame, levels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per raw schedule row, whether it can mark a comprehensive exam or set a level."""
    has_range = is_number_text(strip_text("range_start")) & is_number_text(strip_text("range_end"))
    typed = clean_schedule(raw_schedule, rules, keep=(has_range.alias("has_range"),))
    checked = flag_vocab_books(typed, levels)
    has_student = F.col("student").isNotNull()
    has_date = F.col("test_date").isNotNull()
    span = F.when(F.col("has_range"), F.try_add(F.try_subtract("range_end", "range_start"), F.lit(1)))
    vocab = F.col("vocab_book")
    return checked.select(
        "row_no",
        has_student.alias("has_student"),
        has_date.alias("has_date"),
        "has_range",
        span.alias("span"),
        "vocab_book",
        (has_student & has_date & F.coalesce(span >= rules.comprehensive_min_span, F.lit(False))).alias(
            "comprehensive_key"
        ),
        (has_student & has_date & vocab).alias("level_candidate"),
    )


def schedule_students_without_lessons(schedule: DataFrame, log: DataFrame) -> DataFrame:
    """Names on the typed schedule that never appear in the prepared log, with their tests.

    Catches misspelled names and students who left: their tests can neither
    mark a comprehensive exam nor set a level.
    """
    named = schedule.filter(F.col("student").isNotNull())
    missing = named.join(roster_students(log), "student", "left_anti")
    return missing.groupBy("student").agg(
        F.count(F.lit(1)).alias("tests"),
        F.min("test_date").alias("first_test_date"),
        F.max("test_date").alias("last_test_date"),
    )


def planned_test_outcomes(schedule: DataFrame, classified: DataFrame, as_of: _dt.date) -> DataFrame:
    """Every planned test due by ``as_of``: ``taken``, ``unscored``, ``absent`` or ``no_lesson`` that day."""
    return due_tests(schedule, classified, as_of).select("row_no", "student", "test_date", "book_name", "outcome")


def due_tests(schedule: DataFrame, classified: DataFrame, as_of: _dt.date) -> DataFrame:
    """The schedule's rows due by ``as_of`` with their ``outcome``.

    Lessons are first reduced to one row per student and day, so several of
    them never multiply a planned test.
    """
    status = F.col("status")
    days = classified.groupBy("student", F.col("lesson_date").alias("test_date")).agg(
        F.max(F.when(status == "absent", 0).when(status == "pending", 1).otherwise(2)).alias("_best")
    )
    due = schedule.filter(F.col("student").isNotNull() & (F.col("test_date") <= F.lit(as_of)))
    best = F.col("_best")
    outcome = F.when(best.isNull(), "no_lesson").when(best == 2, "taken").when(best == 1, "unscored").otherwise("absent")
    return due.join(days, ["student", "test_date"], "left").withColumn("outcome", outcome).drop("_best")
