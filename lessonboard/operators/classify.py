"""Judging each lesson: comprehensive exams, status and retest.

The status is one ``CASE WHEN`` chain evaluated inside whole-stage codegen;
nothing here needs Python at run time. The comprehensive-exam lookup is an
equi-join of the lesson rows with the distinct (date, student) keys of long
scheduled tests, so several matching schedule rows never multiply a lesson.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.functions import strip_text
from lessonboard.rules import DEFAULT_RULES, Rules


def comprehensive_keys(schedule: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (test_date, student) of scheduled tests spanning enough units.

    ``schedule`` is the typed schedule (``clean_schedule``). Rows with a blank
    name, bad date or non-numeric range are skipped.
    """
    span = F.try_add(F.try_subtract("range_end", "range_start"), F.lit(1))
    return (
        schedule.filter(
            F.col("student").isNotNull()
            & F.col("test_date").isNotNull()
            & (span >= rules.comprehensive_min_span)
        )
        .select("test_date", "student")
        .distinct()
    )


def flag_comprehensive(log: DataFrame, keys: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``scheduled``, ``marked`` and ``is_comprehensive`` to prepared lesson rows."""
    matched = keys.select(
        F.col("test_date").alias("lesson_date"), "student", F.lit(True).alias("scheduled")
    )
    marked = F.coalesce(strip_text("exam_type") == F.lit(rules.comprehensive_mark), F.lit(False))
    return (
        log.join(matched, ["lesson_date", "student"], "left")
        .withColumn("scheduled", F.coalesce(F.col("scheduled"), F.lit(False)))
        .withColumn("marked", marked)
        .withColumn("is_comprehensive", F.col("scheduled") | F.col("marked"))
    )


def is_absent(rules: Rules = DEFAULT_RULES) -> Column:
    """Attendance exactly the absent mark; null or other texts count as present."""
    return F.col("attendance").eqNullSafe(rules.absent_mark)


def is_late(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("attendance").eqNullSafe(rules.late_mark)


def is_pending() -> Column:
    """No main score entered yet; grammar never matters."""
    return F.col("vocab").isNull() & F.col("spell").isNull() & F.col("reading").isNull()


def vocab_ok(rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(
        F.col("vocab").between(rules.hero_vocab_low, rules.hero_vocab_high), F.lit(False)
    )


def spell_ok(rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(F.col("spell") >= rules.hero_spell_low, F.lit(False))


def hero_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Perfect vocabulary, near-perfect spelling, and reading missing or at the tolerance."""
    reading_ok = F.col("reading").isNull() | (F.col("reading") >= rules.hero_reading_low)
    return vocab_ok(rules) & spell_ok(rules) & F.coalesce(reading_ok, F.lit(False))


def _below(c: str, bound: float) -> Column:
    """Score below a bound; a missing score fails nothing."""
    return F.coalesce(F.col(c) < bound, F.lit(False))


def villain_rule(rules: Rules = DEFAULT_RULES) -> Column:
    missed = (
        _below("vocab", rules.vocab_cut).cast("int")
        + _below("spell", rules.spell_cut).cast("int")
        + _below("reading", rules.reading_cut).cast("int")
    )
    return (
        _below("vocab", rules.villain_vocab_floor)
        | _below("spell", rules.villain_spell_floor)
        | (missed >= rules.villain_missed_cuts)
    )


def passes_all(rules: Rules = DEFAULT_RULES) -> Column:
    """Vocab, spell and reading all at their cuts; a missing score does not pass."""
    return F.coalesce(
        (F.col("vocab") >= rules.vocab_cut)
        & (F.col("spell") >= rules.spell_cut)
        & (F.col("reading") >= rules.reading_cut),
        F.lit(False),
    )


def classify(
    log: DataFrame, rules: Rules = DEFAULT_RULES, neutral: Iterable[str] = ()
) -> DataFrame:
    """Adds ``is_late``, ``status`` and ``retest``; needs ``is_comprehensive``.

    First match wins: absent, pending, comprehensive, (names in ``neutral`` are
    normal), hero, villain, normal. ``retest`` is set for normal rows only.
    """
    neutral = list(neutral)
    chain = (
        F.when(is_absent(rules), F.lit("absent"))
        .when(is_pending(), F.lit("pending"))
        .when(F.col("is_comprehensive"), F.lit("comprehensive"))
    )
    if neutral:
        chain = chain.when(F.col("student").isin(*neutral), F.lit("normal"))
    status = chain.when(hero_rule(rules), F.lit("hero")).when(
        villain_rule(rules), F.lit("villain")
    ).otherwise(F.lit("normal"))
    return (
        log.withColumn("is_late", is_late(rules))
        .withColumn("status", status)
        .withColumn("retest", F.when(F.col("status") == "normal", ~passes_all(rules)))
    )


def unmarked_comprehensive(log: DataFrame) -> DataFrame:
    """Lessons the schedule makes comprehensive but whose own exam type is not marked.

    Needs ``scheduled`` and ``marked`` (``flag_comprehensive``); the stored
    exam type is shown so the teacher can correct the log.
    """
    return log.filter(F.col("scheduled") & ~F.col("marked")).select(
        "lesson_date", "source_rank", "row_no", "student", "exam_type", "status"
    )
