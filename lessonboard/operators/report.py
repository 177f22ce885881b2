"""The per-student report: timeline, subject results, homework, header and period choices."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import month_start, strip_text
from lessonboard.operators.board import display_labels
from lessonboard.operators.common import number_rows, order_key, row_range
from lessonboard.operators.filters import between_dates, for_students
from lessonboard.operators.summaries import _rate_columns, _with_rate, status_counts
from lessonboard.rules import DEFAULT_RULES, Rules

_MONTH_PERIOD = re.compile(r"^(\d{4})-(\d{2})$")


def subject_results(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per graded score: subject, cut, whole-number score and pass, fail or ungraded.

    Pending and absent rows have nothing to grade; comprehensive rows are
    shown but ungraded. Pass compares the untruncated score with the cut.
    """
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("subject"), F.lit(int(cut)).alias("cut"), F.col(name).alias("score"))
            for name, cut in rules.subject_cuts()
        ]
    )
    graded = classified.filter(~F.col("status").isin("pending", "absent")).select(
        "source_rank", "row_no", "lesson_date", "student", "status", F.explode(cells).alias("c")
    )
    result = (
        F.when(F.col("status") == "comprehensive", F.lit("ungraded"))
        .when(F.col("c.score") >= F.col("c.cut"), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return graded.filter(F.col("c.score").isNotNull()).select(
        "source_rank",
        "row_no",
        "lesson_date",
        "student",
        F.col("c.subject").alias("subject"),
        F.col("c.cut").alias("cut"),
        F.col("c.score").alias("score"),
        F.col("c.score").try_cast("int").alias("score_int"),
        result.alias("result"),
    )


def homework_status(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Three rows per lesson: each homework mark and whether it is done, incomplete, not submitted or empty."""
    marks = F.array(
        *[
            F.struct(F.lit(subject).alias("subject"), F.col(col).alias("mark"))
            for subject, col in (("context", "hw_context"), ("reading", "hw_reading"), ("grammar", "hw_grammar"))
        ]
    )
    rows = log.select("source_rank", "row_no", F.explode(marks).alias("m")).select(
        "source_rank", "row_no", "m.subject", "m.mark"
    )
    text = strip_text("mark")
    status = (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(text == rules.hw_not_submitted, F.lit("not_submitted"))
        .when(F.lower(text).isin(*[m.lower() for m in rules.hw_incomplete]), F.lit("incomplete"))
        .otherwise(F.lit("done"))
    )
    return rows.withColumn("hw_status", status)


def student_timeline(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each student's rows numbered by date, tab and row number, with status and date label.

    Numbering is split by day, tab and range of row numbers, so a name shared by
    many children (the trial lesson) is numbered across many tasks.
    """
    numbered = number_rows(
        classified.withColumn("_range", row_range()),
        ["student"], [["lesson_date"], ["source_rank", "_range"]], [F.col("row_no")],
    )
    return display_labels(numbered, rules).select(
        "student", "position", "lesson_date", "source_rank", "row_no", "status", F.col("date_label").alias("label")
    )


def first_class(log: DataFrame) -> DataFrame:
    """The class code on each student's first stored row (archive first), even if null.

    The log is reduced to each student's classes in a hash aggregate; only those are compared as records.
    """
    classes = log.groupBy("student", "class_code").agg(F.min(order_key(F.col("source_rank"), F.col("row_no"))).alias("_at"))
    return classes.groupBy("student").agg(F.min(F.struct("_at", "class_code")).alias("first")).select(
        "student", F.col("first.class_code").alias("class_code")
    )


def class_changes(log: DataFrame) -> DataFrame:
    """Rows whose stored class code differs from the student's previous row (null-safe).

    Rows are in stored order: lesson date, then tab, then row number; a
    student's first row is never a change. A name shared by many children can
    have a large share of a day's rows, so no window holds a student's whole
    history or day: inside a range of row numbers the previous row comes from a
    window over that range alone, and a range's first row takes the last class
    of the student's range before, read from a table with one row per range.
    """
    rows = log.select("student", "lesson_date", "source_rank", row_range().alias("_range"), "row_no", "class_code")
    piece = ["student", "lesson_date", "source_rank", "_range"]
    ends = rows.groupBy(*piece).agg(
        F.min("row_no").alias("_first"), F.max(F.struct("row_no", "class_code")).alias("_last")
    )
    in_order = Window.partitionBy("student").orderBy("lesson_date", "source_rank", "_range")
    # A struct, so that "no previous row" (null) differs from "previous class null".
    before = F.lag(F.struct(F.col("_last.class_code").alias("c"))).over(in_order)
    ends = ends.select(*piece, "_first", before.alias("_prev_range"))
    within = Window.partitionBy(*piece).orderBy("row_no")
    rows = rows.select("*", F.lag(F.struct(F.col("class_code").alias("c"))).over(within).alias("_prev_row")).join(ends, piece)
    previous = F.when(F.col("row_no").eqNullSafe(F.col("_first")), F.col("_prev_range")).otherwise(F.col("_prev_row"))
    return (
        rows.withColumn("_prev", previous)
        .filter(F.col("_prev").isNotNull() & ~F.col("_prev.c").eqNullSafe(F.col("class_code")))
        .select(
            "student",
            "lesson_date",
            "source_rank",
            "row_no",
            F.col("_prev.c").alias("previous_class"),
            "class_code",
        )
    )


def student_date_span(log: DataFrame) -> DataFrame:
    """Each student's first and last lesson date."""
    return log.groupBy("student").agg(
        F.min("lesson_date").alias("first_date"), F.max("lesson_date").alias("last_date")
    )


def student_months(log: DataFrame) -> DataFrame:
    """The months each student has lessons in, numbered newest first."""
    months = log.select("student", month_start("lesson_date").alias("month")).distinct()
    w = Window.partitionBy("student").orderBy(F.desc("month"))
    return months.withColumn("position", F.row_number().over(w).cast("int"))


def period_bounds(
    period: str,
    as_of: _dt.date,
    rules: Rules = DEFAULT_RULES,
    custom_start: _dt.date | None = None,
) -> tuple[Column, Column]:
    """Start and end of a report period as columns; ``first_date`` is the student's first lesson.

    Periods: ``since_2026`` (season start), ``last_60``/``last_90``/``last_180``,
    ``all``, ``custom`` (a given start, by default the later of the first
    lesson and 90 days back) and ``YYYY-MM`` (that whole month). All but the
    month end at ``as_of``.
    """
    asof = F.lit(as_of)
    days = dict(rules.day_periods)
    if period == "since_2026":
        return F.lit(rules.season_start), asof
    if period in days:
        return F.date_sub(asof, days[period]), asof
    if period == "all":
        return F.col("first_date"), asof
    if period == "custom":
        if custom_start is not None:
            return F.lit(custom_start), asof
        return F.greatest(F.col("first_date"), F.date_sub(asof, rules.custom_default_days)), asof
    m = _MONTH_PERIOD.match(period)
    if m:
        start = _dt.date(int(m.group(1)), int(m.group(2)), 1)
        return F.lit(start), F.last_day(F.lit(start))
    raise ValueError(f"unknown report period: {period!r}")


def in_period(
    classified: DataFrame,
    period: str,
    as_of: _dt.date,
    rules: Rules = DEFAULT_RULES,
    custom_start: _dt.date | None = None,
) -> DataFrame:
    """Each student's rows inside the period, with ``start_date`` and ``end_date`` attached."""
    start, end = period_bounds(period, as_of, rules, custom_start)
    needs_first = period == "all" or (period == "custom" and custom_start is None)
    rows = classified
    if needs_first:
        rows = rows.join(student_date_span(classified).select("student", "first_date"), "student")
    return between_dates(rows, start, end).withColumns({"start_date": start, "end_date": end})


def student_report(
    classified: DataFrame,
    period: str = "since_2026",
    as_of: _dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
    custom_start: _dt.date | None = None,
    students: Iterable[str] | DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All report tables over one period ending ``as_of``, for every student or a selection.

    Keys: ``timeline``, ``header`` (first class and the period's hero rate),
    ``subjects``, ``homework`` and ``summary`` (status counts). The first
    class is taken over each student's whole history, before any filtering.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    if students is not None:
        classified = for_students(classified, students)
    rows = in_period(classified, period, as_of, rules, custom_start)
    timeline = student_timeline(rows, rules)
    rates = _with_rate(
        rows.groupBy("student", "start_date", "end_date").agg(*_rate_columns(rules))
    ).withColumn("period", F.lit(period))
    header = first_class(classified).join(rates, "student").select(
        "student", "class_code", "period", "start_date", "end_date",
        "lessons", "absent", "late", "attended", "heroes", "hero_rate", "hero_rate_rounded",
    )
    summary = rows.groupBy("student").agg(F.count(F.lit(1)).alias("lessons"), *status_counts(with_pass=False))
    return {
        "timeline": timeline,
        "header": header,
        "subjects": subject_results(rows, rules),
        "homework": homework_status(rows, rules),
        "summary": summary,
    }
