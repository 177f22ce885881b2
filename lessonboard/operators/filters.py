"""Row selections a board or report starts from: one day, one month, a date range, some students.

Catalyst pushes each filter into the scan of the stored lesson table. That table
is partitioned by ``lesson_month``; where the column is present, a date range
filters it too, so the scan skips all other months.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.functions import month_start, strip_text


def on_date(log: DataFrame, day: _dt.date) -> DataFrame:
    """Rows of one lesson date."""
    return between_dates(log, day, day)


def between_dates(log: DataFrame, start: _dt.date | Column, end: _dt.date | Column) -> DataFrame:
    """Rows dated from ``start`` through ``end``, both included."""
    start, end = (x if isinstance(x, Column) else F.lit(x) for x in (start, end))
    if "lesson_month" in log.columns:
        log = log.filter(F.col("lesson_month").between(month_start(start), month_start(end)))
    return log.filter(F.col("lesson_date").between(start, end))


def in_month(log: DataFrame, day: _dt.date) -> DataFrame:
    """Rows of the whole calendar month containing ``day``, also days after it."""
    first = day.replace(day=1)
    nxt = (first + _dt.timedelta(days=32)).replace(day=1)
    return between_dates(log, first, nxt - _dt.timedelta(days=1))


def for_students(log: DataFrame, students: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of the given students: a list of names, or a one-column ``student`` table.

    Given names are stripped like those of the log. A table is semi-joined, so
    a long selection never becomes a huge literal list in the plan.
    """
    if isinstance(students, DataFrame):
        names = students.select(strip_text("student").alias("student")).distinct()
        return log.join(names, "student", "left_semi")
    return log.filter(F.col("student").isin([strip_text(F.lit(s)) for s in students]))
