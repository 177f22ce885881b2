"""What teachers follow up: open retests, skipped book units, hard units and students who may need help.

A name can be shared by many children (the trial lesson) and hold a large share
of all rows. Lessons and tests are therefore first added up by day or by first
unit, so that the windows of one student hold a calendar's or a book's worth of
rows, whatever the number of lessons.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.operators.board import retest_list
from lessonboard.operators.common import exclude_students
from lessonboard.operators.levels import due_tests, vocab_book_rows
from lessonboard.operators.report import subject_results
from lessonboard.rules import DEFAULT_RULES, Rules


def retest_follow_up(classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per subject to retake, with the day of the next pass and the fails before it.

    ``cleared_on`` is null while the retest is open. Results of the same day
    never clear it, and one pass clears all earlier retests of the subject.
    """
    key = ["student", "subject", "lesson_date"]
    retests = retest_list(classified, excluded, rules).withColumn("subject", F.explode("to_retake")).drop("to_retake")
    result = F.col("result")
    results = subject_results(classified, rules).select(
        *key, (result == "pass").alias("passed"), (result == "fail").cast("long").alias("failed")
    )
    days = results.unionByName(retests.select(*key, F.lit(False).alias("passed"), F.lit(0).cast("long").alias("failed")))
    days = days.groupBy(*key).agg(F.max("passed").alias("passed"), F.sum("failed").alias("failed"))
    later = Window.partitionBy("student", "subject").orderBy(F.desc("lesson_date")).rowsBetween(Window.unboundedPreceding, -1)
    # Fails after each day; those from the passing day on are not counted.
    days = days.withColumn("_after", F.coalesce(F.sum("failed").over(later), F.lit(0)))
    here = F.struct(F.col("lesson_date").alias("day"), (F.col("_after") + F.col("failed")).alias("fails"))
    days = days.withColumn("_pass", F.last(F.when(F.col("passed"), here), ignorenulls=True).over(later))
    return retests.join(days, key).select(
        "source_rank", "row_no", "subject", "lesson_date", "student",
        F.col("_pass.day").alias("cleared_on"),
        (F.col("_after") - F.coalesce(F.col("_pass.fails"), F.lit(0))).alias("failed_since"),
    )


def _tested_units() -> Column:
    """Whether a schedule row names a range of units that is not reversed."""
    return F.coalesce(F.col("range_end") >= F.col("range_start"), F.lit(False))


def book_progress(schedule: DataFrame, classified: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per student and book, the units tested by ``as_of`` and the runs of units skipped in between.

    Only tests that were taken count. Ranges are merged as ranges, never unit
    by unit, so a mistyped range of a billion units costs no more than another.
    """
    taken = due_tests(schedule, classified, as_of).filter((F.col("outcome") == "taken") & (F.col("book_name") != "") & _tested_units())
    # Decimals, so that no sum leaves the range of a long.
    first, last = (F.col(c).cast("decimal(20,0)") for c in ("range_start", "range_end"))
    ranges = taken.groupBy("student", "book_name", first.alias("first")).agg(F.max(last).alias("last"), F.count(F.lit(1)).alias("tests"))
    before = Window.partitionBy("student", "book_name").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_next", F.max("last").over(before) + 1)
    first, last, following = F.col("first"), F.col("last"), F.col("_next")
    new = F.greatest(last - F.greatest(first, following) + 1, F.lit(0))
    text = F.concat_ws("-", following.cast("string"), (first - 1).cast("string"))
    gap = F.when(first > following, F.struct(following.alias("at"), text.alias("text")))
    return ranges.groupBy("student", "book_name").agg(
        F.sum("tests").alias("tests"),
        F.min("first").cast("long").alias("first_unit"),
        F.max("last").cast("long").alias("last_unit"),
        F.sum(new).try_cast("long").alias("units_tested"),
        F.transform(F.sort_array(F.collect_list(gap)), lambda g: g["text"]).alias("skipped"),
    )


def unit_difficulty(
    schedule: DataFrame, levels: DataFrame, classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per vocabulary book and unit, the lessons on days when it was tested and their vocabulary scores.

    A lesson counts once for a unit, however many planned tests of the day
    cover it. A student's lessons of one day are added up before they meet the
    day's units.
    """
    scores = exclude_students(subject_results(classified, rules).filter(F.col("subject") == "vocab"), excluded)
    days = scores.groupBy("student", F.col("lesson_date").alias("test_date")).agg(
        F.count(F.lit(1)).alias("lessons"),
        F.sum("score").alias("total"),
        F.count_if(F.col("score") < rules.vocab_cut).alias("below"),
    )
    tests = vocab_book_rows(schedule, levels).filter(_tested_units())
    units = tests.select(
        "student", "test_date", "book_name", F.explode(F.sequence("range_start", "range_end")).alias("unit")
    ).distinct()
    students = units.join(days, ["student", "test_date"]).groupBy("book_name", "unit", "student").agg(
        *(F.sum(c).alias(c) for c in ("lessons", "total", "below"))
    )
    return students.groupBy("book_name", "unit").agg(
        F.sum("lessons").alias("lessons"),
        F.count(F.lit(1)).alias("students"),
        (F.sum("total") / F.sum("lessons")).alias("mean_vocab"),
        F.sum("below").alias("below_cut"),
    )


def students_at_risk(
    classified: DataFrame, excluded: DataFrame, as_of: _dt.date, prior_lessons: float = 3.0
) -> DataFrame:
    """Per student with graded lessons through ``as_of``, the chance that the next one is judged a villain.

    It is the student's own share of villains, drawn towards the share of all
    students as if ``prior_lessons`` further lessons had that share. So a
    student with few lessons is neither cleared nor accused by one of them.
    Later rows play no part.
    """
    graded = classified.filter(F.col("status").isin("hero", "normal", "villain") & (F.col("lesson_date") <= F.lit(as_of)))
    students = exclude_students(graded, excluded).groupBy("student").agg(
        F.count(F.lit(1)).alias("lessons"), F.count_if(F.col("status") == "villain").alias("villains")
    )
    overall = students.agg(F.sum("villains") / F.sum("lessons")).scalar()
    chance = (F.col("villains") + overall * prior_lessons) / (F.col("lessons") + F.lit(prior_lessons))
    return students.withColumn("chance", chance)
