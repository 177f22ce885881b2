"""Spellings of one student's name that look alike on screen.

A name is the only identity a student has, so a second spelling divides the
student's lessons and tests. Hangul can be stored as whole syllables or as
their letters, and cells carry stray white space; both are invisible.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lessonboard.functions.text import WHITE_SPACE


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Each text in Unicode canonical composition (NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def split_student_names(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each name that shares its ``common_name`` with another one, with its rows in the log and the schedule.

    ``common_name`` is the composed name without any white space. Spark has no
    function for composition, so Python composes the distinct names; rows are
    counted before.
    """
    lessons = log.groupBy("student").agg(F.count(F.lit(1)).alias("lesson_rows"))
    tests = schedule.where("student is not null").groupBy("student").agg(F.count(F.lit(1)).alias("schedule_rows"))
    names = lessons.join(tests, "student", "full").select(
        "student",
        F.translate(composed("student"), WHITE_SPACE, "").alias("common_name"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("lesson_rows", "schedule_rows")),
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("common_name"))
    return names.withColumn("_spellings", spellings).where("_spellings > 1").drop("_spellings")
