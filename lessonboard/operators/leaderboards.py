"""Hero counts per month and since the season start, and the top-five leaderboards."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import month_start
from lessonboard.operators.common import exclude_students, top_rows
from lessonboard.operators.filters import between_dates, in_month
from lessonboard.rules import DEFAULT_RULES, Rules


def _heroes(classified: DataFrame, excluded: DataFrame) -> DataFrame:
    return exclude_students(classified.filter(F.col("status") == "hero"), excluded)


def monthly_hero_counts(
    classified: DataFrame, excluded: DataFrame, day: _dt.date | None = None
) -> DataFrame:
    """Hero rows per calendar month and student; students without heroes are absent.

    A month counts all its days, also those after a chosen ``day``; with
    ``day`` only that day's month is counted. Rows, not days, are counted.
    """
    if day is not None:
        classified = in_month(classified, day)
    return (
        _heroes(classified, excluded)
        .groupBy(month_start("lesson_date").alias("month"), "student")
        .agg(F.count(F.lit(1)).alias("hero_count"))
    )


def class_hero_counts(classified: DataFrame, excluded: DataFrame) -> DataFrame:
    """Hero rows per month, class code as stored on each row, and student."""
    return (
        _heroes(classified, excluded)
        .groupBy(month_start("lesson_date").alias("month"), "class_code", "student")
        .agg(F.count(F.lit(1)).alias("hero_count"))
    )


def cumulative_hero_counts(
    classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES, since: _dt.date | None = None
) -> DataFrame:
    """For each lesson date from ``since``, each student's hero rows from ``since`` to that date.

    Heroes are first counted per (student, day). A running sum over each
    student's hero days gives the total as of that day, which holds for all
    lesson dates before the student's next hero day. These are cut from the
    list of all lesson dates, which the calendar bounds, so nothing is joined
    by date. Output grows with (dates x students with heroes).
    """
    since = since or rules.season_start
    classified = classified.filter(F.col("lesson_date") >= F.lit(since))
    dates = classified.select("lesson_date").distinct().agg(F.sort_array(F.collect_list("lesson_date"))).scalar()
    daily = (
        _heroes(classified, excluded)
        .groupBy("student", "lesson_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("at", F.array_position(dates, F.col("lesson_date")).cast("int"))
    )
    w = Window.partitionBy("student").orderBy("lesson_date")
    running = daily.select(
        "student",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("hero_count"),
        "at",
        F.lead("at").over(w).alias("next"),
    )
    held = F.slice(dates, F.col("at"), F.coalesce("next", F.size(dates) + 1) - F.col("at"))
    return running.select(F.explode(held).alias("as_of_date"), "student", F.col("hero_count").cast("bigint").alias("hero_count"))


def hero_counts_as_of(
    classified: DataFrame, excluded: DataFrame, day: _dt.date, rules: Rules = DEFAULT_RULES,
    since: _dt.date | None = None,
) -> DataFrame:
    """Each student's hero rows from ``since`` through ``day``: one date of the cumulative counts."""
    since = since or rules.season_start
    return (
        _heroes(between_dates(classified, since, day), excluded)
        .groupBy("student")
        .agg(F.count(F.lit(1)).alias("hero_count"))
        .select(F.lit(day).alias("as_of_date"), "student", "hero_count")
    )


def rank_leaderboard(counts: DataFrame, group: Sequence[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Top ``rules.top_n`` per group by hero count, then name; with rank, tier and pct.

    Rank is competition rank among the kept rows (8, 4, 4, 2, 2 gives 1, 2, 2,
    4, 4); the tier follows the rank; pct is the share of the group's leader.
    """
    group = list(group)
    kept = top_rows(counts, group, [F.desc("hero_count"), F.asc("student")], rules.top_n)
    by_count = Window.partitionBy(*group).orderBy(F.desc("hero_count"))
    whole = Window.partitionBy(*group)
    tiers = F.array(*[F.lit(t) for t in rules.tiers])
    return kept.select(
        *group,
        F.col("position").cast("int").alias("position"),
        "student",
        F.col("hero_count").cast("bigint").alias("hero_count"),
        F.rank().over(by_count).cast("int").alias("rank"),
        F.element_at(tiers, F.least(F.rank().over(by_count), F.lit(len(rules.tiers)))).alias("tier"),
        (F.col("hero_count") * 100.0 / F.max("hero_count").over(whole)).alias("pct"),
    )
