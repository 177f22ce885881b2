"""Jobs that store their results: the load, the scoreboard and the student report.

Each job writes the classified lesson table once and reads it back, so the
several outputs built from it share one scan of a stored, month-partitioned
table instead of re-running the parsing and the schedule join for each.
Outputs are overwritten, so a rerun or a retry after a lost executor leaves
the same tables behind. The tables of a board are published together
(``plans.publishing``), so readers never see those of two runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from lessonboard.operators import board, leaderboards, levels, month_end, report, summaries
from lessonboard.operators.cleaning import rejected_rows
from lessonboard.operators.filters import on_date
from lessonboard.plans.prepare import (
    Prepared,
    classify_tabs,
    read_lesson_log,
    write_lesson_log,
    write_table,
)
from lessonboard.plans.publishing import publish
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources import LessonTables, load_tables


def load_lesson_log(
    spark: SparkSession, tables: LessonTables, out_dir: str, rules: Rules = DEFAULT_RULES
) -> Prepared:
    """Write ``lesson_log`` (classified, by month), ``rejected`` beside it and ``schedule``.

    Returns the run's inputs with the log read back from storage.
    """
    prepared = classify_tabs(tables, rules)
    write_lesson_log(prepared.log, f"{out_dir}/lesson_log")
    return store_side_tables(spark, prepared, f"{out_dir}/lesson_log", out_dir, rules)


def store_side_tables(
    spark: SparkSession, prepared: Prepared, log_path: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> Prepared:
    """Write ``rejected`` and ``schedule``; returns the run's inputs with the log stored at ``log_path``."""
    tables = prepared.tables
    # A plan of its own rather than a persisted copy of every typed row: it
    # reads only row_no, the date and the name, and parses only the dates.
    write_table(rejected_rows(tables.archive, tables.live, rules), f"{out_dir}/rejected")
    write_table(prepared.schedule, f"{out_dir}/schedule")
    return Prepared(
        tables,
        read_lesson_log(spark, log_path),
        spark.read.parquet(f"{out_dir}/schedule"),
    )


def scoreboard_tables(
    prepared: Prepared, rules: Rules = DEFAULT_RULES, held: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The board and its side tables for every lesson date.

    Exclusions apply to everything except the level tables. ``held`` may pass
    the students' levels when the caller already has them.
    """
    t, log = prepared.tables, prepared.log
    if held is None:
        held = levels.student_levels(prepared.schedule, t.levels, log, rules)
    return {
        "board": board.daily_scoreboard(log, t.classes, t.excluded, rules),
        "daily_summary": summaries.daily_summary(log, t.excluded),
        "monthly_leaderboard": leaderboards.rank_leaderboard(
            leaderboards.monthly_hero_counts(log, t.excluded), ["month"], rules
        ),
        "cumulative_leaderboard": leaderboards.rank_leaderboard(
            leaderboards.cumulative_hero_counts(log, t.excluded, rules), ["as_of_date"], rules
        ),
        "level_groups": levels.level_groups(log, held),
        "level_occupancy": levels.level_occupancy(log, held, t.levels),
        "hero_audit": board.hero_audit(log, t.excluded, rules),
        "villain_reasons": board.villain_reasons(log, t.excluded, rules),
    }


def write_scoreboard(prepared: Prepared, out_dir: str, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Write the board and every side table under ``out_dir``.

    The students' levels feed two tables, so they are kept for the writes
    (a lost block is recomputed from the stored tables).
    """
    t = prepared.tables
    held = levels.student_levels(prepared.schedule, t.levels, prepared.log, rules).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        paths = {}
        for name, df in scoreboard_tables(prepared, rules, held).items():
            paths[name] = f"{out_dir}/{name}"
            write_table(df, paths[name])
        return paths
    finally:
        held.unpersist()


def publish_scoreboard(
    spark: SparkSession, tables_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, str]:
    """Load the tabs, then publish the board and every side table together; returns their paths."""
    paths = {}

    def write(run_dir: str) -> None:
        prepared = load_lesson_log(spark, load_tables(spark, tables_dir), run_dir, rules)
        paths.update(write_scoreboard(prepared, run_dir, rules))

    publish(spark, out_dir, write)
    return paths


def publish_day_scoreboard(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: _dt.date,
    day: _dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, str]:
    """Load the tabs, then write the board of one day and its side tables.

    Without ``day`` it is the latest lesson date on or before ``as_of``. The
    monthly leaderboard covers the day's whole month, the cumulative one the
    season through the day.
    """
    prepared = load_lesson_log(spark, load_tables(spark, tables_dir), out_dir, rules)
    t, log = prepared.tables, prepared.log
    day = day or board.default_date(log, as_of).first()["default_date"] or as_of
    today = Prepared(t, on_date(log, day), prepared.schedule)
    tables = scoreboard_tables(today, rules) | {
        "monthly_leaderboard": leaderboards.rank_leaderboard(
            leaderboards.monthly_hero_counts(log, t.excluded, day), ["month"], rules
        ),
        "cumulative_leaderboard": leaderboards.rank_leaderboard(
            leaderboards.hero_counts_as_of(log, t.excluded, day, rules), ["as_of_date"], rules
        ),
    }
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}


def publish_student_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: _dt.date,
    period: str = "since_2026",
    rules: Rules = DEFAULT_RULES,
    custom_start: _dt.date | None = None,
    students: Iterable[str] | None = None,
) -> dict[str, str]:
    """Load the tabs, then write the report tables of one period for every student or the given ones."""
    prepared = load_lesson_log(spark, load_tables(spark, tables_dir), out_dir, rules)
    tables = report.student_report(prepared.log, period, as_of, rules, custom_start, students)
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/report_{name}"
        write_table(df, paths[name])
    return paths


def publish_month_end(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: _dt.date, rules: Rules = DEFAULT_RULES
) -> dict[str, str]:
    """Close all months before that of ``as_of``: publish the new archive, the remaining live tab and the copies together.

    The given tabs stay as they are. Which rows move is stored once and read for each of the three tables.
    """
    t, paths = load_tables(spark, tables_dir, lookups=False), {}

    def write(run_dir: str) -> None:
        write_table(month_end.finished_rows(t.archive, t.live, as_of, rules), f"{run_dir}/finished")
        for name, df in month_end.close_months(t.archive, t.live, spark.read.parquet(f"{run_dir}/finished")).items():
            paths[name] = f"{run_dir}/{name}"
            write_table(df, paths[name])

    publish(spark, out_dir, write)
    return paths
