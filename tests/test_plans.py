"""Plan shape: no Python evaluation, no cartesian products, pushed filters on the stored table."""

import datetime as dt

from pyspark.sql import functions as F

from lessonboard.operators import board, leaderboards, levels, month_end
from lessonboard.operators.cleaning import prepare_log, rejected_rows
from lessonboard.plans.prepare import prepare, read_lesson_log, write_lesson_log
from tests.conftest import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_table_prunes_months(spark, small_dir, tmp_path):
    p = prepare(spark, small_dir)
    path = str(tmp_path / "lesson_log")
    write_lesson_log(p.log, path)
    stored = spark.read.parquet(path)
    q = stored.filter(
        (F.col("lesson_month") == dt.date(2026, 3, 1)) & (F.col("lesson_date") >= dt.date(2026, 3, 10))
    ).select("student", "status")
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(lesson_month" in plan
    assert "PushedFilters: [IsNotNull(lesson_date), GreaterThanOrEqual(lesson_date" in plan
    assert read_lesson_log(spark, path).count() == p.log.count()


def test_leaderboard_limits_before_shuffle(spark, small_dir):
    p = prepare(spark, small_dir)
    counts = leaderboards.monthly_hero_counts(p.log, p.tables.excluded)
    df = leaderboards.rank_leaderboard(counts, ["month"])
    df.count()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_lookups_are_not_reshuffled(spark, small_dir):
    from lessonboard.sources import load_tables

    t = load_tables(spark, small_dir)
    for lookup in (t.levels, t.classes, t.excluded):
        assert "RoundRobinPartitioning" not in _plan(lookup)


def test_board_reads_the_log_twice(spark, small_dir, tmp_path):
    """Once for the rows and once for the sizes of their groups, however finely the board is ordered."""
    p = prepare(spark, small_dir)
    path = str(tmp_path / "lesson_log")
    write_lesson_log(p.log, path)
    classes = spark.createDataFrame([("A", 1)], "class_code STRING, class_order INT")
    excluded = spark.createDataFrame([("S",)], "student STRING")
    plan = _plan(board.daily_scoreboard(read_lesson_log(spark, path), classes, excluded))
    assert plan.count("FileScan parquet") == 2


def test_finished_lessons_are_not_shuffled_by_text(spark, small_dir):
    t = prepare(spark, small_dir).tables
    plan = _plan(month_end.finished_rows(t.archive, t.live, dt.date(2026, 3, 15)))
    assert "to_json" not in plan and "StructsToJson" not in plan


def test_filters_do_not_parse_cells_again(spark):
    t = tables(spark, live=[(1, "2026-03-02", "S1", "중등"), (2, "no date", "S2")])
    for df in prepare_log(t.archive, t.live), rejected_rows(t.archive, t.live):
        filters = df._jdf.queryExecution().optimizedPlan().toString().split("Filter ")[1:]
        assert filters and not any("RLIKE" in f.splitlines()[0] or "trim(" in f.splitlines()[0] for f in filters)
        assert df.count() == 1
