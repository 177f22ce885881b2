"""Hero counts, ties and the leaderboard rank, tier and share."""

import datetime as dt

from lessonboard.operators import leaderboards
from lessonboard.plans.prepare import classify_tabs
from tests.conftest import tables

HERO = ("중등", "출석", "100", "100", "90")


def test_rank_tier_pct_cut_through_ties(spark):
    counts = spark.createDataFrame(
        [(dt.date(2026, 3, 1), s, n) for s, n in [("A", 8), ("B", 4), ("C", 4), ("D", 2), ("E", 2), ("F", 2)]],
        "month DATE, student STRING, hero_count BIGINT",
    )
    rows = leaderboards.rank_leaderboard(counts, ["month"]).orderBy("position").collect()
    assert [r.student for r in rows] == ["A", "B", "C", "D", "E"]
    assert [r.rank for r in rows] == [1, 2, 2, 4, 4]
    assert [r.tier for r in rows] == ["S", "A", "A", "C", "C"]
    assert [r.pct for r in rows] == [100.0, 50.0, 50.0, 25.0, 25.0]


def test_monthly_counts_whole_month_cumulative_stops(spark):
    live = [
        (1, "2026-03-10", "S1", *HERO),
        (2, "2026-03-20", "S1", *HERO),
        (3, "2026-03-15", "S2", "중등", "결석"),
        (4, "2025-12-20", "S1", *HERO),
        (5, "2026-03-10", "X", *HERO),
    ]
    log = classify_tabs(tables(spark, live=live, excluded=[" X "])).log
    excluded = spark.createDataFrame([(" X ",)], "student STRING")
    monthly = {(r.month, r.student): r.hero_count for r in leaderboards.monthly_hero_counts(log, excluded).collect()}
    assert monthly == {(dt.date(2026, 3, 1), "S1"): 2, (dt.date(2025, 12, 1), "S1"): 1}
    cum = {(r.as_of_date, r.student): r.hero_count for r in leaderboards.cumulative_hero_counts(log, excluded).collect()}
    assert cum == {
        (dt.date(2026, 3, 10), "S1"): 1,
        (dt.date(2026, 3, 15), "S1"): 1,
        (dt.date(2026, 3, 20), "S1"): 2,
    }


def test_cumulative_matches_brute_force(spark, small_dir):
    from pyspark.sql import functions as F

    from lessonboard.operators.common import exclude_students
    from lessonboard.plans.prepare import prepare

    p = prepare(spark, small_dir)
    got = leaderboards.cumulative_hero_counts(p.log, p.tables.excluded)
    heroes = exclude_students(p.log, p.tables.excluded).filter(
        (F.col("status") == "hero") & (F.col("lesson_date") >= dt.date(2026, 1, 1))
    )
    dates = p.log.select(F.col("lesson_date").alias("as_of_date")).distinct().filter(F.col("as_of_date") >= dt.date(2026, 1, 1))
    brute = (
        dates.join(heroes, heroes.lesson_date <= dates.as_of_date)
        .groupBy("as_of_date", "student")
        .agg(F.count(F.lit(1)).alias("hero_count"))
    )
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_single_day_forms_match_all_days(spark, small_dir):
    from lessonboard.plans.prepare import prepare

    p = prepare(spark, small_dir)
    day = dt.date(2026, 3, 14)  # a lesson day; the cumulative table has rows for lesson days only
    all_months = leaderboards.monthly_hero_counts(p.log, p.tables.excluded)
    one = leaderboards.monthly_hero_counts(p.log, p.tables.excluded, day=day)
    want = all_months.filter(all_months.month == dt.date(2026, 3, 1))
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0
    cum = leaderboards.cumulative_hero_counts(p.log, p.tables.excluded)
    want = cum.filter(cum.as_of_date == day)
    got = leaderboards.hero_counts_as_of(p.log, p.tables.excluded, day)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
