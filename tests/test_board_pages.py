"""One-day boards, custom reports, level moves, planned tests and hot groups, with expected values worked out by hand."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from lessonboard.operators import board, levels, report
from lessonboard.operators.cleaning import clean_schedule, prepare_log, rejected_rows, unparsed_scores
from lessonboard.operators.filters import between_dates
from lessonboard.plans import jobs, queries
from lessonboard.plans.prepare import classify_tabs, prepare, read_lesson_log, write_lesson_log
from tests.conftest import tables

DAY = dt.date(2026, 3, 2)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_day_board_equals_that_day_of_the_full_tables(spark, small_dir, tmp_path):
    day = dt.date(2026, 2, 10)
    paths = jobs.publish_day_scoreboard(spark, small_dir, str(tmp_path / "day"), day, day)
    full = jobs.publish_scoreboard(spark, small_dir, str(tmp_path / "full"))
    keys = {"monthly_leaderboard": ("month", day.replace(day=1)), "cumulative_leaderboard": ("as_of_date", day)}
    assert spark.read.parquet(paths["board"]).count() > 0
    for name, path in paths.items():
        column, value = keys.get(name, ("lesson_date", day))
        assert _same(spark.read.parquet(path), spark.read.parquet(full[name]).where(F.col(column) == value)), name


def test_report_skips_months_outside_its_period(spark, small_dir, tmp_path):
    path = str(tmp_path / "lesson_log")
    write_lesson_log(prepare(spark, small_dir).log, path)
    log = read_lesson_log(spark, path)
    as_of = dt.date(2026, 3, 15)
    for df in (between_dates(log, DAY, as_of), report.student_report(log, "since_2026", as_of)["summary"]):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "lesson_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_custom_report_of_chosen_students(spark):
    live = [(1, "2026-02-09", "S1"), (2, "2026-02-10", "S1"), (3, "2026-03-15", "S1"), (4, "2026-03-16", "S1"), (5, "2026-03-02", "S2")]
    log = classify_tabs(tables(spark, live=live)).log
    start, end = dt.date(2026, 2, 10), dt.date(2026, 3, 15)
    rows = report.student_report(log, "custom", end, custom_start=start, students=[" S1 "])["timeline"].collect()
    assert sorted((r.position, r.row_no, r.label) for r in rows) == [(1, 2, "2/10"), (2, 3, "3/15")]


def test_crowded_day_and_common_name_are_numbered_plainly(spark):
    n = 30_000
    names = F.when(F.col("id") % 3 > 0, F.lit("가나다")).otherwise(F.concat(F.lit("가나"), (F.col("id") % 50).cast("string")))
    log = spark.range(n).select(
        F.lit(DAY).alias("lesson_date"), names.alias("student"), (F.col("id") % 2).cast("int").alias("source_rank"),
        F.col("id").alias("row_no"), F.lit("중등").alias("class_code"), F.lit("normal").alias("status"), F.lit(False).alias("is_late"),
    )
    classes = spark.createDataFrame([("중등", 2)], "class_code STRING, class_order INT")
    nobody = spark.createDataFrame([], "student STRING")
    for got, group in (
        (board.daily_scoreboard(log, classes, nobody), "lesson_date"),
        (report.student_timeline(log), "student"),
    ):
        order = Window.partitionBy(group).orderBy("student", "source_rank", "row_no")
        assert got.count() == n
        assert got.withColumn("plain", F.row_number().over(order)).where("plain <> position").isEmpty()
    roster = board.daily_roster(log).collect()
    assert [r.student for r in sorted(roster, key=lambda r: r.position)] == sorted({r.student for r in roster})


def test_more_than_a_thousand_levels(spark):
    many = [(i, f"book {i:04d}", f"level {i}") for i in range(1, 1002)]
    t = tables(spark, live=[(1, "2026-03-02", "S1")], schedule=[(1, "S1", "2026-03-01", "1", "2", "book 1001", "")], levels=many)
    log = prepare_log(t.archive, t.live)
    held = levels.student_levels(clean_schedule(t.schedule), t.levels, log)
    grid = levels.level_occupancy(log, held, t.levels)
    assert grid.count() == 1001 and [r.level for r in grid.where("active").collect()] == ["level 1001"]


def test_level_moves(spark):
    tests = [("2026-01-05", "중학기초"), ("2026-01-05", "수능완성"), ("2026-01-12", "중학기초 2판"), ("2026-02-02", "수능필수"), ("2026-04-01", "중학기초")]
    t = tables(spark, live=[(1, "2026-03-02", "S1")], schedule=[(i, "S1", day, "1", "2", book, "") for i, (day, book) in enumerate(tests)])
    rows = levels.student_level_history(clean_schedule(t.schedule), t.levels, prepare_log(t.archive, t.live)).collect()
    assert sorted((str(r.since), r.level_rank, r.previous_rank) for r in rows) == [
        ("2026-01-05", 1, None), ("2026-02-02", 6, 1), ("2026-04-01", 1, 6)
    ]


def test_planned_tests(spark):
    live = [
        (1, "2026-03-02", "S1", "중등", "출석", "90", "90", "90"), (2, "2026-03-02", "S1", "중등", "결석"),
        (3, "2026-03-02", "S2", "중등", "출석"), (4, "2026-03-02", "S3", "중등", "결석"),
    ]
    schedule = [(i, f"S{i}", "2026-03-02", "1", "2", "x", "") for i in range(1, 5)] + [(5, "S1", "2026-03-16", "1", "2", "x", "")]
    p = classify_tabs(tables(spark, live=live, schedule=schedule))
    rows = levels.planned_test_outcomes(p.schedule, p.log, dt.date(2026, 3, 15)).collect()
    assert {r.row_no: r.outcome for r in rows} == {1: "taken", 2: "unscored", 3: "absent", 4: "no_lesson"}


def test_lists_for_correction(spark):
    live = [
        (1, "2026-03-02", "S1", "중등", "출석", "79", "59", "90"),  # both floors broken, two cuts missed
        (2, "2026-03-02", "S2", "중등", "출석", "95", "89", None),  # normal: retake spelling and reading
        (3, "2026-03-02", "S3", "중등", "지각"),
        (4, "2026-02-30", "S4"), (5, " ", "S5"), (6, "2026-03-02", " "),
        (7, "2026-03-02", "S7", "중등", "출석", "95점", "", None),
    ]
    t = tables(spark, live=live)
    log, nobody = classify_tabs(t).log, spark.createDataFrame([], "student STRING")
    assert {r.row_no: r.reason for r in rejected_rows(t.archive, t.live).collect()} == {4: "bad_date", 5: "no_date", 6: "no_student"}
    assert [(r.row_no, r.subject, r.raw) for r in unparsed_scores(t.archive, t.live).collect()] == [(7, "vocab", "95점")]
    villain = board.villain_reasons(log, nobody).first()
    assert (villain.student, villain.vocab_under_80, villain.spell_under_60) == ("S1", True, True)
    assert (villain.failed_subjects, villain.scored, villain.multi_fail) == (["vocab", "spell"], 3, True)
    assert [(r.student, r.to_retake) for r in board.retest_list(log, nobody).collect()] == [("S2", ["spell", "reading"])]
    assert {r.student for r in board.pending_list(log, nobody).collect()} == {"S3", "S7"}


def test_csv_folder_without_row_numbers(spark, tmp_path):
    # Made-up lessons in two files; the second follows the first.
    folder = tmp_path / "lesson_live.csv"
    folder.mkdir()
    (folder / "part-1.csv").write_text("이름,날짜,반\nS1,2026-03-02,중등\n,,\nS1,2026-03-03,수능\n", encoding="utf-8")
    (folder / "part-2.csv").write_text('이름,날짜,반\nS1,2026-03-01,"초\n등"\n', encoding="utf-8")
    rows = queries.lesson_log_load(spark, str(tmp_path)).collect()
    assert {(r.row_no, str(r.lesson_date), r.class_code) for r in rows} == {
        (1, "2026-03-02", "중등"), (3, "2026-03-03", "수능"), (4, "2026-03-01", "초\n등")
    }
