"""Every published table as a function of (spark, tables_dir).

``tables_dir`` holds the exported tabs as ``<name>.parquet``: lesson_archive,
lesson_live, test_schedule, live_snapshots, vocab_levels, class_orders and
excluded_students. Each function returns a lazy DataFrame with the table's
documented columns; jobs that must store results (the load, the board, the
report and the streams) write under the session's work folder and return
what they wrote. The report day comes from the session (``report_day``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonboard.operators import board, changes, cleaning, follow_up, leaderboards, levels, names, report
from lessonboard.operators.classify import comprehensive_keys as _comprehensive_keys
from lessonboard.operators.classify import unmarked_comprehensive
from lessonboard.plans import jobs
from lessonboard.plans.prepare import LESSON_LOG_COLUMNS, Prepared, prepare, read_lesson_log, write_table
from lessonboard.rules import DEFAULT_RULES
from lessonboard.session import job_dir, report_day, report_start
from lessonboard.sources import load_tables
from lessonboard.sources.tabs import SNAPSHOT_SCHEMA
from lessonboard.streaming.live import run_live_hero_counts, run_live_scoreboard

R = DEFAULT_RULES


def _prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    return prepare(spark, tables_dir, R)


def _levels(p: Prepared) -> DataFrame:
    return levels.student_levels(p.schedule, p.tables.levels, p.log, R)


def _kept(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Stores rows that job ``name`` reads several times, so that the tabs are scanned and parsed once."""
    path = f"{job_dir(spark, name, tables_dir)}/rows"
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


# Load and data quality


def lesson_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified lesson table, written partitioned by month and read back."""
    out = job_dir(spark, "lesson_log_load", tables_dir)
    jobs.load_lesson_log(spark, load_tables(spark, tables_dir, lookups=False), out, R)
    return read_lesson_log(spark, f"{out}/lesson_log").select(*LESSON_LOG_COLUMNS)


def schedule_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed test schedule, written and read back."""
    out = job_dir(spark, "schedule_load", tables_dir)
    t = load_tables(spark, tables_dir)
    cleaning.clean_schedule(t.schedule, R).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def lesson_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).log.select(
        "source_rank", "row_no", "lesson_date", "student", "is_late", "is_comprehensive", "status", "retest"
    )


def lesson_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return cleaning.date_spellings(t.archive, t.live, R)


def rejected_lesson_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the load drops, written beside the lesson table and read back."""
    out = job_dir(spark, "lesson_log_load", tables_dir)
    t = load_tables(spark, tables_dir)
    write_table(cleaning.rejected_rows(t.archive, t.live, R), f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def unparsed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return cleaning.unparsed_scores(t.archive, t.live)


def duplicate_lesson_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return board.duplicate_lesson_entries(_prepared(spark, tables_dir).log)


def schedule_row_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return levels.schedule_row_checks(t.schedule, t.levels, R)


def live_tab_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was added, edited or deleted in the live tab between its captures."""
    captures = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/live_snapshots.parquet")
    return changes.live_tab_changes(captures, comprehensive_keys(spark, tables_dir), R)


def split_student_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students whose rows are divided over several spellings of one name."""
    t = load_tables(spark, tables_dir)
    return names.split_student_names(cleaning.prepare_log(t.archive, t.live, R), cleaning.clean_schedule(t.schedule, R))


# Comprehensive exams


def comprehensive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return _comprehensive_keys(cleaning.clean_schedule(t.schedule, R), R)


def comprehensive_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).log.select(
        "source_rank", "row_no", "scheduled", "marked", "is_comprehensive"
    )


def unmarked_comprehensive_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lessons on a scheduled comprehensive-exam day whose exam type is not marked."""
    return unmarked_comprehensive(_prepared(spark, tables_dir).log)


def schedule_students_without_lessons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled students who never appear in either lesson tab."""
    t = load_tables(spark, tables_dir)
    log = cleaning.prepare_log(t.archive, t.live, R)
    return levels.schedule_students_without_lessons(cleaning.clean_schedule(t.schedule, R), log)


# Board


def daily_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the board with all side tables, and returns the board."""
    out = job_dir(spark, "daily_scoreboard", tables_dir)
    paths = jobs.publish_scoreboard(spark, tables_dir, out, R)
    return spark.read.parquet(paths["board"])


def day_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the board page of the report day, and returns its board."""
    out = job_dir(spark, "day_scoreboard", tables_dir)
    paths = jobs.publish_day_scoreboard(spark, tables_dir, out, report_day(spark), rules=R)
    return spark.read.parquet(paths["board"])


def daily_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    pairs = cleaning.prepare_log(t.archive, t.live, R).select("lesson_date", "student").distinct()
    return board.daily_roster(_kept(spark, tables_dir, "daily_roster", pairs))


def lesson_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return board.lesson_dates(cleaning.prepare_log(t.archive, t.live, R))


def default_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return board.default_date(cleaning.prepare_log(t.archive, t.live, R), report_day(spark))


def masked_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return board.masked_names(cleaning.prepare_log(t.archive, t.live, R), R)


def hero_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return board.hero_audit(p.log, p.tables.excluded, R)


def villain_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return board.villain_reasons(p.log, p.tables.excluded, R)


def retest_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return board.retest_list(p.log, p.tables.excluded, R)


def pending_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return board.pending_list(p.log, p.tables.excluded, R)


# Leaderboards


def monthly_hero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return leaderboards.monthly_hero_counts(p.log, p.tables.excluded)


def cumulative_hero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return leaderboards.cumulative_hero_counts(p.log, p.tables.excluded, R)


def monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    counts = leaderboards.monthly_hero_counts(p.log, p.tables.excluded)
    return leaderboards.rank_leaderboard(counts, ["month"], R)


def cumulative_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    counts = leaderboards.cumulative_hero_counts(p.log, p.tables.excluded, R)
    return leaderboards.rank_leaderboard(counts, ["as_of_date"], R)


def class_monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    counts = leaderboards.class_hero_counts(p.log, p.tables.excluded)
    return leaderboards.rank_leaderboard(counts, ["month", "class_code"], R)


# Vocabulary levels


def book_level_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return levels.book_level_resolution(cleaning.clean_schedule(t.schedule, R), t.levels, R)


def latest_vocab_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    log = cleaning.prepare_log(t.archive, t.live, R)
    return levels.latest_vocab_book(cleaning.clean_schedule(t.schedule, R), t.levels, log)


def student_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    log = cleaning.prepare_log(t.archive, t.live, R)
    return levels.student_levels(cleaning.clean_schedule(t.schedule, R), t.levels, log, R)


def student_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each student moved to another vocabulary level."""
    t = load_tables(spark, tables_dir)
    log = cleaning.prepare_log(t.archive, t.live, R)
    return levels.student_level_history(cleaning.clean_schedule(t.schedule, R), t.levels, log, R)


def planned_test_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each planned test due by the report day was taken."""
    p = _prepared(spark, tables_dir)
    return levels.planned_test_outcomes(p.schedule, p.log, report_day(spark))


def level_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return levels.level_groups(p.log, _levels(p))


def level_groups_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return levels.level_groups(p.log, _levels(p), by_class=True)


def level_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return levels.level_occupancy(p.log, _levels(p), p.tables.levels)


# Student report


def subject_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.subject_results(_prepared(spark, tables_dir).log, R)


def homework_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return report.homework_status(cleaning.prepare_log(t.archive, t.live, R), R)


def student_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _prepared(spark, tables_dir).log.select("student", "lesson_date", "source_rank", "row_no", "status", "is_late")
    return report.student_timeline(_kept(spark, tables_dir, "student_timeline", rows), R)


def first_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return report.first_class(cleaning.prepare_log(t.archive, t.live, R))


def class_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row where a student's stored class code changes from their previous row."""
    t = load_tables(spark, tables_dir)
    return report.class_changes(cleaning.prepare_log(t.archive, t.live, R))


def student_date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return report.student_date_span(cleaning.prepare_log(t.archive, t.live, R))


def student_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return report.student_months(cleaning.prepare_log(t.archive, t.live, R))


def student_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every report table for the default period, and returns the timeline."""
    out = job_dir(spark, "student_report", tables_dir)
    paths = jobs.publish_student_report(spark, tables_dir, out, report_day(spark), "since_2026", R)
    return spark.read.parquet(paths["timeline"])


def student_report_custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every report table from the session's start day on, and returns the timeline."""
    out = job_dir(spark, "student_report_custom", tables_dir)
    paths = jobs.publish_student_report(
        spark, tables_dir, out, report_day(spark), "custom", R, custom_start=report_start(spark)
    )
    return spark.read.parquet(paths["timeline"])


# Follow-up and month-end close


def _graded(spark: SparkSession, tables_dir: str, name: str) -> tuple[Prepared, DataFrame]:
    """The typed tabs, and the classified log without homework and texts, stored for several reads."""
    p = _prepared(spark, tables_dir)
    rows = p.log.select("source_rank", "row_no", "lesson_date", "student", "status", "retest", "vocab", "spell", "reading", "grammar")
    return p, _kept(spark, tables_dir, name, rows)


def retest_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each needed retest was made good by a later pass, and which are still open."""
    p, log = _graded(spark, tables_dir, "retest_follow_up")
    return follow_up.retest_follow_up(log, p.tables.excluded, R)


def book_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each student has come in each book by the report day, and the units never tested in between."""
    p = _prepared(spark, tables_dir)
    return follow_up.book_progress(p.schedule, p.log, report_day(spark))


def unit_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How students score on days when a unit of a vocabulary book is tested."""
    p = _prepared(spark, tables_dir)
    return follow_up.unit_difficulty(p.schedule, p.tables.levels, p.log, p.tables.excluded, R)


def students_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each student's next graded lesson after the report day is judged a villain."""
    rows = _prepared(spark, tables_dir)
    return follow_up.students_at_risk(rows.log, rows.tables.excluded, report_day(spark))


def archive_finished_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the archive with all months before the report day's, the remaining live tab and the copies; returns the archive."""
    out = job_dir(spark, "archive_finished_months", tables_dir)
    return spark.read.parquet(jobs.publish_month_end(spark, tables_dir, out, report_day(spark), R)["archive"])


# Streams


def live_scoreboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the live board stream over all captures, and returns the summary it keeps."""
    out = job_dir(spark, "live_scoreboard_stream", tables_dir)
    paths = run_live_scoreboard(spark, tables_dir, f"{tables_dir.rstrip('/')}/live_snapshots.parquet", out)
    return spark.read.parquet(paths["daily_summary"])


def live_hero_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the monthly hero count stream over all captures, and returns the counts it keeps."""
    out = job_dir(spark, "live_hero_counts_stream", tables_dir)
    path = run_live_hero_counts(spark, tables_dir, f"{tables_dir.rstrip('/')}/live_snapshots.parquet", out)
    return spark.read.parquet(path)

