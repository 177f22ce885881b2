"""The classified lesson log that the live board keeps, of which a capture rewrites only the months it changes.

An edit of the live tab touches a few days, while the log holds years. The new
capture is compared with the published one, and only the months in which rows
differ are written. The whole log is written if that can't be relied on: at the
first capture, after a run that failed half way, when the archive or the
schedule has changed, or when a month has lost its last row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonboard.functions import month_start
from lessonboard.functions.dates import parse_date_text
from lessonboard.operators.changes import changed_rows
from lessonboard.plans.prepare import read_lesson_log, write_lesson_log
from lessonboard.plans.publishing import published
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources.tabs import LIVE_SCHEMA

# What the kept log shows: the run it was written for, and a fingerprint of the files of the other tabs.
_STATE = "run BIGINT, inputs BIGINT"


def _fingerprint(spark: SparkSession, tables_dir: str) -> int:
    """Changes when a file of the archive or the schedule is added, replaced or removed. No file is opened."""
    base = tables_dir.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(base)
        .select("path", "modificationTime", "length")
        .filter(F.col("path").rlike("/(lesson_archive|test_schedule)[./]"))
    )
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("path", "modificationTime", "length")), F.lit(0))).first()[0]


def _state(spark: SparkSession, path: str) -> tuple[int | None, int | None]:
    try:
        rows = spark.read.schema(_STATE).parquet(path).collect()  # one row
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return tuple(rows[0]) if rows else (None, None)


def changed_months(before: DataFrame, after: DataFrame, rules: Rules = DEFAULT_RULES) -> list[_dt.date]:
    """First days of the months with rows that differ between two captures, neither of them empty."""
    both = before.withColumn("snapshot_id", F.lit(0)).unionByName(after.withColumn("snapshot_id", F.lit(1)))
    dates = changed_rows(both).select(F.explode(F.array("old.lesson_date", "new.lesson_date")).alias("text"))
    months = dates.select(month_start(parse_date_text("text", rules)).alias("month")).distinct()
    return sorted(r["month"] for r in months.filter("month is not null").collect())  # bounded by the calendar


def refresh_lesson_log(
    spark: SparkSession, tables_dir: str, log: DataFrame, capture: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Bring the log kept under ``out_dir`` to ``capture``, whose classified rows are in ``log``; returns its path."""
    path, state = f"{out_dir}/lesson_log/rows", f"{out_dir}/lesson_log/state"
    last, inputs = published(spark, out_dir), _fingerprint(spark, tables_dir)
    months = None
    if last and last.snapshot_id is not None and _state(spark, state) == (last.number, inputs):
        months = changed_months(spark.read.schema(LIVE_SCHEMA).parquet(f"{last.path}/capture"), capture, rules)
        filled = {r[0] for r in log.select(month_start("lesson_date")).distinct().collect()}
        emptied = [m for m in months if m not in filled]
        if emptied and not read_lesson_log(spark, path).filter(F.col("lesson_month").isin(*emptied)).isEmpty():
            months = None

    def note(run: int | None) -> None:
        spark.createDataFrame([(run, inputs)], _STATE).coalesce(1).write.mode("overwrite").parquet(state)

    note(None)  # a run that stops from here on leaves a log that nobody relies on
    if months != []:
        write_lesson_log(log, path, months)
    note(last.number + 1 if last else 1)
    return path
