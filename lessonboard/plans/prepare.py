"""The shared first stage of every job: stacked tabs to the classified lesson table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonboard.functions import month_start
from lessonboard.operators.classify import classify, comprehensive_keys, flag_comprehensive
from lessonboard.operators.cleaning import PREPARED_COLUMNS, clean_schedule, prepare_log
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources import LessonTables, load_tables

# Columns of the stored, classified lesson table.
LESSON_LOG_COLUMNS = PREPARED_COLUMNS + ["is_late", "is_comprehensive", "status", "retest"]
_TYPES = {"source_rank": "INT", "row_no": "BIGINT", "lesson_date": "DATE", "is_late": "BOOLEAN",
          "is_comprehensive": "BOOLEAN", "retest": "BOOLEAN",
          "vocab": "DOUBLE", "spell": "DOUBLE", "reading": "DOUBLE", "grammar": "DOUBLE"}
# Schema of the stored table, partition column last; an empty table has no files to infer it from.
LESSON_LOG_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'STRING')}" for c in LESSON_LOG_COLUMNS) + ", lesson_month DATE"


@dataclass(frozen=True)
class Prepared:
    """Typed inputs shared by the jobs of one run."""

    tables: LessonTables
    log: DataFrame  # classified lesson rows (plus ``scheduled`` and ``marked``)
    schedule: DataFrame  # typed schedule


def classify_tabs(tables: LessonTables, rules: Rules = DEFAULT_RULES) -> Prepared:
    """Type both lesson tabs and the schedule, flag comprehensive exams and judge every row."""
    log = prepare_log(tables.archive, tables.live, rules)
    schedule = clean_schedule(tables.schedule, rules)
    keys = comprehensive_keys(schedule, rules)
    return Prepared(tables, classify(flag_comprehensive(log, keys, rules), rules), schedule)


def prepare(spark: SparkSession, tables_dir: str, rules: Rules = DEFAULT_RULES) -> Prepared:
    return classify_tabs(load_tables(spark, tables_dir), rules)


def write_lesson_log(log: DataFrame, path: str, months: Sequence[_dt.date] | None = None) -> None:
    """Store the classified table partitioned by lesson month; a rerun replaces it.

    With ``months``, named by their first days, only these are replaced; the files of all others stay.

    The ``rebalance`` hint groups rows by month before the write, and adaptive
    execution splits a large month into pieces of the advisory partition
    size, so each task writes one file of one month instead of every task
    writing a small file into every month. Unlike a range repartition it
    needs no sampling pass over the (re-computed) input.
    """
    rows = log.select(*LESSON_LOG_COLUMNS, month_start("lesson_date").alias("lesson_month"))
    if months is not None:
        rows = rows.filter(F.col("lesson_month").isin(*months))
    (
        rows.hint("rebalance", "lesson_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if months is None else "dynamic")
        .partitionBy("lesson_month")
        .parquet(path)
    )


def read_lesson_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored classified table, with ``lesson_month`` for selections that skip months."""
    return spark.read.schema(LESSON_LOG_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)

