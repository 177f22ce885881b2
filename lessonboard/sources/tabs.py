"""Distributed scans of the exported lesson, archive and schedule tabs.

Every text cell is read as a string exactly as typed; typing happens once, in
``operators.cleaning``. Each tab is read with its own schema, so an export whose
columns come in another order, or that lacks the homework columns, never
misaligns. Parquet and CSV exports are both accepted; CSV files may carry the
spreadsheet's original Korean headers, which are renamed on read, and their rows
are numbered in file order if they have no ``row_no``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LESSON_TEXT = [
    "lesson_date",
    "student",
    "class_code",
    "attendance",
    "vocab",
    "spell",
    "reading",
    "grammar",
    "exam_type",
]
HOMEWORK_COLUMNS = ["hw_context", "hw_reading", "hw_grammar"]


def _schema(long_cols: list[str], text_cols: list[str]) -> StructType:
    return StructType(
        [StructField(c, LongType()) for c in long_cols]
        + [StructField(c, StringType()) for c in text_cols]
    )


ARCHIVE_SCHEMA = _schema(["row_no"], _LESSON_TEXT)
LIVE_SCHEMA = _schema(["row_no"], _LESSON_TEXT + HOMEWORK_COLUMNS)
SNAPSHOT_SCHEMA = StructType(
    [StructField("snapshot_id", LongType()), StructField("captured_at", TimestampType())]
    + list(LIVE_SCHEMA.fields)
)
SCHEDULE_SCHEMA = _schema(
    ["row_no"], ["student_name", "test_date", "range_start", "range_end", "book_name", "options"]
)
LEVELS_SCHEMA = StructType(
    [
        StructField("level_rank", IntegerType()),
        StructField("book_key", StringType()),
        StructField("level", StringType()),
    ]
)
CLASSES_SCHEMA = StructType(
    [StructField("class_code", StringType()), StructField("class_order", IntegerType())]
)
EXCLUDED_SCHEMA = StructType([StructField("student", StringType())])

# Original spreadsheet headers of the lesson and schedule tabs, and our names.
HEADER_NAMES = {
    "날짜": "lesson_date",
    "이름": "student",
    "반": "class_code",
    "반코드": "class_code",
    "출석": "attendance",
    "어휘점수": "vocab",
    "스펠점수": "spell",
    "독해점수": "reading",
    "문법점수": "grammar",
    "시험유형": "exam_type",
    "문맥과제": "hw_context",
    "독해과제": "hw_reading",
    "문법과제": "hw_grammar",
    "StudentName": "student_name",
    "TestDate": "test_date",
    "RangeStart": "range_start",
    "RangeEnd": "range_end",
    "BookName": "book_name",
    "Options": "options",
}


def _detect_format(path: str) -> str:
    lower = path.rstrip("/").lower()
    return "csv" if lower.endswith(".csv") or lower.endswith(".csv.gz") else "parquet"


def _number_in_file_order(raw: DataFrame) -> DataFrame:
    """Adds ``row_no``: the row's place in the tab, from 1, with the tab's files in order of their names.

    Ids ascend within a file, so a row's place follows from its file's first id
    and the rows of the files before it; the window holds one row per file.
    These few are broadcast: a shuffle by file would deal a whole file to one task.
    """
    rows = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    files = rows.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return rows.join(F.broadcast(files), ["_file", "_block"]).withColumn("row_no", place)


def _read(spark: SparkSession, path: str, schema: StructType, fmt: str | None) -> DataFrame:
    """Scan one tab and conform it to ``schema``; absent columns become nulls."""
    fmt = fmt or _detect_format(path)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("columnPruning", False)
            .csv(path)
        )
        for header, name in HEADER_NAMES.items():
            if header in raw.columns and name not in raw.columns:
                raw = raw.withColumnRenamed(header, name)
        if "row_no" in schema.names and "row_no" not in raw.columns:
            raw = _number_in_file_order(raw)
    else:
        raw = spark.read.parquet(path)
    present = set(raw.columns)
    return raw.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def _read_if_there(spark: SparkSession, path: str | None, schema: StructType, fmt: str | None) -> DataFrame | None:
    """The tab, or None if Spark finds nothing at the path."""
    try:
        if path is not None:
            return _read(spark, path, schema, fmt)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    return None


def _read_or_empty(spark: SparkSession, path: str | None, schema: StructType, fmt: str | None) -> DataFrame:
    found = _read_if_there(spark, path, schema, fmt)
    return spark.createDataFrame([], schema) if found is None else found


def read_lesson_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The live lesson tab: lesson columns plus the three homework marks."""
    return _read(spark, path, LIVE_SCHEMA, fmt)


def read_archive(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame:
    """The archive tab (no homework columns). A missing archive is an empty table."""
    return _read_or_empty(spark, path, ARCHIVE_SCHEMA, fmt)


def read_schedule(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame:
    """The test schedule with every cell as text. A missing schedule is an empty table."""
    return _read_or_empty(spark, path, SCHEDULE_SCHEMA, fmt)


def read_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One of the fixed lookup tables: ``levels``, ``classes`` or ``excluded``."""
    schema = {"levels": LEVELS_SCHEMA, "classes": CLASSES_SCHEMA, "excluded": EXCLUDED_SCHEMA}[kind]
    return _read(spark, path, schema, None)


def read_snapshot_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captures of the live tab as a file stream; each file holds whole captures."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A single exported file: watch its folder, but only that file name.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass(frozen=True)
class LessonTables:
    """The raw tabs and lookups one run of the jobs reads."""

    archive: DataFrame
    live: DataFrame
    schedule: DataFrame
    levels: DataFrame | None = None
    classes: DataFrame | None = None
    excluded: DataFrame | None = None


def load_tables(
    spark: SparkSession, tables_dir: str, live: DataFrame | None = None, lookups: bool = True
) -> LessonTables:
    """Read every tab and lookup from ``tables_dir``/<name>.parquet, or <name>.csv where there is none.

    ``live`` replaces the stored live tab, for instance with a captured copy.
    Without ``lookups`` only the three tabs are read, which is all the load needs.
    """

    def tab(name: str, schema: StructType, optional: bool = False) -> DataFrame:
        path = f"{tables_dir.rstrip('/')}/{name}"
        found = _read_if_there(spark, f"{path}.parquet", schema, None)
        if found is None:
            found = (_read_or_empty if optional else _read)(spark, f"{path}.csv", schema, None)
        return found

    return LessonTables(
        archive=tab("lesson_archive", ARCHIVE_SCHEMA, optional=True),
        live=live if live is not None else tab("lesson_live", LIVE_SCHEMA),
        schedule=tab("test_schedule", SCHEDULE_SCHEMA, optional=True),
        levels=tab("vocab_levels", LEVELS_SCHEMA) if lookups else None,
        classes=tab("class_orders", CLASSES_SCHEMA) if lookups else None,
        excluded=tab("excluded_students", EXCLUDED_SCHEMA) if lookups else None,
    )
