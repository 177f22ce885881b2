"""From raw tab cells to typed lesson and schedule rows, plus the quarantine lists.

The archive and live tabs are stacked without deduplication (a row standing in
both tabs counts twice, as on the paper board). Dates, names and scores are
parsed once here with built-in expressions, so every later job works on typed
columns and Catalyst can push date filters into the scan of a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.functions import (
    blank_to_null,
    is_number_text,
    parse_date_text,
    parse_number_text,
    parse_stripped_date,
    strip_text,
)
from lessonboard.functions.numbers import parse_stripped_number
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources.tabs import HOMEWORK_COLUMNS

SCORE_COLUMNS = ["vocab", "spell", "reading", "grammar"]
_KEPT_TEXT = ["class_code", "attendance", "exam_type"] + HOMEWORK_COLUMNS

# Columns of the prepared (typed, not yet classified) lesson table.
PREPARED_COLUMNS = [
    "source_rank",
    "row_no",
    "lesson_date",
    "student",
    "class_code",
    "attendance",
    *SCORE_COLUMNS,
    "exam_type",
    *HOMEWORK_COLUMNS,
]


def computed_once(c: Column) -> Column:
    """``c``, for rows that are filtered after they have been typed.

    Spark copies a filter to below the projection it reads from, and there every
    cell is stripped and parsed again for each mention in the condition. It does
    not do so if a column of the projection depends on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def stack_tabs(archive: DataFrame, live: DataFrame) -> DataFrame:
    """UNION ALL of both tabs by column name, archive first (source_rank 0, live 1).

    The archive's missing homework columns come out as nulls.
    """
    return (
        archive.withColumn("source_rank", F.lit(0))
        .unionByName(live.withColumn("source_rank", F.lit(1)), allowMissingColumns=True)
    )


def tag_rows(stacked: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns for every stacked row, plus ``reason`` when the load drops it.

    Each cell is stripped once and parsed once: the stripped texts are a
    projection of their own, which Catalyst keeps separate rather than
    repeating the string work in every expression that reads them. ``keep``
    names further columns to pass on.
    """
    texts = stacked.select(
        F.col("source_rank").cast("int").alias("source_rank"),
        "row_no",
        F.col("lesson_date").alias("raw_date"),
        strip_text("lesson_date").alias("_date_text"),
        strip_text("student").alias("student"),
        *[blank_to_null(c).alias(c) for c in ["class_code", "attendance"]],
        *[strip_text(c).alias(f"_{c}_text") for c in SCORE_COLUMNS],
        *[blank_to_null(c).alias(c) for c in ["exam_type", *HOMEWORK_COLUMNS]],
        *keep,
    )
    typed = texts.select(
        "*",
        parse_stripped_date(F.col("_date_text"), rules).alias("lesson_date"),
        *[parse_stripped_number(F.col(f"_{c}_text")).alias(c) for c in SCORE_COLUMNS],
    )
    date_text, student = F.col("_date_text"), F.col("student")
    reason = (
        F.when(date_text.isNull() | date_text.isin(*rules.no_date_texts), F.lit("no_date"))
        .when(F.col("lesson_date").isNull(), F.lit("bad_date"))
        .when(student.isNull() | (student == F.lit("")), F.lit("no_student"))
    )
    return typed.select(*PREPARED_COLUMNS, computed_once(reason).alias("reason"), "raw_date", *keep)


def prepare_log(archive: DataFrame, live: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed lesson rows of both tabs; rows without a valid date or a name are dropped."""
    return (
        tag_rows(stack_tabs(archive, live), rules)
        .filter(F.col("reason").isNull())
        .select(PREPARED_COLUMNS)
    )


def rejected_rows(archive: DataFrame, live: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows ``prepare_log`` drops, each with the first reason that applies."""
    return (
        tag_rows(stack_tabs(archive, live), rules)
        .filter(F.col("reason").isNotNull())
        .select("source_rank", "row_no", "reason", "raw_date")
    )


def unparsed_scores(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Score cells holding text that is not a number (dropped rows included)."""
    stacked = stack_tabs(archive, live)
    cells = stacked.select(
        F.col("source_rank").cast("int").alias("source_rank"),
        "row_no",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("subject"), F.col(c).alias("raw")) for c in SCORE_COLUMNS])
        ).alias("cell"),
    ).select("source_rank", "row_no", "cell.subject", "cell.raw")
    stripped = strip_text("raw")
    return cells.filter(
        stripped.isNotNull() & (stripped != F.lit("")) & ~is_number_text(stripped)
    )


def date_spellings(archive: DataFrame, live: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct original date text of both tabs, the date it reads as, and its row count."""
    stacked = stack_tabs(archive, live)
    counted = stacked.groupBy(F.col("lesson_date").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(
        "raw_date", parse_date_text(F.col("raw_date"), rules).alias("lesson_date"), "rows"
    )


def clean_schedule(
    schedule: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[Column, ...] = ()
) -> DataFrame:
    """Typed schedule rows; none are dropped, and bad dates or ranges become nulls.

    Ranges are truncated toward zero (3.7 gives 3). ``try_cast`` keeps absurdly
    large numbers from failing the job under ANSI mode. ``keep`` adds extra
    columns computed from the raw cells in the same projection.
    """
    student = strip_text("student_name")
    return schedule.select(
        "row_no",
        blank_to_null(student).alias("student"),
        parse_date_text(F.col("test_date"), rules).alias("test_date"),
        parse_number_text(F.col("range_start")).try_cast("bigint").alias("range_start"),
        parse_number_text(F.col("range_end")).try_cast("bigint").alias("range_end"),
        strip_text("book_name").alias("book_name"),
        strip_text("options").alias("options"),
        *keep,
    )
