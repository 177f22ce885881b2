"""Moving finished months from the live tab into the archive."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonboard.operators.cleaning import HOMEWORK_COLUMNS, PREPARED_COLUMNS, prepare_log
from lessonboard.operators.common import number_rows, row_range
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources.tabs import LIVE_SCHEMA

_CELLS = [f.name for f in LIVE_SCHEMA.fields if f.name != "row_no"]
_LESSON = [c for c in PREPARED_COLUMNS if c not in ("source_rank", "row_no", *HOMEWORK_COLUMNS)]


def _lesson() -> Column:
    """All that makes two rows the same lesson, as two 64-bit hashes, so that the tabs are not shuffled by their text."""
    scores = {"vocab", "spell", "reading", "grammar"}
    # Adding zero makes a score of -0 the same as 0. A hash skips nulls, so whether a cell is null is hashed as well.
    cells = [F.col(c) + F.lit(0.0) if c in scores else F.col(c) for c in _LESSON]
    parts = [part for c in cells for part in (c, c.isNull())]
    return F.struct(*(F.xxhash64(F.lit(seed), *parts).alias(f"hash{seed}") for seed in (0, 1)))


def finished_rows(archive: DataFrame, live: DataFrame, as_of: _dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``row_no`` of the live tab's finished lessons and ``is_copy``, whether the archive already has the lesson.

    A lesson is finished if its month ended before ``as_of``. If the archive
    holds a lesson k times, its first k live rows are copies. So closing a month
    again finds nothing to move, also if the live tab was never cut.
    """
    log = prepare_log(archive, live, rules).filter(F.col("lesson_date") < F.trunc(F.lit(as_of), "month"))
    rows = log.select("source_rank", "row_no", _lesson().alias("lesson"))
    archived = rows.filter("source_rank = 0").groupBy("lesson").agg(F.count(F.lit(1)).alias("archived"))
    open_rows = rows.filter("source_rank = 1").select("row_no", "lesson", row_range().alias("_range"))
    numbered = number_rows(open_rows, ["lesson"], [["_range"]], [F.col("row_no")])
    return numbered.join(archived, "lesson", "left").select(
        "row_no", (F.col("position") <= F.coalesce(F.col("archived"), F.lit(0))).alias("is_copy")
    )


def close_months(archive: DataFrame, live: DataFrame, finished: DataFrame) -> dict[str, DataFrame]:
    """The new ``archive``, the remaining ``live`` tab and the ``copies`` that were left out.

    ``finished`` comes from :func:`finished_rows`. Archive rows keep their
    numbers; moved rows are numbered on from the largest, in live order, with
    their old number in ``live_row_no``. All cells stay as stored.
    """
    moved = live.join(finished.filter("not is_copy"), "row_no").select("row_no", *_CELLS)
    numbered = number_rows(moved.withColumn("_range", row_range()), [], [["_range"]], [F.col("row_no")])
    last = archive.agg(F.coalesce(F.max("row_no"), F.lit(0))).scalar()
    columns = ["row_no", "live_row_no", *_CELLS]
    old = archive.withColumns({"live_row_no": F.lit(None).cast("long")} | {c: F.lit(None).cast("string") for c in HOMEWORK_COLUMNS})
    new = numbered.withColumn("live_row_no", F.col("row_no")).withColumn("row_no", last + F.col("position"))
    return {
        "archive": old.select(columns).unionByName(new.select(columns)),
        "live": live.join(finished, "row_no", "left_anti").select("row_no", *_CELLS),
        "copies": live.join(finished.filter("is_copy"), "row_no", "left_semi").select("row_no", *_CELLS),
    }
