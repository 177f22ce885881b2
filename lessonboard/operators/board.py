"""The daily scoreboard and its side lists: roster, masked names, audits, retests, pending.

The board numbers each date's rows by status, class order and name. That
numbering is computed with ``number_rows`` split by status, class and the name's
first character, so a crowded day is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import mask_name, with_late_suffix
from lessonboard.operators.classify import is_absent, spell_ok, vocab_ok
from lessonboard.operators.common import exclude_students, number_rows
from lessonboard.operators.cleaning import PREPARED_COLUMNS
from lessonboard.rules import DEFAULT_RULES, STATUS_ORDER, Rules


def masked_names(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each distinct student and the masked form shown on the public board."""
    return log.select("student").distinct().select("student", mask_name("student", rules).alias("masked"))


def _name_starts() -> list[Column]:
    """The name's first three characters: each splits names by an alphabet at most, in code point order."""
    return [F.substring("student", i, 1).alias(name) for i, name in enumerate(("_first", "_second", "_third"), 1)]


def daily_roster(log: DataFrame) -> DataFrame:
    """Distinct (date, student) numbered per date in code point order of the name."""
    pairs = log.select("lesson_date", "student").distinct().select("*", *_name_starts())
    return number_rows(pairs, ["lesson_date"], [["_first"], ["_second"], ["_third"]], [F.col("student")]).select(
        "lesson_date", "student", "position"
    )


def lesson_dates(log: DataFrame) -> DataFrame:
    """Distinct lesson dates numbered from 1 in ascending order (a calendar-bounded set)."""
    return (
        log.select("lesson_date")
        .distinct()
        .select("lesson_date", F.row_number().over(Window.orderBy("lesson_date")).cast("int").alias("position"))
    )


def default_date(log: DataFrame, as_of: _dt.date) -> DataFrame:
    """The latest lesson date on or before ``as_of``; if none, the last lesson date."""
    d = F.col("lesson_date")
    return log.agg(
        F.coalesce(F.max(F.when(d <= F.lit(as_of), d)), F.max(d)).alias("default_date")
    ).select(F.lit(as_of).alias("as_of"), "default_date")


def attach_class_order(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds ``class_order`` by the stored class code; unknown or null classes get null."""
    orders = classes.select("class_code", F.col("class_order").cast("int"))
    return log.join(orders, "class_code", "left")


def display_labels(classified: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``board_label`` (masked name) and ``date_label`` (M/d), both marked when late."""
    late = F.col("is_late")
    return classified.withColumns(
        {
            "board_label": with_late_suffix(mask_name("student", rules), late, rules),
            "date_label": with_late_suffix(F.date_format("lesson_date", "M/d"), late, rules),
        }
    )


def _status_rank():
    return F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))


def daily_scoreboard(
    classified: DataFrame, classes: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every kept lesson row in board order with its masked label.

    Order within a date: status (hero, comprehensive, normal, villain, pending,
    absent), class order (unknown or null classes last, matched on the stored
    code), name in code point order, then tab and row number.
    """
    kept = exclude_students(classified, excluded)
    board = display_labels(attach_class_order(kept, classes), rules).select(
        "*",
        _status_rank().alias("_status"),
        F.col("class_order").isNull().cast("int").alias("_unknown"),
        F.coalesce(F.col("class_order"), F.lit(0)).alias("_cls"),
        F.substring("student", 1, 1).alias("_first"),
    )
    # One level: finer ones would count nearly as many groups as there are rows, once for each level.
    numbered = number_rows(
        board,
        ["lesson_date"],
        [["_status", "_unknown", "_cls", "_first"]],
        [F.col("student"), F.col("source_rank"), F.col("row_no")],
    )
    return numbered.select(
        "lesson_date",
        "position",
        "source_rank",
        "row_no",
        "student",
        "status",
        "class_order",
        F.col("board_label").alias("label"),
    )


def hero_audit(
    classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES, heroes_only: bool = False
) -> DataFrame:
    """Scored, attending rows on the board with each hero condition spelled out.

    Comprehensive rows are included; ``heroes_only`` keeps just the heroes.
    """
    rows = exclude_students(classified, excluded).filter(
        ~is_absent(rules) & F.col("vocab").isNotNull() & F.col("spell").isNotNull()
    )
    if heroes_only:
        rows = rows.filter(F.col("status") == "hero")
    return rows.select(
        "lesson_date",
        "source_rank",
        "row_no",
        "student",
        "vocab",
        "spell",
        "grammar",
        vocab_ok(rules).alias("vocab_ok"),
        spell_ok(rules).alias("spell_ok"),
        (F.col("status") == "hero").alias("is_hero"),
        "is_late",
    )


def _failed_list(rules: Rules, null_fails: bool):
    items = []
    for name, cut in (("vocab", rules.vocab_cut), ("spell", rules.spell_cut), ("reading", rules.reading_cut)):
        below = F.col(name) < cut
        cond = (F.col(name).isNull() | below) if null_fails else F.coalesce(below, F.lit(False))
        items.append(F.when(cond, F.lit(name)))
    return F.array_compact(F.array(*items))


def villain_reasons(classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each villain on the board, which floors it broke and which cuts it missed."""
    rows = exclude_students(classified.filter(F.col("status") == "villain"), excluded)
    failed = _failed_list(rules, null_fails=False)
    scored = sum(F.col(c).isNotNull().cast("int") for c in ("vocab", "spell", "reading"))
    return rows.select(
        "lesson_date",
        "source_rank",
        "row_no",
        "student",
        F.coalesce(F.col("vocab") < rules.villain_vocab_floor, F.lit(False)).alias("vocab_under_80"),
        F.coalesce(F.col("spell") < rules.villain_spell_floor, F.lit(False)).alias("spell_under_60"),
        scored.cast("int").alias("scored"),
        failed.alias("failed_subjects"),
        F.size(failed).cast("int").alias("failed"),
        (F.size(failed) >= rules.villain_missed_cuts).alias("multi_fail"),
    )


def retest_list(classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normal rows needing a retest, with the subjects to retake (missing counts as failed)."""
    rows = exclude_students(classified.filter(F.col("retest")), excluded)
    return rows.select(
        "lesson_date", "source_rank", "row_no", "student", _failed_list(rules, null_fails=True).alias("to_retake")
    )


def pending_list(classified: DataFrame, excluded: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attending rows whose scores are not entered yet, labelled as on the board."""
    rows = display_labels(exclude_students(classified.filter(F.col("status") == "pending"), excluded), rules)
    return rows.select("lesson_date", "source_rank", "row_no", "student", F.col("board_label").alias("label"))


def duplicate_lesson_entries(classified: DataFrame) -> DataFrame:
    """Student-days with two or more rows, whether they span both tabs and are identical.

    Rows are identical when their prepared columns (tab and row number aside)
    are equal, nulls matching nulls. They are compared by two 64-bit hashes, so
    the log is aggregated by hash instead of sorted by its text.
    """
    content = [c for c in PREPARED_COLUMNS if c not in ("source_rank", "row_no", "lesson_date", "student")]
    content += ["is_late", "is_comprehensive", "status", "retest"]
    # A hash skips nulls, so whether a cell is null is hashed as well.
    cells = [part for c in content for part in (F.col(c), F.col(c).isNull())]
    prints = [F.xxhash64(F.lit(seed), *cells) for seed in (0, 1)]
    grouped = classified.groupBy("lesson_date", "student").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min("source_rank") != F.max("source_rank")).alias("in_both_tabs"),
        *(f(h).alias(f"{name}{i}") for i, h in enumerate(prints) for f, name in ((F.min, "_lo"), (F.max, "_hi"))),
    )
    return grouped.filter(F.col("rows") >= 2).select(
        "lesson_date", "student", "rows", "in_both_tabs", F.expr("_lo0 = _hi0 and _lo1 = _hi1").alias("identical")
    )
