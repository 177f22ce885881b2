"""What teachers changed in the live tab between two captures of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import blank_to_null
from lessonboard.operators.classify import classify, flag_comprehensive
from lessonboard.operators.cleaning import tag_rows
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources.tabs import LIVE_SCHEMA

CELLS = [f.name for f in LIVE_SCHEMA.fields if f.name != "row_no"]


def changed_rows(captures: DataFrame) -> DataFrame:
    """``snapshot_id`` and ``row_no`` of every row that differs from the capture before, with its cells ``old`` and ``new``.

    ``old`` is null for added rows and ``new`` for deleted ones. Empty cells
    are null. Neighbouring versions of a row meet in one window over its
    captures, so the tab's text is shuffled once, whatever the number of captures.
    """
    ids = captures.select("snapshot_id").distinct()
    in_order = Window.orderBy("snapshot_id")  # one short row per capture
    ids = ids.select("snapshot_id", *(f("snapshot_id").over(in_order).alias(n) for f, n in ((F.lag, "before"), (F.lead, "after"))))
    rows = (
        captures.select("snapshot_id", "row_no", F.struct(*(blank_to_null(c).alias(c) for c in CELLS)).alias("cells"))
        .join(F.broadcast(ids), "snapshot_id")  # a join by shuffle would put a whole capture in one task
        .repartition("row_no")
        .dropDuplicates(["row_no", "snapshot_id"])
    )
    versions = Window.partitionBy("row_no").orderBy("snapshot_id")
    seen = rows.select(
        "*",
        F.lag("snapshot_id").over(versions).eqNullSafe(F.col("before")).alias("was_there"),
        F.lag("cells").over(versions).alias("earlier"),
        F.lead("snapshot_id").over(versions).eqNullSafe(F.col("after")).alias("stays"),
    )
    nothing = F.lit(None).cast(seen.schema["cells"].dataType)
    old = F.when(F.col("was_there"), F.col("earlier")).otherwise(nothing)
    here = F.struct(F.col("snapshot_id"), old.alias("old"), F.col("cells").alias("new"))
    gone = F.struct(F.col("after").alias("snapshot_id"), F.col("cells").alias("old"), nothing.alias("new"))
    changes = F.array(
        F.when(F.col("before").isNotNull() & ~old.eqNullSafe(F.col("cells")), here),
        F.when(~F.col("stays"), gone),
    )
    return seen.select("row_no", F.explode(F.array_compact(changes)).alias("change")).select(
        "change.snapshot_id", "row_no", "change.old", "change.new"
    )


def live_tab_changes(captures: DataFrame, keys: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows added, edited or deleted since the capture before, with their status before and after.

    ``keys`` are the scheduled comprehensive exams (``comprehensive_keys``).
    Only changed rows are typed and judged. A status is null where the capture
    lacks the row or the load would drop it.
    """
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in CELLS]
    edited = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(edited, "edited").when(F.col("old").isNull(), "added").otherwise("deleted")
    about = F.struct(
        "snapshot_id",
        change.alias("change"),
        F.when(edited, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    both = F.array(*(F.struct(F.lit(name == "new").alias("is_new"), F.col(name).alias("cells")) for name in ("old", "new")))
    versions = (
        changed_rows(captures)
        .select("row_no", about.alias("about"), F.explode(both).alias("version"))
        .where("version.cells is not null")
        .select("row_no", "about", "version.is_new", "version.cells.*", F.lit(1).alias("source_rank"))
    )
    typed = tag_rows(versions, rules, keep=("about", "is_new"))
    judged = classify(flag_comprehensive(typed, keys, rules), rules)
    status = F.when(F.col("reason").isNull(), F.col("status"))
    # The later version names the student; a deleted row has the earlier one alone.
    student = F.max(F.struct("is_new", blank_to_null("student").alias("student")))["student"]
    return judged.groupBy("about.snapshot_id", "row_no").agg(
        student.alias("student"),
        F.max("about.change").alias("change"),
        F.max("about.changed_columns").alias("changed_columns"),
        F.max(F.when(~F.col("is_new"), status)).alias("status_before"),
        F.max(F.when(F.col("is_new"), status)).alias("status_after"),
    )
