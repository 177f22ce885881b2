"""Edits of the live tab between captures, and names that look alike."""

import datetime as dt
import unicodedata

from lessonboard.operators.changes import CELLS, changed_rows, live_tab_changes
from lessonboard.operators.classify import comprehensive_keys
from lessonboard.operators.cleaning import clean_schedule
from lessonboard.operators.names import split_student_names
from lessonboard.plans import queries
from lessonboard.plans.prepare import classify_tabs
from lessonboard.sources import load_tables
from lessonboard.sources.tabs import SCHEDULE_SCHEMA, SNAPSHOT_SCHEMA
from tests.conftest import lesson_rows


def _captures(spark, rows):
    """Capture rows from (snapshot_id, row_no, cells in table order); missing cells are null."""
    width = len(SNAPSHOT_SCHEMA.fields)
    full = [(s, dt.datetime(2026, 3, 2), *cells) for s, *cells in rows]
    return spark.createDataFrame([r + (None,) * (width - len(r)) for r in full], SNAPSHOT_SCHEMA)


def test_added_edited_and_deleted_rows(spark):
    day = "2026-03-02"
    hero = ("100", "100", "95")
    first = [
        (1, 1, day, "S1", "중등", "출석"),
        (1, 2, day, " S2 ", "", "출석", *hero),
        (1, 3, day, "S3", None, "결석"),
        (1, 4, day, " ", None, "출석"),
        (1, 5, day, "S5", None, "출석", *hero),
    ]
    second = [
        (2, 1, day, "S1", "중등", "출석", *hero),  # scores entered
        (2, 2, day, " S2 ", None, "출석", *hero),  # an empty cell became null: no change
        (2, 4, "soon", " ", None, "출석"),  # undated now, and without a name in both
        (2, 5, day, "S5b", None, "지각", *hero),
        (2, 6, day, "S6", None, "출석", "100", "50"),
    ]
    third = [(5, 3, day, "S3", None, "결석"), (5, 6, "", "S6", None, "출석", "100", "50")]
    schedule = lesson_rows(spark, [(1, "S5", day, "1", "10")], SCHEDULE_SCHEMA)
    keys = comprehensive_keys(clean_schedule(schedule))
    captures = _captures(spark, first + second + second[:2] + third)
    found = {tuple(r[:2]): tuple(r[2:]) for r in live_tab_changes(captures, keys).collect()}
    assert found == {
        (2, 1): ("S1", "edited", ["vocab", "spell", "reading"], "pending", "hero"),
        (2, 3): ("S3", "deleted", [], "absent", None),
        (2, 4): (None, "edited", ["lesson_date"], None, None),
        (2, 5): ("S5b", "edited", ["student", "attendance"], "comprehensive", "hero"),
        (2, 6): ("S6", "added", [], None, "villain"),
        (5, 1): ("S1", "deleted", [], "hero", None),
        (5, 2): ("S2", "deleted", [], "hero", None),
        (5, 3): ("S3", "added", [], None, "absent"),
        (5, 4): (None, "deleted", [], None, None),
        (5, 5): ("S5b", "deleted", [], "hero", None),
        (5, 6): ("S6", "edited", ["lesson_date"], "villain", None),
    }
    assert live_tab_changes(captures.where("snapshot_id = 1"), keys).count() == 0
    assert live_tab_changes(captures.limit(0), keys).count() == 0


def test_no_task_gets_a_whole_capture(spark):
    captures = _captures(spark, [(s, n, "2026-03-02", f"S{n}") for s in (1, 2) for n in range(5)])
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for captures too large to guess their number
    try:
        plan = changed_rows(captures)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_changes_equal_a_comparison_of_whole_captures(spark, small_dir):
    """Every capture is loaded as the live tab of its own, and neighbours are compared in Python."""
    source = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{small_dir}/live_snapshots.parquet")
    tabs = load_tables(spark, small_dir)
    expected, before = {}, None
    for (snapshot,) in sorted(source.select("snapshot_id").distinct().collect()):
        tab = source.where(f"snapshot_id = {snapshot}").dropDuplicates(["row_no"]).drop("snapshot_id", "captured_at")
        log = classify_tabs(type(tabs)(**{**vars(tabs), "live": tab})).log
        status = {r.row_no: r.status for r in log.where("source_rank = 1").select("row_no", "status").collect()}
        cells = {r.row_no: [r[c] or None for c in CELLS] for r in tab.collect()}
        if before:
            for row_no in before[0].keys() | cells.keys():
                old, new = before[0].get(row_no), cells.get(row_no)
                if old != new:
                    columns = [c for c, a, b in zip(CELLS, old, new) if a != b] if old and new else []
                    change = "edited" if old and new else "added" if new else "deleted"
                    name = ((new or old)[CELLS.index("student")] or "").strip() or None
                    expected[snapshot, row_no] = (name, change, columns, before[1].get(row_no), status.get(row_no))
        before = cells, status
    found = queries.live_tab_changes(spark, small_dir).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected) > 0


def test_names_that_look_alike(spark):
    whole, parts = "김민서", unicodedata.normalize("NFD", "김민서")
    log = spark.createDataFrame([(n,) for n in [whole, whole, parts, "가 나", "가나", "가나다B", "가나다b", "alone"]], "student STRING")
    schedule = spark.createDataFrame([(n,) for n in ["가　나", parts, parts, None, None]], "student STRING")
    found = {r.student: tuple(r)[1:] for r in split_student_names(log, schedule).collect()}
    assert found == {
        whole: (whole, 2, 0), parts: (whole, 1, 2), "가 나": ("가나", 1, 0), "가나": ("가나", 1, 0), "가　나": ("가나", 0, 1),
    }
