"""Keeping published tables current from a stream of whole-tab captures of the live tab.

The live tab is edited in place: scores are filled in or corrected and rows
deleted. An append-only aggregate over its rows would count every edit again,
so each capture is treated as the whole tab at that moment. Per micro-batch the
job takes the newest capture it received and ignores it if it is older than the
published one, or the same without new rows. Otherwise it adds the rows of the
same capture that came in earlier batches, rebuilds the outputs from the
archive and schedule (re-read each time) plus that capture, and publishes them
together with the capture's rows and id. A batch repeated after a failure
therefore finds either its own result or the state before it, and a restart
from the checkpoint resumes without double counting. The board's classified log
is kept between runs, and a capture rewrites only the months it changes. No watermark is used:
corrections of any age must count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lessonboard.operators import leaderboards
from lessonboard.plans.jobs import store_side_tables, write_scoreboard
from lessonboard.plans.prepare import classify_tabs
from lessonboard.plans.publishing import Run, publish, published
from lessonboard.rules import DEFAULT_RULES, Rules
from lessonboard.sources import load_tables, read_snapshot_stream
from lessonboard.sources.tabs import LIVE_SCHEMA
from lessonboard.streaming.months import refresh_lesson_log

# Writes a job's outputs under a folder from the tables folder and one capture.
Outputs = Callable[[SparkSession, str, DataFrame, str], None]


def _publish_empty_if_none(spark: SparkSession, tables_dir: str, out_dir: str, outputs: Outputs) -> Run:
    """The published run. Before any capture has arrived the live tab is empty: the archive alone is published.

    That run has no capture id, so the first real capture is still taken.
    """
    empty = spark.createDataFrame([], LIVE_SCHEMA)
    return published(spark, out_dir) or publish(spark, out_dir, lambda path: outputs(spark, tables_dir, empty, path))


def _capture_handler(tables_dir: str, out_dir: str, outputs: Outputs):
    columns = [f.name for f in LIVE_SCHEMA.fields]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max("snapshot_id")).first()[0]
        last = published(spark, out_dir)
        current = last.snapshot_id if last else None
        if newest is None or (current is not None and newest < current):
            return
        # Rows equal in (snapshot_id, row_no) are copies of one capture row.
        rows = batch.filter(F.col("snapshot_id") == F.lit(newest)).select(columns).dropDuplicates(["row_no"])
        if newest == current:
            known = spark.read.schema(LIVE_SCHEMA).parquet(f"{last.path}/capture")
            rows = rows.join(known, "row_no", "left_anti").select(columns)
            if rows.isEmpty():
                return
            rows = known.unionByName(rows)

        def write(path: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/capture")
            outputs(spark, tables_dir, spark.read.schema(LIVE_SCHEMA).parquet(f"{path}/capture"), path)

        publish(spark, out_dir, write, int(newest))

    return handle


def _start(
    spark: SparkSession,
    snapshots_path: str,
    handler,
    checkpoint: str,
    available_now: bool,
    trigger_seconds: int,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    stream = read_snapshot_stream(spark, snapshots_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _board_outputs(out_dir: str, rules: Rules) -> Outputs:
    def write(spark: SparkSession, tables_dir: str, capture: DataFrame, path: str) -> None:
        # Keep one classified log up to date; the eight outputs read it back.
        prepared = classify_tabs(load_tables(spark, tables_dir, live=capture), rules)
        log_path = refresh_lesson_log(spark, tables_dir, prepared.log, capture, out_dir, rules)
        write_scoreboard(store_side_tables(spark, prepared, log_path, path, rules), path, rules)

    return write


def _hero_count_outputs(rules: Rules) -> Outputs:
    def write(spark: SparkSession, tables_dir: str, capture: DataFrame, out_dir: str) -> None:
        tables = load_tables(spark, tables_dir, live=capture)
        log = classify_tabs(tables, rules).log
        counts = leaderboards.monthly_hero_counts(log, tables.excluded)
        counts.write.mode("overwrite").parquet(f"{out_dir}/monthly_hero_counts")

    return write


def start_live_scoreboard(
    spark: SparkSession,
    tables_dir: str,
    snapshots_path: str,
    out_dir: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    trigger_seconds: int = 30,
    max_files_per_trigger: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the stream that keeps the board, summary and leaderboards published under ``out_dir``.

    ``tables_dir`` provides the archive, schedule and lookups; the captures
    arrive under ``snapshots_path``. By default a batch runs every 30 seconds.
    """
    handler = _capture_handler(tables_dir, out_dir, _board_outputs(out_dir, rules))
    return _start(
        spark, snapshots_path, handler, checkpoint or f"{out_dir}/_checkpoint",
        available_now, trigger_seconds, max_files_per_trigger,
    )


def start_live_hero_counts(
    spark: SparkSession,
    tables_dir: str,
    snapshots_path: str,
    out_dir: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    trigger_seconds: int = 30,
    max_files_per_trigger: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the stream that keeps the table ``monthly_hero_counts`` published under ``out_dir``."""
    handler = _capture_handler(tables_dir, out_dir, _hero_count_outputs(rules))
    return _start(
        spark, snapshots_path, handler, checkpoint or f"{out_dir}/_checkpoint",
        available_now, trigger_seconds, max_files_per_trigger,
    )


def run_live_scoreboard(spark: SparkSession, tables_dir: str, snapshots_path: str, out_dir: str, **kw) -> dict[str, str]:
    """Process every capture available now, then stop; returns the output paths.

    With no capture at all, the outputs describe the archive alone.
    """
    q = start_live_scoreboard(spark, tables_dir, snapshots_path, out_dir, available_now=True, **kw)
    q.awaitTermination()
    run = _publish_empty_if_none(spark, tables_dir, out_dir, _board_outputs(out_dir, kw.get("rules", DEFAULT_RULES)))
    names = ["board", "daily_summary", "monthly_leaderboard", "cumulative_leaderboard",
             "level_groups", "level_occupancy", "hero_audit", "villain_reasons"]
    return {n: f"{run.path}/{n}" for n in names}


def run_live_hero_counts(spark: SparkSession, tables_dir: str, snapshots_path: str, out_dir: str, **kw) -> str:
    """Process every capture available now, then stop; returns the counts' path."""
    q = start_live_hero_counts(spark, tables_dir, snapshots_path, out_dir, available_now=True, **kw)
    q.awaitTermination()
    run = _publish_empty_if_none(spark, tables_dir, out_dir, _hero_count_outputs(kw.get("rules", DEFAULT_RULES)))
    return f"{run.path}/monthly_hero_counts"
