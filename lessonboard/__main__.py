"""Command line for the stored jobs, for ``spark-submit`` or ``python -m lessonboard``.

Examples::

    spark-submit -m lessonboard scoreboard --tables /shared/exports/2026-03-31 --out /shared/boards/2026-03-31
    python -m lessonboard report --tables DIR --out DIR --as-of 2026-03-15 --period last_90
    python -m lessonboard table daily_summary --tables DIR --out DIR/daily_summary
    python -m lessonboard live --tables DIR --captures DIR/captures --out DIR/live
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import sys

from pyspark.sql import SparkSession

from lessonboard.plans import jobs, queries
from lessonboard.session import AS_OF_CONF, report_day
from lessonboard.sources import load_tables

# Published tables that ``table`` can write (each a function of spark and the tables folder).
TABLES = sorted(
    name
    for name, fn in vars(queries).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == queries.__name__
)


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="lessonboard", description=__doc__.split("\n")[0])
    sub = ap.add_subparsers(dest="command", required=True)

    def common(p: argparse.ArgumentParser) -> None:
        p.add_argument("--tables", required=True, help="folder holding <name>.parquet for every tab")
        p.add_argument("--out", required=True, help="output folder (replaced on rerun)")
        p.add_argument("--as-of", type=_dt.date.fromisoformat, help="report day, YYYY-MM-DD")

    common(sub.add_parser("load", help="write the classified lesson table, rejected rows and typed schedule"))
    common(sub.add_parser("scoreboard", help="write the board and all its side tables"))
    day = sub.add_parser("day", help="write the board page of one day")
    common(day)
    day.add_argument("--day", type=_dt.date.fromisoformat, help="default: the last lesson date up to the report day")
    rep = sub.add_parser("report", help="write the student report tables for one period")
    common(rep)
    rep.add_argument("--period", default="since_2026", help="since_2026, last_60, last_90, last_180, all, custom or YYYY-MM")
    rep.add_argument("--start", type=_dt.date.fromisoformat, help="start of the custom period")
    rep.add_argument("--student", action="append", help="report on this student only (may be repeated)")
    tab = sub.add_parser("table", help="write one published table")
    tab.add_argument("name", choices=TABLES)
    common(tab)
    live = sub.add_parser("live", help="keep the board current from captures of the live tab")
    common(live)
    live.add_argument("--captures", required=True, help="folder the captures arrive in")
    live.add_argument("--checkpoint", help="stream checkpoint folder (default: <out>/_checkpoint)")
    live.add_argument("--every", type=int, default=30, help="seconds between batches")
    live.add_argument("--once", action="store_true", help="process the captures present now, then stop")
    return ap


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lessonboard-{args.command}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of.isoformat())
    result: object
    if args.command == "load":
        jobs.load_lesson_log(spark, load_tables(spark, args.tables, lookups=False), args.out)
        result = {"lesson_log": f"{args.out}/lesson_log", "rejected": f"{args.out}/rejected"}
    elif args.command == "scoreboard":
        result = jobs.publish_scoreboard(spark, args.tables, args.out)
    elif args.command == "day":
        result = jobs.publish_day_scoreboard(spark, args.tables, args.out, report_day(spark), args.day)
    elif args.command == "report":
        result = jobs.publish_student_report(
            spark, args.tables, args.out, report_day(spark), args.period, custom_start=args.start,
            students=args.student,
        )
    elif args.command == "table":
        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        result = {args.name: args.out}
    else:
        from lessonboard.streaming import start_live_scoreboard

        q = start_live_scoreboard(
            spark, args.tables, args.captures, args.out, checkpoint=args.checkpoint,
            available_now=args.once, trigger_seconds=args.every,
        )
        q.awaitTermination()
        result = {"out": args.out}
    print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main())
