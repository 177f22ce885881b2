"""Where jobs keep intermediate tables, stream checkpoints and run outputs."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "lessonboard.as_of"
# Report day used when the session names none (mid-March of the 2025/26 term).
DEFAULT_AS_OF = _dt.date(2026, 3, 15)
REPORT_START_CONF = "lessonboard.report_start"
DEFAULT_REPORT_START = _dt.date(2026, 2, 10)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lessonboard-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name`` under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of job ``name`` over one folder of tables: a rerun replaces or resumes what is there."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def report_day(spark: SparkSession) -> _dt.date:
    """The report day: session setting ``lessonboard.as_of`` (ISO date) or the default."""
    text = spark.conf.get(AS_OF_CONF, None)
    return _dt.date.fromisoformat(text) if text else DEFAULT_AS_OF


def report_start(spark: SparkSession) -> _dt.date:
    """First day of the custom report: session setting ``lessonboard.report_start`` (ISO date) or the default."""
    text = spark.conf.get(REPORT_START_CONF, None)
    return _dt.date.fromisoformat(text) if text else DEFAULT_REPORT_START
