"""Publishing several tables at once.

The tables of one run belong together, but storage replaces them one by one. So
each run writes all its tables to a folder of its own and names that folder in
a last, small file. Readers ask :func:`published` for the newest named folder:
they see either all tables of a run or none, also if a run fails half way.

The last ``KEPT`` runs take turns in as many folders, so old runs need no
clean-up, and a reader has the time of two more runs to finish.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

KEPT = 3
_SCHEMA = "run BIGINT, snapshot_id BIGINT"


@dataclass(frozen=True)
class Run:
    """A finished run: its number from 1, the folder of its tables, and the capture it shows, if any."""

    number: int
    path: str
    snapshot_id: int | None = None


def _slot(out_dir: str, number: int) -> str:
    return f"{out_dir}/runs/{number % KEPT}"


def published(spark: SparkSession, out_dir: str) -> Run | None:
    """The newest finished run under ``out_dir``, or None before the first."""
    try:
        # A file that vanishes while it is read named the oldest run.
        named = spark.read.schema(_SCHEMA).option("ignoreMissingFiles", True).parquet(f"{out_dir}/_published/*")
        last = named.agg(F.max(F.struct("run", "snapshot_id")).alias("last")).first()["last"]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return Run(last["run"], _slot(out_dir, last["run"]), last["snapshot_id"]) if last else None


def publish(spark: SparkSession, out_dir: str, write: Callable[[str], None], snapshot_id: int | None = None) -> Run:
    """Calls ``write`` with the new run's folder, then makes the run the published one.

    One run at a time may publish to a folder. A run that fails leaves the
    published tables as they are, and its folder to the next run.
    """
    last = published(spark, out_dir)
    number = last.number + 1 if last else 1
    path = _slot(out_dir, number)
    write(path)
    # Replaces the name of the run whose folder this one has taken; the newer ones stay readable meanwhile.
    name = spark.createDataFrame([(number, snapshot_id)], _SCHEMA).coalesce(1)
    name.write.mode("overwrite").parquet(f"{out_dir}/_published/{number % KEPT}")
    return Run(number, path, snapshot_id)
