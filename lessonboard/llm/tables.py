"""Reading corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lessonboard.session import run_dir

# Rows go to Python in batches of at most so many bytes, which bounds the memory that long texts take on both sides.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of the folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new shared folder and reads it back.

    This cuts the lineage with files every executor can read, so losing an
    executor costs no earlier work; and it gives Spark the true size of the
    table, from which it chooses the joins that follow.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for a function of one slice of rows with a bounded amount of text.

    The session's limit on the bytes of a batch is lowered to ``BATCH_BYTES``.
    """
    df.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from lessonboard.llm.words import slices

        for batch in slices(batches):
            out = function(batch)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
