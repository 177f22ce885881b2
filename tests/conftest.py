import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lessonboard.sources.tabs import ARCHIVE_SCHEMA, LIVE_SCHEMA, SCHEDULE_SCHEMA
from lessonboard.sources import LessonTables


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("lessonboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lessonboard-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def lesson_rows(spark, rows, schema=LIVE_SCHEMA):
    """Raw tab rows as text cells; missing trailing cells are null."""
    width = len(schema.fields)
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(padded, schema)


def tables(spark, live=(), archive=(), schedule=(), excluded=(), levels=None, classes=None):
    levels = levels or [
        (1, "중학기초", "commoner"), (2, "중학필수", "knight"), (3, "중학고난도", "elite_knight"),
        (4, "고등기본", "merchant"), (5, "고등기본(파생어)", "baron"), (6, "수능필수", "earl"),
        (7, "수능완성", "lord"), (8, "수능심화", "king"), (9, "능률보카고난도", "emperor"),
    ]
    classes = classes or [("초등", 1), ("중등", 2), ("수능", 3), ("정시", 4)]
    return LessonTables(
        archive=lesson_rows(spark, archive, ARCHIVE_SCHEMA),
        live=lesson_rows(spark, live, LIVE_SCHEMA),
        schedule=lesson_rows(spark, schedule, SCHEDULE_SCHEMA),
        levels=spark.createDataFrame(levels, "level_rank INT, book_key STRING, level STRING"),
        classes=spark.createDataFrame(classes, "class_code STRING, class_order INT"),
        excluded=spark.createDataFrame([(n,) for n in excluded], "student STRING"),
    )
