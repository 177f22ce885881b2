"""Scans of the exported spreadsheet tabs and the lookup tables."""

from lessonboard.sources.tabs import (
    ARCHIVE_SCHEMA,
    LIVE_SCHEMA,
    SCHEDULE_SCHEMA,
    SNAPSHOT_SCHEMA,
    LessonTables,
    load_tables,
    read_archive,
    read_lesson_log,
    read_lookup,
    read_schedule,
    read_snapshot_stream,
)

__all__ = [
    "ARCHIVE_SCHEMA",
    "LIVE_SCHEMA",
    "SCHEDULE_SCHEMA",
    "SNAPSHOT_SCHEMA",
    "LessonTables",
    "load_tables",
    "read_archive",
    "read_lesson_log",
    "read_lookup",
    "read_schedule",
    "read_snapshot_stream",
]
