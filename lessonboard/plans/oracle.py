"""Reference SQL (DuckDB dialect) stating what the published tables contain.

Each ``<name>.sql`` file beside this module is the final part of a query over
the raw tabs registered as views under their table names. The shared typing
and classification steps live in ``lesson_base.sql`` as a chain of CTEs; a
file either continues that chain (it starts with a comma) or gives the final
SELECT. The streams' final tables are the batch tables computed with the
newest capture (``newest_capture.sql``) in place of the live tab. The test
suite runs these through DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "lesson_base.sql"
_NEWEST = "newest_capture.sql"
_LIVE_TAB = "live_tab AS (\n    SELECT * FROM lesson_live\n)"

# Stream outputs and the batch table each one keeps current.
STREAM_TABLES = {
    "live_hero_counts_stream": "monthly_hero_counts",
}


def _read(name: str) -> str:
    return (_HERE / name).read_text().rstrip()


def reference_sql(name: str) -> str:
    """The full SQL text for table ``name``: the shared CTEs followed by its own part."""
    base = _read(_BASE)
    if name in STREAM_TABLES:
        if _LIVE_TAB not in base:
            raise ValueError("live tab definition not found in the shared SQL")
        base = base.replace(_LIVE_TAB, _read(_NEWEST))
        name = STREAM_TABLES[name]
    return f"{base}\n{_read(name + '.sql')}\n"


def oracle_queries() -> dict[str, str]:
    """Every table that has reference SQL, by name."""
    names = [p.stem for p in sorted(_HERE.glob("*.sql")) if p.name not in (_BASE, _NEWEST)]
    names += list(STREAM_TABLES)
    return {n: reference_sql(n) for n in names}
