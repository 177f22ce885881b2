"""Join and numbering helpers that keep plans shuffle-light and skew-safe."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lessonboard.functions import strip_text

def exclude_students(log: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti join on the exact stripped name."""
    names = excluded.select(strip_text("student").alias("student")).distinct()
    return log.join(names, "student", "left_anti")


def flag_excluded(log: DataFrame, excluded: DataFrame, name: str = "is_excluded") -> DataFrame:
    """Adds a boolean column telling whether the row's student is excluded."""
    names = excluded.select(strip_text("student").alias("student")).distinct().withColumn(name, F.lit(True))
    return log.join(names, "student", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )


# So many neighbouring row numbers of a tab are numbered together.
ROWS_PER_RANGE = 10_000


def row_range() -> Column:
    """The range of row numbers a row lies in, ascending with ``row_no``; a null number comes first."""
    return F.coalesce(F.floor(F.col("row_no") / ROWS_PER_RANGE), F.lit(-(2**63)))


# What is added to make an int and a long positive, and the room left for the long.
_INT, _LONG, _ROOM = Decimal(2**31), Decimal(2**63), Decimal(10**20)


def order_key(major: Column, minor: Column) -> Column:
    """One number that orders rows by ``major`` (an int), then ``minor`` (a long); a null counts as the least.

    Spark finds the least or greatest number of a group in a hash aggregate,
    but sorts all rows first if it has to compare records or text.
    """
    first, second = F.coalesce(major, F.lit(-(2**31))), F.coalesce(minor, F.lit(-(2**63)))
    return (first.cast("decimal(10,0)") + _INT) * _ROOM + (second.cast("decimal(19,0)") + _LONG)


def key_parts(key: Column) -> tuple[Column, Column]:
    """The int and the long of an :func:`order_key`."""
    minor = key % _ROOM
    return ((key - minor) / _ROOM - _INT).cast("int"), (minor - _LONG).cast("long")


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    levels: Sequence[Sequence[str]],
    rest: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """``row_number()`` within ``group`` ordered by the columns of ``levels``, then ``rest``.

    A plain window puts every row of a group in one task, and a single student
    or day can hold a large share of all rows. Here each level cuts the groups
    of the level above into smaller ones, by ascending columns that are never
    null. A row's number is its place in the smallest group plus the rows of
    all groups before it, which come from counts per group; so a window over
    rows holds one smallest group, and every other window holds only the
    groups that one level makes of one group above. The result equals the
    plain numbering; ``rest`` must make the order total.
    """
    keys = [*group, *(c for level in levels for c in level)]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    offsets, above = None, list(group)
    for level in levels:
        here = [*above, *level]
        before = Window.partitionBy(*above).orderBy(*level).rowsBetween(Window.unboundedPreceding, -1)
        counts = sizes if here == keys else sizes.groupBy(*here).agg(F.sum("_rows").alias("_rows"))
        starts = counts.select(*here, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
        if offsets is None:
            offsets = starts.withColumnRenamed("_start", "_offset")
        else:
            offsets = starts.join(offsets, above).select(*here, (F.col("_offset") + F.col("_start")).alias("_offset"))
        above = here
    inner = Window.partitionBy(*keys).orderBy(*rest)
    return (
        df.join(offsets, keys)
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
        .drop("_offset")
    )


def top_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "position"
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    A ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
