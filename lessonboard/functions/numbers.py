"""Reading numbers written as text in score and range cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonboard.functions.text import strip_text

# Digits, optionally signed, optionally with a fractional part.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_number_text(stripped: Column) -> Column:
    """True when the (already stripped) text is a plain decimal number."""
    return F.coalesce(stripped.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number_text(raw: Column) -> Column:
    """The number a cell's stripped text writes, or null for anything else.

    Spark would happily cast ``nan``, ``inf`` or ``95d``; the pattern guard keeps
    those out so that only what a teacher would call a number survives.
    """
    return parse_stripped_number(strip_text(raw))


def parse_stripped_number(stripped: Column) -> Column:
    """As ``parse_number_text``, for text that is already stripped."""
    return F.when(is_number_text(stripped), stripped.try_cast("double"))
