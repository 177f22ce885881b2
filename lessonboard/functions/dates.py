"""Reading lesson and test dates written in several spellings or as day serials."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonboard.functions.text import strip_text
from lessonboard.rules import DEFAULT_RULES, Rules

SERIAL_PATTERN = r"^[0-9]{1,7}$"


def date_pattern(rules: Rules = DEFAULT_RULES) -> str:
    """Four-digit year, month and day with one of the rules' separators used twice.

    Longer separators come first, so ". " is tried before ".".
    """
    seps = sorted(rules.date_separators, key=len, reverse=True)
    alternatives = "|".join(re.escape(s) for s in seps)
    return rf"^([0-9]{{4}})({alternatives})([0-9]{{1,2}})\2([0-9]{{1,2}})$"


DATE_PATTERN = date_pattern()


def parse_date_text(raw: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The calendar date a cell's stripped text names, or null."""
    return parse_stripped_date(strip_text(raw), rules)


def parse_stripped_date(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """The calendar date already-stripped text names, or null.

    One regex finds a spelled date and rewrites it as ``yyyy-M-d``;
    the cast then rejects impossible days such as 2026-02-30. There is no year 0. A whole number within the serial bounds counts days after the
    spreadsheet epoch.
    """
    pattern = DATE_PATTERN if rules.date_separators == DEFAULT_RULES.date_separators else date_pattern(rules)
    canon = F.regexp_replace(text, pattern, "$1-$3-$4")
    spelled = F.when(text.rlike(pattern) & ~text.startswith("0000"), canon.try_cast("date"))
    serial_num = F.when(text.rlike(SERIAL_PATTERN), text.try_cast("int"))
    serial = F.when(
        serial_num.between(rules.serial_min, rules.serial_max),
        F.date_add(F.lit(rules.serial_epoch), serial_num),
    )
    return F.coalesce(spelled, serial)


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month, as a DATE."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")
