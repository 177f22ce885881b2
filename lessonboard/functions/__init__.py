"""Column expressions shared by the operators: text cleanup, date and number parsing, masking."""

from lessonboard.functions.dates import month_start, parse_date_text, parse_stripped_date
from lessonboard.functions.numbers import is_number_text, parse_number_text
from lessonboard.functions.text import blank_to_null, mask_name, strip_text, with_late_suffix

__all__ = [
    "blank_to_null",
    "is_number_text",
    "mask_name",
    "month_start",
    "parse_date_text",
    "parse_number_text",
    "parse_stripped_date",
    "strip_text",
    "with_late_suffix",
]
