"""Text cleanup and name masking as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonboard.rules import DEFAULT_RULES, Rules

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Spark's one-argument ``trim`` only removes ASCII spaces, while teachers'
    cells carry tabs and ideographic spaces, so ``btrim`` is given the whole
    Unicode white space set (a character-set trim, no regex).
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """A cell that is exactly the empty text becomes null; anything else is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def mask_name(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Hide the middle of a name for the public board.

    Length counts code points. One character stays; two keep the first and add
    one mask character; longer names keep the first and last characters.
    """
    c = _col(c)
    n = F.length(c)
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    mask = F.lit(rules.mask_char)
    return (
        F.when(n <= 1, c)
        .when(n == 2, F.concat(first, mask))
        .otherwise(F.concat(first, F.repeat(mask, n - 2), last))
    )


def with_late_suffix(text: Column, is_late: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Append the late mark to a label when the student came late."""
    return F.when(is_late, F.concat(text, F.lit(rules.late_suffix))).otherwise(text)
