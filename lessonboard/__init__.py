"""Spark jobs for lesson and assessment logs of an English academy.

The package turns exported spreadsheet tabs (lesson archive, live lesson tab,
test schedule) into a typed, classified lesson table, and derives from it the
daily scoreboard, hero leaderboards, vocabulary levels, per-student reports and
data-quality lists. Every job is a composition of built-in DataFrame
operations; a Structured Streaming job keeps the board current while the live
tab is edited.
"""

from lessonboard.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
