"""Grading rules, marker words and calendar constants in one frozen object.

Every operator takes a ``Rules`` instance (defaulting to ``DEFAULT_RULES``), so a
branch with different cuts changes one value instead of a dozen literals. The
defaults are the academy's published rules: a hero needs a perfect vocabulary
score (within a 0.1 tolerance) and a near-perfect spelling score; a villain fails
badly in one subject or misses the cut in two.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Pass cuts per subject, in the order the board lists them.
    vocab_cut: float = 94.0
    spell_cut: float = 90.0
    reading_cut: float = 80.0
    grammar_cut: float = 80.0

    # Hero thresholds; each carries a tolerance of 0.1 below (and above, for vocab).
    hero_vocab_low: float = 99.9
    hero_vocab_high: float = 100.1
    hero_spell_low: float = 94.9
    hero_reading_low: float = 79.9

    # Villain hard floors: one of these alone makes a villain.
    villain_vocab_floor: float = 80.0
    villain_spell_floor: float = 60.0
    # How many missed cuts (vocab, spell, reading) make a villain.
    villain_missed_cuts: int = 2

    # Attendance and exam-type marker words, compared exactly as stored.
    absent_mark: str = "결석"
    late_mark: str = "지각"
    comprehensive_mark: str = "총괄"

    # Homework marks after stripping: not submitted, and incomplete (case-insensitive).
    hw_not_submitted: str = "미제출"
    hw_incomplete: tuple[str, ...] = ("미완", "x")

    # Separators of the spelled dates, each used twice: yyyy-M-d, "yyyy. M. d",
    # yyyy.M.d and yyyy/M/d (four-digit year, one- or two-digit month and day).
    date_separators: tuple[str, ...] = ("-", ". ", ".", "/")

    # Date-text values that mean "no date" after stripping.
    no_date_texts: tuple[str, ...] = ("", "nan", "None")

    # Day serials count days after this date, within these bounds.
    serial_epoch: _dt.date = _dt.date(1899, 12, 30)
    serial_min: int = 1
    serial_max: int = 2958465

    # A schedule range of at least this many units is a comprehensive exam.
    comprehensive_min_span: int = 10

    # The base vocabulary book that has a derivative-words edition, and the marks.
    derivative_base_book: str = "고등기본"
    derivative_option: str = "파생어"
    derivative_book: str = "고등기본(파생어)"

    # The cumulative leaderboard counts from this day.
    season_start: _dt.date = _dt.date(2026, 1, 1)

    # Leaderboards keep this many students, with these tiers by rank.
    top_n: int = 5
    tiers: tuple[str, ...] = ("S", "A", "B", "C", "D")

    # Mask character for hidden name characters on the public board.
    mask_char: str = "□"
    # Suffix appended to labels of late students.
    late_suffix: str = " ⏰"

    # Report periods measured in days back from the report day.
    day_periods: tuple[tuple[str, int], ...] = field(
        default=(("last_60", 60), ("last_90", 90), ("last_180", 180))
    )
    # Default look-back of the custom period.
    custom_default_days: int = 90

    def subject_cuts(self) -> tuple[tuple[str, float], ...]:
        """The graded subjects and their cuts, in board order."""
        return (
            ("vocab", self.vocab_cut),
            ("spell", self.spell_cut),
            ("reading", self.reading_cut),
            ("grammar", self.grammar_cut),
        )


DEFAULT_RULES = Rules()

# Board order of the statuses: heroes first, absentees last.
STATUS_ORDER = ("hero", "comprehensive", "normal", "villain", "pending", "absent")
# Order of the status count columns in summaries.
COUNT_ORDER = ("hero", "villain", "normal", "comprehensive", "pending", "absent")
