"""Structured Streaming jobs that keep the board current while the live tab is edited."""

from lessonboard.streaming.live import (
    run_live_hero_counts,
    run_live_scoreboard,
    start_live_hero_counts,
    start_live_scoreboard,
)

__all__ = ["run_live_hero_counts", "run_live_scoreboard", "start_live_hero_counts", "start_live_scoreboard"]
