"""Jobs: build, update and score, the runs that chain them, and reports."""

from lapse.plans.jobs import (
    build_profiles,
    consecutive_windows,
    run_backfill,
    run_daily,
    run_rolling_update,
    score_profiles,
    update_profiles,
)

__all__ = [
    "build_profiles",
    "consecutive_windows",
    "run_backfill",
    "run_daily",
    "run_rolling_update",
    "score_profiles",
    "update_profiles",
]
