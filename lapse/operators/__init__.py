"""DataFrame operators of the gap model: activity, histograms, scoring."""

from lapse.operators.activity import (
    active_days,
    activity_gaps,
    backfill_window,
    cohort_activity,
    event_activity,
    in_cohort,
    last_active,
    posting_activity,
    select_users,
    trailing_window,
)
from lapse.operators.histogram import (
    collect_profiles,
    flatten_profiles,
    gap_histogram,
    gap_shares,
    merge_histograms,
    merge_last_active,
    merge_profiles,
    profiles_on,
    stack_profiles,
)
from lapse.operators.scoring import (
    SCORE_COLUMNS,
    at_risk,
    risk_dates,
    score_records,
    score_series,
    tail_share,
)

__all__ = [
    "SCORE_COLUMNS",
    "active_days",
    "activity_gaps",
    "at_risk",
    "backfill_window",
    "cohort_activity",
    "collect_profiles",
    "event_activity",
    "flatten_profiles",
    "gap_histogram",
    "gap_shares",
    "in_cohort",
    "last_active",
    "merge_histograms",
    "merge_last_active",
    "merge_profiles",
    "posting_activity",
    "profiles_on",
    "risk_dates",
    "score_records",
    "score_series",
    "select_users",
    "stack_profiles",
    "tail_share",
    "trailing_window",
]
