"""Structured Streaming jobs: profiles, last activity and silence alerts."""

from lapse.streaming.net_profiles import (
    current_net_profiles,
    run_stream_net_profiles,
    start_stream_net_profiles,
)
from lapse.streaming.profiles import (
    current_rows,
    profile_from_days,
    run_stream_last_active,
    run_stream_profiles,
    start_stream_last_active,
    start_stream_profiles,
)
from lapse.streaming.silence import run_silence_alerts, silence_alerts, start_silence_alerts

__all__ = [
    "current_net_profiles",
    "current_rows",
    "profile_from_days",
    "run_silence_alerts",
    "run_stream_last_active",
    "run_stream_net_profiles",
    "run_stream_profiles",
    "silence_alerts",
    "start_silence_alerts",
    "start_stream_last_active",
    "start_stream_net_profiles",
    "start_stream_profiles",
]
