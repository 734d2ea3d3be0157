"""Readers and writers: delimited feeds, profile and score text, tables."""

from lapse.sources.feed import (
    activity_line_rejects,
    parse_activity_lines,
    parse_user_lines,
    read_activity,
    read_activity_partitions,
    read_lines,
    read_users,
    union_sources,
)
from lapse.sources.profile_text import (
    parse_profile_lines,
    profile_line_rejects,
    profile_lines,
    read_profiles,
    score_lines,
    write_profiles,
    write_scores,
)
from lapse.sources.storage import (
    check_output_path,
    read_table,
    replace_table,
    scratch_dir,
    table_path,
    write_and_reload,
)

__all__ = [
    "activity_line_rejects",
    "check_output_path",
    "parse_activity_lines",
    "parse_profile_lines",
    "parse_user_lines",
    "profile_line_rejects",
    "profile_lines",
    "read_activity",
    "read_activity_partitions",
    "read_lines",
    "read_profiles",
    "read_table",
    "read_users",
    "replace_table",
    "score_lines",
    "scratch_dir",
    "table_path",
    "union_sources",
    "write_and_reload",
    "write_profiles",
    "write_scores",
]
