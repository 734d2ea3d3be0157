"""The jobs on their text forms: delimited feeds in, profile or score text out.

These are the deployments that exchange data with other systems through
``#``-separated text folders.  The posting feed is stored as daily
``dt=yyyyMMdd`` folders and selected by folder date.  Each job writes its
lines (replacing earlier output, refusing to overwrite an input) and returns
them as written, with the user id split off for keyed comparison.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from lapse.operators.activity import CARGO_OWNER
from lapse.plans.jobs import build_profiles, score_profiles, update_profiles
from lapse.sources.feed import field, read_activity_partitions, read_lines, read_users, split_fields
from lapse.sources.profile_text import read_profiles, write_profiles, write_scores


def keyed_lines(spark: SparkSession, path: str, sep: str = "#") -> DataFrame:
    """Written text lines with their first field as ``user_id``."""
    lines = read_lines(spark, path)
    return lines.select(field(split_fields("line", sep), 0).alias("user_id"), "line")


def build_profile_text(
    spark: SparkSession,
    feed_root: str,
    users_path: str,
    start: _dt.date | str | int,
    end: _dt.date | str | int,
    out: str,
    sep: str = "#",
    user_type: str = CARGO_OWNER,
) -> DataFrame:
    """Profiles of one user type from the feed folders in ``(start, end]``,
    written as profile text to ``out``."""
    activity = read_activity_partitions(spark, feed_root, start, end, sep)
    profiles = build_profiles(activity, read_users(spark, users_path, sep), user_type)
    write_profiles(profiles, out, sep, inputs=[feed_root, users_path])
    return keyed_lines(spark, out, sep)


def update_profile_text(
    spark: SparkSession, recent_path: str, history_path: str, out: str, sep: str = "#"
) -> DataFrame:
    """Recent profile text folded into historical profile text, written as
    new profile text to ``out``."""
    merged = update_profiles(
        read_profiles(spark, recent_path, sep), read_profiles(spark, history_path, sep)
    )
    write_profiles(merged, out, sep, inputs=[recent_path, history_path])
    return keyed_lines(spark, out, sep)


def score_profile_text(
    spark: SparkSession,
    profiles_path: str,
    as_of: _dt.date | str,
    out: str,
    sep: str = "#",
) -> DataFrame:
    """At-risk score text of the profile text in ``profiles_path``."""
    scores = score_profiles(read_profiles(spark, profiles_path, sep), as_of)
    write_scores(scores, out, sep, inputs=[profiles_path])
    return keyed_lines(spark, out, sep)
