"""Activity: from raw events to each user's active days and the gaps between
them.

Activity is any table of ``(user_id, day)`` rows, one per event.  The first
reduction is to distinct user-days; after it a user holds at most one row per
calendar day, however many events they produced, so a very active user no
longer skews the per-user steps that follow.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import as_date, parse_day

CARGO_OWNER = "2"


def posting_activity(
    posts: DataFrame,
    user_col: str = "shipper_id",
    day_col: str = "day",
    keep: tuple[str, ...] = ("post_id",),
    start: _dt.date | str | int | None = None,
    end: _dt.date | str | int | None = None,
) -> DataFrame:
    """Typed posting rows as activity: rows with a user and a real
    ``yyyyMMdd`` day, the user kept exactly as stored.

    With ``start`` and ``end`` only days in ``(start, end]`` are kept.  The
    bounds are also applied to the raw day text: eight-digit ``yyyyMMdd``
    text sorts like the dates it spells, so this filter is exact for valid
    days, and Parquet can use it to skip row groups outside the window.
    """
    if start is not None or end is not None:
        raw = F.col(day_col)
        if start is not None:
            posts = posts.where(raw > F.lit(as_date(start).strftime("%Y%m%d")))
        if end is not None:
            posts = posts.where(raw <= F.lit(as_date(end).strftime("%Y%m%d")))
    out = posts.select(
        *keep, F.col(user_col).alias("user_id"), parse_day(day_col).alias("day")
    ).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    if start is not None:
        out = out.where(F.col("day") > F.lit(as_date(start)))
    if end is not None:
        out = out.where(F.col("day") <= F.lit(as_date(end)))
    return out


def event_activity(
    events: DataFrame,
    user_col: str,
    time_col: str,
    before: _dt.date | str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Activity from a table of timestamped events: the event's date is its
    day; with ``before``, only days before that date are kept.

    The bound is compared with the time column in its own type (midnight of
    ``before``), so it is pushed down to the scan.
    """
    if where is not None:
        events = events.where(where)
    if before is not None:
        kind = events.schema[time_col].dataType.simpleString()
        events = events.where(F.col(time_col) < F.lit(as_date(before)).cast(kind))
    return events.select(
        F.col(user_col).alias("user_id"), F.col(time_col).cast("date").alias("day")
    ).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())


def select_users(users: DataFrame, user_type: str = CARGO_OWNER) -> DataFrame:
    """Distinct ids of users with at least one row of ``user_type``, compared
    exactly (no trimming or case folding)."""
    return (
        users.where(F.col("user_type") == F.lit(user_type))
        .select("user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def backfill_window(
    activity: DataFrame, start: _dt.date | str | int, end: _dt.date | str | int
) -> DataFrame:
    """Activity with ``start < day <= end``; bounds may be dates,
    ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    lo, hi = as_date(start), as_date(end)
    return activity.where((F.col("day") > F.lit(lo)) & (F.col("day") <= F.lit(hi)))


def trailing_window(
    activity: DataFrame, as_of: _dt.date | str | int, days: int = 30
) -> DataFrame:
    """Activity of the ``days`` days up to and including ``as_of``."""
    end = as_date(as_of)
    return backfill_window(activity, end - _dt.timedelta(days=days), end)


def cohort_activity(activity: DataFrame, cohort: DataFrame) -> DataFrame:
    """Activity of the users in ``cohort`` (a semi-join: a user listed
    several times does not multiply rows).

    The planner picks a broadcast or a shuffled join from the cohort's
    measured size; nothing is forced.
    """
    return activity.join(cohort.select("user_id"), "user_id", "left_semi")


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs.

    Aggregated map-side first, so each task ships at most one row per
    user-day it saw, and repeated or reordered events change nothing.
    """
    return (
        activity.select("user_id", "day")
        .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )


def in_cohort(days: DataFrame, cohort: DataFrame) -> DataFrame:
    """Active days of the users in a distinct ``cohort``.

    An inner equi-join with the distinct ids returns what the semi-join
    does, but keeps the join above the day de-duplication: a semi-join
    there would be pushed below it, and then shuffling raw events by user
    would put all of one hot user's events in a single task.
    """
    return days.join(cohort.select("user_id"), "user_id", "inner")


def last_active(days: DataFrame) -> DataFrame:
    """Each user's latest active day."""
    return days.groupBy("user_id").agg(F.max("day").alias("last_day"))


def activity_gaps(days: DataFrame) -> DataFrame:
    """For each active day, the silent days since the user's previous active
    day (consecutive days give 0); NULL on the user's first day.

    A window ordered by day within each user; after de-duplication a user's
    partition holds at most one row per calendar day.
    """
    w = Window.partitionBy("user_id").orderBy("day")
    return days.select(
        "user_id",
        "day",
        (F.datediff("day", F.lag("day").over(w)) - 1).cast("int").alias("gap"),
    )
