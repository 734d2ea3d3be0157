"""The three jobs (build, update, score) and the runs that chain them.

``build_profiles``, ``update_profiles`` and ``score_profiles`` are lazy
plans.  The ``run_*`` functions write their results: each output replaces
what an earlier or interrupted attempt left, is refused if it would overwrite
an input, and is read back before the next stage so that a retry starts from
stored data rather than from the whole lineage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.functions.columns import DORMANCY_DAYS, as_date
from lapse.operators.activity import (
    CARGO_OWNER,
    active_days,
    activity_gaps,
    in_cohort,
    select_users,
    trailing_window,
)
from lapse.operators.histogram import (
    collect_profiles,
    gap_histogram,
    gap_shares,
    merge_profiles,
    profiles_on,
    stack_profiles,
)
from lapse.operators.scoring import SCORE_COLUMNS, at_risk, score_records
from lapse.operators.versions import latest_versions
from lapse.sources.storage import replace_table, write_and_reload

PROFILE_COLUMNS = ["user_id", "buckets", "last_day"]


def build_profiles(
    activity: DataFrame,
    users: DataFrame | None = None,
    user_type: str = CARGO_OWNER,
    legacy: bool = False,
) -> DataFrame:
    """One gap profile per active user.

    ``activity`` has ``(user_id, day)`` rows.  With ``users`` (``user_id``,
    ``user_type``), only users with a row of ``user_type`` are profiled.
    ``legacy`` caps the 11-15 bucket at one and divides shares in single
    precision, as older outputs were computed.

    Plan: events are de-duplicated to user-days with a map-side partial
    aggregate (exchange on user and day), then one exchange on ``user_id``
    serves the cohort join, the gap window, the histogram and the collect.
    """
    return _profiles_of_days(_cohort_days(activity, users, user_type), legacy)


def _cohort_days(activity: DataFrame, users: DataFrame | None, user_type: str) -> DataFrame:
    days = active_days(activity)
    return days if users is None else in_cohort(days, select_users(users, user_type))


def _profiles_of_days(days: DataFrame, legacy: bool = False) -> DataFrame:
    histogram = gap_shares(gap_histogram(activity_gaps(days), legacy), legacy)
    return collect_profiles(histogram).select(*PROFILE_COLUMNS)


def build_window_profiles(
    activity: DataFrame,
    windows: Sequence[tuple[_dt.date | str, _dt.date | str]],
    users: DataFrame | None = None,
    user_type: str = CARGO_OWNER,
) -> DataFrame:
    """The profiles of several ``(start, end]`` windows from one build.

    Each window is profiled from its own days alone.  Returns ``window``, its
    number from 1, and the columns of a profile.
    """
    day = F.col("day")
    inside = [(day > F.lit(as_date(lo))) & (day <= F.lit(as_date(hi))) for lo, hi in windows]
    days = _cohort_days(activity.where(reduce(or_, inside)), users, user_type)
    held = F.array_compact(F.array(*[F.when(x, F.lit(k)) for k, x in enumerate(inside, start=1)]))
    # The build works user by user; here a user of one window counts as one.
    days = days.select("user_id", "day", F.explode(held).alias("window"))
    built = _profiles_of_days(days.select(F.struct("window", "user_id").alias("user_id"), "day"))
    return built.select("user_id.window", "user_id.user_id", "buckets", "last_day")


def build_profiles_on(
    activity: DataFrame,
    dates: Sequence[_dt.date | str],
    users: DataFrame | None = None,
    user_type: str = CARGO_OWNER,
) -> DataFrame:
    """The profiles that :func:`build_profiles` would have given on each of
    ``dates``, from one build; see
    :func:`~lapse.operators.histogram.profiles_on` for the columns."""
    return profiles_on(activity_gaps(_cohort_days(activity, users, user_type)), dates)


def update_profiles(
    recent: DataFrame, history: DataFrame | None = None, legacy: bool = False
) -> DataFrame:
    """Fold a period's profiles into the history, keeping users of either.

    ``legacy`` keeps, for users on both sides, only buckets found in their
    history.
    """
    return merge_profiles(stack_profiles(recent, history), legacy).select(
        *PROFILE_COLUMNS
    )


def catch_up_profiles(activity: DataFrame, users: DataFrame, history: DataFrame, user_type: str = CARGO_OWNER) -> DataFrame:
    """Bring a history up to the last day of ``activity``, each user from their own last day.

    Only days after a user's stored ``last_day`` are new.  The gap between the
    two is counted as well, so no gap is lost or counted twice, however the
    runs are spaced.  A user with several stored records keeps the latest.
    Users without new days stay as stored, those without a record are built from all days.
    """
    stored = latest_versions(history, "user_id", ["buckets", "last_day"])
    days = _cohort_days(activity, users, user_type)
    known = days.join(stored.select("user_id", F.col("last_day").alias("_since")), "user_id", "left")
    new = known.where(F.col("_since").isNull() | (F.col("day") > F.col("_since")))
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    gap = F.datediff("day", F.coalesce(before, "_since")) - 1
    recent = gap_shares(gap_histogram(new.select("user_id", "day", gap.alias("gap"))))
    return update_profiles(collect_profiles(recent).select(*PROFILE_COLUMNS), stored)


def score_profiles(
    profiles: DataFrame,
    as_of: _dt.date | str,
    legacy: bool = False,
    dormancy_days: int = DORMANCY_DAYS,
) -> DataFrame:
    """At-risk users: idle days, churn probability and tier of each profile
    record that gets a tier.  A projection and a filter; no shuffle."""
    scored = score_records(profiles, as_of, legacy, dormancy_days)
    return at_risk(scored).select(*SCORE_COLUMNS)


def run_backfill(
    spark: SparkSession,
    activity: DataFrame,
    users: DataFrame | None,
    profiles_out: str,
    scores_out: str,
    as_of: _dt.date | str,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Build profiles from already-windowed activity with no history, write
    them, score them at ``as_of`` and write the scores.  Returns the scores
    as written."""
    profiles = write_and_reload(
        spark, build_profiles(activity, users), profiles_out, inputs=inputs
    )
    scores = score_profiles(profiles, as_of)
    return write_and_reload(
        spark, scores, scores_out, inputs=[*inputs, profiles_out]
    )


def run_daily(
    spark: SparkSession,
    activity: DataFrame,
    users: DataFrame | None,
    history: DataFrame,
    as_of: _dt.date | str,
    profiles_out: str,
    scores_out: str,
    days: int = 30,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """The periodic run: profile the trailing ``days`` of activity, fold
    them into ``history``, write the merged profiles, then score them at
    ``as_of`` and write the scores.  Returns the scores as written.

    The history is only read; the merged profiles go to a new path.
    Rerunning with the same inputs after a stop replaces whatever the
    stopped attempt wrote, so the outputs equal those of one clean run.
    """
    recent = build_profiles(trailing_window(activity, as_of, days), users)
    merged = write_and_reload(
        spark, update_profiles(recent, history), profiles_out, inputs=inputs
    )
    scores = score_profiles(merged, as_of)
    return write_and_reload(
        spark, scores, scores_out, inputs=[*inputs, profiles_out]
    )


def consecutive_windows(
    first_start: _dt.date | str, count: int, days: int = 30
) -> list[tuple[_dt.date, _dt.date]]:
    """``count`` consecutive ``(start, end]`` windows of ``days`` days."""
    start = as_date(first_start)
    step = _dt.timedelta(days=days)
    return [(start + step * k, start + step * (k + 1)) for k in range(count)]


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished: its commit marker
    (``_SUCCESS``) exists.  Only the file listing runs; no job."""
    try:
        spark.read.format("binaryFile").load(f"{path.rstrip('/')}/_SUCCESS")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise
    return True


def run_rolling_update(
    spark: SparkSession,
    activity: DataFrame,
    users: DataFrame | None,
    history: DataFrame,
    windows: Sequence[tuple[_dt.date | str, _dt.date | str]],
    out_root: str,
    user_type: str = CARGO_OWNER,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Replay the periodic update over consecutive windows.

    All windows are profiled in one build, stored in
    ``<out_root>/window-profiles``; each is then folded into the history
    written for the window before it.  Every window's history is written to
    ``<out_root>/window-<k>-<start>-<end>``.  Returns the final history.

    Each history carries ``input_mark``, a hash of the profiles and the first
    history that went into it.  A rerun takes over the windows whose write was
    committed and whose mark is still the same, and writes all others anew.
    """
    root = out_root.rstrip("/")
    bounds = [(as_date(lo), as_date(hi)) for lo, hi in windows]
    built = build_window_profiles(activity, bounds, users, user_type)
    stored = f"{root}/window-profiles"
    replace_table(built, stored, partition_by=["window"], inputs=inputs)
    profiles = spark.read.schema(built.schema).parquet(stored)
    current = history.select(*PROFILE_COLUMNS)
    content = F.struct(
        F.count("*"), F.sum(F.xxhash64(*PROFILE_COLUMNS).cast("decimal(38,0)"))
    ).cast("string")
    marks = dict(profiles.groupBy("window").agg(content).collect())  # one row per window
    mark = current.agg(content).first()[0]
    for k, (lo, hi) in enumerate(bounds, start=1):
        path = f"{root}/window-{k:03d}-{lo:%Y%m%d}-{hi:%Y%m%d}"
        mark = hashlib.sha256(f"{mark} {marks.get(k)}".encode()).hexdigest()
        if not _has_mark(spark, path, mark):
            recent = profiles.where(F.col("window") == k)
            merged = update_profiles(recent, current).withColumn("input_mark", F.lit(mark))
            replace_table(merged, path, inputs=inputs)
        current = spark.read.parquet(path).select(*PROFILE_COLUMNS)
    return current


def _has_mark(spark: SparkSession, path: str, mark: str) -> bool:
    """Whether ``path`` holds a finished history made from the same inputs."""
    if not committed(spark, path):
        return False
    table = spark.read.parquet(path)
    first = table.select("input_mark").first() if "input_mark" in table.columns else None
    return first is not None and first[0] == mark
