"""Monitoring reports over scores, profiles and the posting feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import BUCKETS, parse_day
from lapse.operators.histogram import empty_buckets

# Largest difference between a stored share and its count's true share that
# three-decimal (or two-decimal) rounding can explain.
SHARE_TOLERANCE = "0.005"


def tier_counts(scores: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number of scored rows per tier (and per ``by`` columns, such as the
    run date of a score series); tiers without rows are absent."""
    return scores.groupBy(*by, "tier").agg(F.count(F.lit(1)).alias("records"))


def risk_band() -> Column:
    """The tier of a scored row as text, ``none`` without one, or ``unscored``."""
    return F.when(F.col("probability").isNull(), "unscored").otherwise(
        F.coalesce(F.col("tier").cast("string"), F.lit("none"))
    )


def return_rates(scores: DataFrame, days: int = 90) -> DataFrame:
    """How many users of each risk band were active again within ``days``.

    ``scores`` has a row per user and run date ``as_of``, with ``next_day``,
    the first active day after it.  ``band`` is the tier, ``none`` for users
    scored without one, or ``unscored`` for those with a single active day.
    """
    back = F.col("next_day") <= F.date_add("as_of", days)
    return (
        scores.groupBy("as_of", risk_band().alias("band"))
        .agg(F.count("*").alias("users"), F.count_if(back).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("users"))
    )


def share_mismatches(records: DataFrame, tolerance: str = SHARE_TOLERANCE) -> DataFrame:
    """Profile records whose stored shares disagree with their own counts.

    ``records`` comes from
    :func:`~lapse.sources.profile_text.parse_profile_lines` with
    ``with_shares=True``.  A record is reported when some stored share is
    more than ``tolerance`` away from ``count / total``; the test is exact
    decimal arithmetic (``|share * total - count| > tolerance * total``).
    Each record is checked on its own, so this is a narrow projection.
    """
    total = F.aggregate("buckets", F.lit(0).cast("bigint"), lambda s, e: s + e["gap_count"])
    tol = F.lit(tolerance).cast("decimal(10,6)")
    with_total = records.where(F.size("buckets") > 0).withColumn("_total", total)
    t_dec = F.col("_total").cast("decimal(20,0)")
    exceeds = F.exists(
        F.arrays_zip("buckets", "shares"),
        lambda z: F.abs(
            z["shares"] * t_dec
            - z["buckets"]["gap_count"].cast("decimal(20,0)")
        )
        > tol * t_dec,
    )
    errors = F.zip_with(
        "buckets",
        "shares",
        lambda b, s: F.abs(s.cast("double") - b["gap_count"] / F.col("_total")),
    )
    return with_total.where(exceeds).select(
        "user_id",
        "last_day",
        F.col("_total").alias("gap_total"),
        F.array_max(errors).alias("max_error"),
    )


def late_rows_by_partition(
    posts: DataFrame, day_col: str = "day", partition_col: str = "dt"
) -> DataFrame:
    """Per daily partition: its rows, the rows whose own valid day is before
    the partition date, and the largest such lag in days.

    Partition-based windows miss these rows, so this sizes what they lose.
    """
    part_day = F.try_to_timestamp(
        F.col(partition_col).cast("string"), F.lit("yyyyMMdd")
    ).cast("date")
    day = parse_day(day_col)
    lag = F.when(day < part_day, F.datediff(part_day, day))
    return posts.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lag).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def repeated_history_records(history: DataFrame) -> DataFrame:
    """Users with several stored profile records, and how far the records'
    gap totals differ.

    The update adds all of a user's records together, so two versions of
    the same profile count its gaps twice; this lists where that happens.
    Per record the gap total is summed inside the row; one aggregate by user
    follows.
    """
    per_record = history.select("user_id", "last_day", "updated_at", _gap_total("buckets").alias("gaps"))
    return (
        per_record.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("gaps").alias("min_gaps"),
            F.max("gaps").alias("max_gaps"),
            F.max("last_day").alias("last_day"),
            F.max("updated_at").alias("latest_update"),
        )
        .where(F.col("records") > 1)
    )


def _share_of(buckets, b):
    hit = F.filter(buckets, lambda e: e["bucket"] == b)
    return F.coalesce(F.try_element_at(hit, F.lit(1))["share_milli"], F.lit(0))


def _gap_total(buckets):
    return F.aggregate(
        F.coalesce(buckets, empty_buckets()),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.coalesce(e["gap_count"], F.lit(0).cast("bigint")),
    )


def profile_drift(history: DataFrame, merged: DataFrame) -> DataFrame:
    """How far an update moved each stored profile.

    For every user in ``history``, their latest stored record (by
    ``updated_at``) is compared with their ``merged`` profile: gap totals
    before and after, the summed absolute change of the bucket shares in
    thousandths (a missing bucket or NULL share counts as 0), and the last
    days.  Both sides are one row per user after a grouping by user, and
    the comparison runs inside each joined row.
    """
    latest = history.groupBy("user_id").agg(
        F.max_by(F.struct("buckets", "last_day"), "updated_at").alias("_r")
    )
    before = latest.select(
        "user_id",
        F.coalesce("_r.buckets", empty_buckets()).alias("before"),
        F.col("_r.last_day").alias("last_day_before"),
    )
    after = merged.select(
        "user_id",
        F.coalesce("buckets", empty_buckets()).alias("after"),
        F.col("last_day").alias("last_day_after"),
    )
    joined = before.join(after, "user_id")
    shift = F.aggregate(
        F.array(*[F.lit(b) for b in BUCKETS]),
        F.lit(0),
        lambda acc, b: acc + F.abs(_share_of(F.col("after"), b) - _share_of(F.col("before"), b)),
    )
    return joined.select(
        "user_id",
        _gap_total(F.col("before")).alias("gaps_before"),
        _gap_total(F.col("after")).alias("gaps_after"),
        shift.cast("int").alias("share_shift_milli"),
        "last_day_before",
        "last_day_after",
    )
