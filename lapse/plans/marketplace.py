"""The jobs bound to the freight marketplace's tables.

Every function takes a Spark session and ``root``, the folder holding the
tables as ``<root>/<name>.parquet``: ``cargo_posts`` (typed postings),
``cargo_post_lines`` (the raw posting feed), ``shippers`` and
``shipper_lines`` (users), ``gap_history`` and ``profile_lines`` (stored
profiles).  They return DataFrames; the ones that write place their output
in a new folder under the session's checkpoint folder and return what they
wrote, read back.

Run parameters are those of the production schedule: profiles are scored as
of 2017-05-31 over a trailing 30-day window, and the backfill covers
2017-05-02 (exclusive) to 2017-05-15.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import (
    churn_probability,
    gap_bucket,
    idle_days,
    milli_to_double,
    parse_day,
    risk_tier,
)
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
    gap_histogram,
    gap_shares,
    merge_histograms,
    merge_last_active,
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
from lapse.operators.versions import latest_versions, with_version_then
from lapse.plans import network, outreach, reach, retention
from lapse.plans.jobs import (
    build_profiles,
    build_profiles_on,
    catch_up_profiles,
    consecutive_windows,
    run_backfill,
    run_daily,
    run_rolling_update,
    score_profiles,
    update_profiles,
)
from lapse.plans.reports import (
    late_rows_by_partition,
    profile_drift,
    repeated_history_records,
    return_rates,
    risk_band,
    share_mismatches,
    tier_counts,
)
from lapse.plans.stored_history import create_history, update_history
from lapse.sources.feed import activity_line_rejects, parse_activity_lines, parse_user_lines
from lapse.sources.profile_text import (
    parse_profile_lines,
    profile_line_rejects,
    profile_lines,
    score_line,
    score_lines,
)
from lapse.sources.storage import read_table, scratch_dir, table_path, write_and_reload

AS_OF = _dt.date(2017, 5, 31)
RECENT_DAYS = 30
BACKFILL_START = _dt.date(2017, 5, 2)
BACKFILL_END = _dt.date(2017, 5, 15)
# The backfill is scored the day after its range ends.
BACKFILL_AS_OF = _dt.date(2017, 5, 16)
SERIES_FIRST = _dt.date(2017, 5, 1)
# Six consecutive 30-day windows ending 2017-05-30.
ROLLING_FIRST_START = _dt.date(2016, 12, 1)
ROLLING_WINDOWS = 6
# The first of each month whose following 90 days are known.
BACKTEST_DATES = [_dt.date(2016 + m // 12, m % 12 + 1, 1) for m in range(3, 15)]
BACKTEST_DAYS = 90
REPORT_DATES = [_dt.date(2016 + m // 12, m % 12 + 1, 1) for m in range(5, 17)]
# The latest run date whose following 90 days are known, and earlier ones to learn from.
FORECAST_AS_OF = _dt.date(2017, 3, 1)
FORECAST_PAST = [FORECAST_AS_OF - _dt.timedelta(days=90 + 15 * k) for k in range(20)]


# -- table access -----------------------------------------------------------


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The typed postings table."""
    return read_table(spark, root, "cargo_posts")


def activity(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Usable postings as ``(post_id, user_id, day)``, optionally only the
    days in ``(start, end]``."""
    return posting_activity(posts(spark, root), start=start, end=end)


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """Usable postings of the trailing window up to the run date."""
    return activity(spark, root, AS_OF - _dt.timedelta(days=RECENT_DAYS), AS_OF)


def backfill_activity(spark: SparkSession, root: str) -> DataFrame:
    """Usable postings of the backfill range."""
    return activity(spark, root, BACKFILL_START, BACKFILL_END)


def users(spark: SparkSession, root: str) -> DataFrame:
    """Users as ``(user_id, user_type)``, types exactly as stored."""
    return read_table(spark, root, "shippers").select("user_id", "user_type")


def history(spark: SparkSession, root: str) -> DataFrame:
    """The stored gap profiles, one row per record."""
    return read_table(spark, root, "gap_history")


def recent_profiles(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Cargo-owner profiles of the trailing window up to the run date."""
    return build_profiles(recent_activity(spark, root), users(spark, root), legacy=legacy)


def _shippers(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("user_id", "shipper_id")


def _gaps(spark: SparkSession, root: str) -> DataFrame:
    return activity_gaps(active_days(activity(spark, root)))


# -- activity ---------------------------------------------------------------


def parsed_post_days(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's day text and its date (NULL when unusable)."""
    return posts(spark, root).select(
        "post_id", F.col("day").alias("day_text"), parse_day("day").alias("day")
    )


def cargo_owners(spark: SparkSession, root: str) -> DataFrame:
    """Ids of cargo-owner users."""
    return select_users(users(spark, root))


def backfill_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """Postings inside the backfill range."""
    rows = backfill_window(backfill_activity(spark, root), BACKFILL_START, BACKFILL_END)
    return _shippers(rows.select("post_id", "user_id", "day"))


def trailing_window_rows(spark: SparkSession, root: str) -> DataFrame:
    """Postings of the trailing window up to the run date."""
    rows = trailing_window(recent_activity(spark, root), AS_OF, RECENT_DAYS)
    return _shippers(rows.select("post_id", "user_id", "day"))


def cargo_owner_activity(spark: SparkSession, root: str) -> DataFrame:
    """Postings of cargo owners only."""
    rows = cohort_activity(activity(spark, root), select_users(users(spark, root)))
    return _shippers(rows.select("post_id", "user_id", "day"))


def shipper_active_days(spark: SparkSession, root: str) -> DataFrame:
    """The distinct days each shipper posted on."""
    return _shippers(active_days(activity(spark, root)))


def shipper_last_active(spark: SparkSession, root: str) -> DataFrame:
    """Each shipper's latest active day."""
    return _shippers(last_active(active_days(activity(spark, root))))


def shipper_activity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per active day, the silent days since the shipper's previous one."""
    return _shippers(_gaps(spark, root))


def shipper_gap_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each gap with its bucket."""
    gaps = _gaps(spark, root)
    return _shippers(gaps.withColumn("bucket", gap_bucket("gap")))


def shipper_idle_days(spark: SparkSession, root: str) -> DataFrame:
    """Silent days since each shipper's last activity, at the run date."""
    last = last_active(active_days(activity(spark, root)))
    return _shippers(last.withColumn("idle_days", idle_days("last_day", AS_OF)))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per daily partition, postings that landed after their own day."""
    return late_rows_by_partition(posts(spark, root))


# -- histograms and profiles ------------------------------------------------


def _histogram(spark: SparkSession, root: str, legacy: bool) -> DataFrame:
    return gap_shares(gap_histogram(_gaps(spark, root), legacy), legacy).where(
        F.col("bucket").isNotNull()
    )


def shipper_gap_histogram(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Gap counts per shipper and bucket over all postings."""
    hist = _histogram(spark, root, legacy)
    return _shippers(hist.select("user_id", "bucket", "gap_count"))


def legacy_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Gap counts with the 11-15 bucket capped at one."""
    return shipper_gap_histogram(spark, root, legacy=True)


def shipper_gap_shares(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Gap counts with each bucket's share in thousandths."""
    hist = _histogram(spark, root, legacy)
    return _shippers(hist.select("user_id", "bucket", "gap_count", "share_milli"))


def legacy_gap_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares divided in single precision, over capped counts."""
    return shipper_gap_shares(spark, root, legacy=True)


def shipper_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of every shipper over all postings, no cohort or window."""
    return build_profiles(activity(spark, root))


def full_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cargo-owner profiles over their entire posting history."""
    return build_profiles(activity(spark, root), users(spark, root))


def legacy_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cargo-owner profiles as stored outputs computed them (capped 11-15
    bucket, single-precision shares)."""
    return build_profiles(activity(spark, root), users(spark, root), legacy=True)


def recent_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """The periodic build, written as a table and returned as written."""
    out = scratch_dir(spark, "recent-profiles")
    return write_and_reload(spark, recent_profiles(spark, root), out)


def backfill_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    """The backfill build over its fixed range, written as a table."""
    rows = backfill_activity(spark, root)
    out = scratch_dir(spark, "backfill-profiles")
    return write_and_reload(spark, build_profiles(rows, users(spark, root)), out)


def stacked_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Recent and historical records together, marked by origin."""
    return stack_profiles(recent_profiles(spark, root), history(spark, root))


def merged_histogram(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Recent and historical counts added per user and bucket."""
    recent = recent_profiles(spark, root, legacy=legacy)
    flat = merge_histograms(stack_profiles(recent, history(spark, root)), legacy)
    return flat.select("user_id", "bucket", "gap_count", "share_milli")


def legacy_merged_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Merged counts keeping only buckets a historical record has."""
    return merged_histogram(spark, root, legacy=True)


def merged_last_active(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest last day across recent and historical records."""
    return merge_last_active(stacked_profiles(spark, root))


def update_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The periodic update: recent profiles folded into the history, written
    to a new table (the history itself is never overwritten)."""
    merged = update_profiles(recent_profiles(spark, root), history(spark, root))
    out = scratch_dir(spark, "merged-profiles")
    return write_and_reload(spark, merged, out)


def update_bucketed_history(spark: SparkSession, root: str) -> DataFrame:
    """The periodic update of a history stored by user: only the recent
    profiles are shuffled.  The catalog entries serve this call alone; the files stay."""
    out = scratch_dir(spark, "bucketed-history")
    old, new = (f"{name}_{uuid.uuid4().hex}" for name in ("history", "updated_history"))
    create_history(history(spark, root), old, f"{out}/old")
    try:
        update_history(recent_profiles(spark, root), old, new, f"{out}/new")
    finally:
        for table in (old, new):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return spark.read.parquet(f"{out}/new")


def legacy_update(spark: SparkSession, root: str) -> DataFrame:
    """The update as stored outputs computed it."""
    recent = recent_profiles(spark, root, legacy=True)
    return update_profiles(recent, history(spark, root), legacy=True)


def rolling_history(spark: SparkSession, root: str) -> DataFrame:
    """The periodic update replayed over six consecutive 30-day windows."""
    windows = consecutive_windows(ROLLING_FIRST_START, ROLLING_WINDOWS, RECENT_DAYS)
    return run_rolling_update(
        spark,
        activity(spark, root, windows[0][0], windows[-1][1]),
        users(spark, root),
        history(spark, root),
        windows,
        scratch_dir(spark, "rolling-history"),
    )


# -- scoring ----------------------------------------------------------------


def history_tail_shares(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Idle days and tail share of every history record."""
    return tail_share(history(spark, root), AS_OF, legacy)


def legacy_tail_shares(spark: SparkSession, root: str) -> DataFrame:
    """Tail shares with buckets chosen by label text."""
    return history_tail_shares(spark, root, legacy=True)


def _history_scores(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    return score_records(history(spark, root), AS_OF, legacy)


def history_churn_probability(spark: SparkSession, root: str) -> DataFrame:
    """One minus the tail, before the dormancy override."""
    tails = tail_share(history(spark, root), AS_OF)
    return tails.select(
        "user_id",
        "idle_days",
        "tail_milli",
        milli_to_double(churn_probability("tail_milli")).alias("probability"),
    )


def history_dormancy_override(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities after the dormancy override."""
    scored = _history_scores(spark, root)
    return scored.select("user_id", "idle_days", "tail_milli", "probability")


def history_risk_tiers(spark: SparkSession, root: str, legacy: bool = False) -> DataFrame:
    """Probability and tier of every history record."""
    scored = _history_scores(spark, root, legacy)
    return scored.select("user_id", "probability", "tier")


def legacy_risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tiers with the strict tier-2 edge; the tail is the numeric one."""
    scored = score_records(history(spark, root), AS_OF)
    return scored.select(
        "user_id", "probability", risk_tier("probability_milli", legacy=True).alias("tier")
    )


def all_history_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability and tier of every history record, at risk or not."""
    return _history_scores(spark, root).select(*SCORE_COLUMNS)


def at_risk_history(spark: SparkSession, root: str) -> DataFrame:
    """History records that received a tier."""
    return at_risk(all_history_scores(spark, root))


def score_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The score job over the stored history, written as a table."""
    out = scratch_dir(spark, "scores")
    return write_and_reload(spark, score_profiles(history(spark, root), AS_OF), out)


def full_history_churn(spark: SparkSession, root: str) -> DataFrame:
    """At-risk cargo owners at the run date, judged from their whole posting
    history rather than from the stored history table."""
    return score_profiles(full_profiles(spark, root), AS_OF)


def legacy_scores(spark: SparkSession, root: str) -> DataFrame:
    """At-risk records scored with label-text tails and the strict tier-2
    edge."""
    return score_profiles(history(spark, root), AS_OF, legacy=True)


def history_tier_series(spark: SparkSession, root: str) -> DataFrame:
    """At-risk history records per tier for each run date through May 2017:
    how the at-risk population moves day by day."""
    series = score_series(history(spark, root), SERIES_FIRST, AS_OF)
    return tier_counts(series, by=("as_of",))


def update_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the periodic update moves each stored profile, for review
    before the merged history replaces the old one."""
    merged = update_profiles(recent_profiles(spark, root), history(spark, root))
    return profile_drift(history(spark, root), merged)


def history_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Users with several stored history records, whose gaps the update
    would add together."""
    return repeated_history_records(history(spark, root))


def history_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """At-risk history records per tier at the run date."""
    return tier_counts(score_profiles(history(spark, root), AS_OF))


def history_score_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily at-risk scores of every history record through May 2017."""
    return score_series(history(spark, root), SERIES_FIRST, AS_OF).select(
        "as_of", *SCORE_COLUMNS
    )


# -- runs -------------------------------------------------------------------


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Build the trailing window, fold it into the history, score, and write
    both the merged profiles and the scores."""
    out = scratch_dir(spark, "daily-run")
    return run_daily(
        spark,
        recent_activity(spark, root),
        users(spark, root),
        history(spark, root),
        AS_OF,
        f"{out}/profiles",
        f"{out}/scores",
        RECENT_DAYS,
    )


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Backfill profiles with no history, scored the day after the range."""
    out = scratch_dir(spark, "backfill-run")
    rows = backfill_activity(spark, root)
    return run_backfill(
        spark,
        rows,
        users(spark, root),
        f"{out}/profiles",
        f"{out}/scores",
        BACKFILL_AS_OF,
    )


# -- outreach ---------------------------------------------------------------


def churn_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many cargo owners of each risk tier posted again within 90 days,
    for twelve past run dates scored from what was known then."""
    horizon = BACKTEST_DATES[-1] + _dt.timedelta(days=BACKTEST_DAYS)
    rows = activity(spark, root, end=horizon)
    profiles = build_profiles_on(rows, BACKTEST_DATES, users(spark, root))
    scores = score_records(profiles, F.col("as_of"), keep=("as_of", "next_day"))
    return return_rates(scores, BACKTEST_DAYS)


def churn_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The daily alert runs of May 2017: cargo owners who became at risk."""
    days = [SERIES_FIRST + _dt.timedelta(days=k) for k in range((AS_OF - SERIES_FIRST).days + 1)]
    profiles = build_profiles_on(activity(spark, root, end=AS_OF), days, users(spark, root))
    scores = score_records(profiles, F.col("as_of"), keep=("as_of",))
    return outreach.run_alert_series(spark, scores, days, scratch_dir(spark, "alerts"))


def _known_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Cargo-owner profiles over all postings up to the run date."""
    return build_profiles(activity(spark, root, end=AS_OF), users(spark, root))


def winback_list(spark: SparkSession, root: str) -> DataFrame:
    """At-risk cargo owners to call, with the worth of their postings."""
    scores = score_profiles(_known_profiles(spark, root), AS_OF)
    return outreach.winback_list(scores, read_table(spark, root, "shippers"), posts(spark, root))


def risk_calendar(spark: SparkSession, root: str) -> DataFrame:
    """When continued silence moves each cargo owner into each tier."""
    return risk_dates(_known_profiles(spark, root))


# -- retention --------------------------------------------------------------


def _owner_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active days of cargo owners up to the run date."""
    rows = active_days(activity(spark, root, end=AS_OF))
    return in_cohort(rows, select_users(users(spark, root)))


def _home_cities(spark: SparkSession, root: str) -> DataFrame:
    """The city each user has now."""
    return latest_versions(read_table(spark, root, "shippers"), "user_id", ["city"])


def return_curves(spark: SparkSession, root: str) -> DataFrame:
    """For each city, the chance that a cargo owner's silence outlasts any number of days."""
    silent = retention.silences(_owner_days(spark, root), AS_OF)
    return retention.return_curves(silent, _home_cities(spark, root), "city")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new cargo owners posted in each later month."""
    return retention.cohort_retention(_owner_days(spark, root), AS_OF)


def churn_report(spark: SparkSession, root: str) -> DataFrame:
    """Cargo owners by month, home city and risk band, with every subtotal."""
    profiles = build_profiles_on(activity(spark, root, end=REPORT_DATES[-1]), REPORT_DATES, users(spark, root))
    banded = score_records(profiles, F.col("as_of"), keep=("as_of",)).select("as_of", "user_id", risk_band().alias("band"))
    report = retention.churn_report(banded, _home_cities(spark, root), "city")
    return report.withColumnRenamed("all_groups", "all_cities")


def return_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each cargo owner was to post again within 90 days, and whether they did."""
    rows = activity(spark, root, end=FORECAST_AS_OF + _dt.timedelta(days=BACKTEST_DAYS))
    profiles = build_profiles_on(rows, [FORECAST_AS_OF, *FORECAST_PAST], users(spark, root))
    scores = score_records(profiles, F.col("as_of"), keep=("as_of", "next_day"))
    return retention.return_forecast(scores, FORECAST_AS_OF, BACKTEST_DAYS)


def active_shippers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated active shippers of the day, week, month and year up to each
    day, from stored daily summaries."""
    summaries = reach.daily_summaries(activity(spark, root))
    return reach.active_users(write_and_reload(spark, summaries, scratch_dir(spark, "daily-shippers")))


def postings_with_user_then(spark: SparkSession, root: str) -> DataFrame:
    """Postings with the type, verification state and city that their shipper had then."""
    latest = latest_versions(posts(spark, root), "post_id", ["shipper_id", "post_time", "status"])
    known = {"user_type": "user_type", "cert_status": "cert_status", "city": "city", "updated_at": "user_version"}
    return with_version_then(latest, "shipper_id", "post_time", read_table(spark, root, "shippers"), "user_id", known)


def central_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities by how central they are in the network of cargo routes."""
    latest = latest_versions(posts(spark, root), "post_id", ["origin_city", "dest_city"])
    trips = latest.select(F.col("origin_city").alias("origin"), F.col("dest_city").alias("dest"))
    return network.central_places(spark, trips).withColumnRenamed("place", "city")


def caught_up_history(spark: SparkSession, root: str) -> DataFrame:
    """The history brought up to the run date from each user's own last day,
    written as the table that the next run reads."""
    rows = catch_up_profiles(activity(spark, root, end=AS_OF), users(spark, root), history(spark, root))
    out = scratch_dir(spark, "caught-up-history")
    return write_and_reload(spark, rows, out, inputs=[table_path(root, "gap_history")])


# -- text forms -------------------------------------------------------------


def feed_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity rows of the raw posting feed."""
    lines = read_table(spark, root, "cargo_post_lines")
    return _shippers(parse_activity_lines(lines))


def feed_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of the delimited user text."""
    return parse_user_lines(read_table(spark, root, "shipper_lines"))


def rejected_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of unusable posting lines, written and read back."""
    rejects = activity_line_rejects(read_table(spark, root, "cargo_post_lines"))
    out = scratch_dir(spark, "feed-quarantine")
    return write_and_reload(spark, rejects.select("line", "dt", "reason"), out)


def imported_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile text imported as typed records."""
    return parse_profile_lines(read_table(spark, root, "profile_lines"))


def rejected_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of profile lines that cannot be imported."""
    rejects = profile_line_rejects(read_table(spark, root, "profile_lines"))
    out = scratch_dir(spark, "profile-quarantine")
    return write_and_reload(spark, rejects.select("line", "reason"), out)


def share_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Profile text records whose stored shares disagree with their counts."""
    records = parse_profile_lines(
        read_table(spark, root, "profile_lines"), with_shares=True
    )
    return share_mismatches(records)


def exported_profile_lines(spark: SparkSession, root: str) -> DataFrame:
    """The history exported as profile text; returns the written lines."""
    out = scratch_dir(spark, "profile-text")
    return write_and_reload(spark, profile_lines(history(spark, root)), out, format="text")


def exported_score_lines(spark: SparkSession, root: str) -> DataFrame:
    """At-risk scores exported as score text; returns the written lines."""
    out = scratch_dir(spark, "score-text")
    scores = score_profiles(history(spark, root), AS_OF)
    return write_and_reload(spark, score_lines(scores), out, format="text")


def profile_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the history as text and import it again."""
    written = exported_profile_lines(spark, root)
    return parse_profile_lines(written)


def score_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The score job on profile text: profile lines in, score lines out."""
    records = parse_profile_lines(read_table(spark, root, "profile_lines"))
    scores = score_profiles(records, AS_OF)
    lines = scores.select("user_id", score_line().alias("line"))
    out = scratch_dir(spark, "score-text-job")
    return write_and_reload(spark, lines, out)


def replaced_history(spark: SparkSession, root: str) -> DataFrame:
    """The history written twice to the same folder and read back: the
    second write replaces the first."""
    out = scratch_dir(spark, "replaced-history")
    src = history(spark, root)
    write_and_reload(spark, src, out, inputs=[table_path(root, "gap_history")])
    return write_and_reload(spark, src, out, inputs=[table_path(root, "gap_history")])


# -- other activity sources -------------------------------------------------


ORDERS_AS_OF = _dt.date(2001, 8, 2)
PURCHASES_AS_OF = _dt.date(2024, 1, 31)
SUPPLIERS_AS_OF = _dt.date(2001, 10, 1)


def orders_churn(spark: SparkSession, root: str) -> DataFrame:
    """BUILDING-segment customers at risk, judged from their order days."""
    orders = read_table(spark, root, "orders")
    customers = read_table(spark, root, "customer").select(
        F.col("c_custkey").alias("user_id"), F.col("c_mktsegment").alias("user_type")
    )
    days = event_activity(orders, "o_custkey", "o_orderdate", before=ORDERS_AS_OF)
    profiles = build_profiles(days, customers, user_type="BUILDING")
    return score_profiles(profiles, ORDERS_AS_OF)


def purchases_churn(spark: SparkSession, root: str) -> DataFrame:
    """Buyers at risk, judged from the days they purchased."""
    events = read_table(spark, root, "events")
    days = event_activity(
        events,
        "user_id",
        "ts",
        before=PURCHASES_AS_OF,
        where=F.col("event_type") == "purchase",
    )
    return score_profiles(build_profiles(days), PURCHASES_AS_OF)


def suppliers_churn(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers at risk, judged from their shipping days."""
    lineitem = read_table(spark, root, "lineitem")
    days = event_activity(lineitem, "l_suppkey", "l_shipdate", before=SUPPLIERS_AS_OF)
    return score_profiles(build_profiles(days), SUPPLIERS_AS_OF)
