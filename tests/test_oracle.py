"""The marketplace queries against SQL statements of what they return, run
by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from lapse.plans import marketplace as m
from lapse.plans import oracle

CASES = {
    "gap_buckets": (m.shipper_gap_buckets, oracle.GAP_BUCKETS),
    "gap_histogram": (m.shipper_gap_histogram, oracle.GAP_HISTOGRAM),
    "gap_shares": (m.shipper_gap_shares, oracle.GAP_SHARES),
    "active_days": (m.shipper_active_days, oracle.ACTIVE_DAYS),
    "last_active": (m.shipper_last_active, oracle.LAST_ACTIVE),
    "activity_gaps": (m.shipper_activity_gaps, oracle.ACTIVITY_GAPS),
    "idle_days": (m.shipper_idle_days, oracle.IDLE_DAYS),
    "cargo_owners": (m.cargo_owners, oracle.CARGO_OWNERS),
    "backfill_window": (m.backfill_window_rows, oracle.BACKFILL_WINDOW_ROWS),
    "trailing_window": (m.trailing_window_rows, oracle.TRAILING_WINDOW_ROWS),
    "cohort_activity": (m.cargo_owner_activity, oracle.CARGO_OWNER_ACTIVITY),
    "parse_day": (m.parsed_post_days, oracle.PARSED_POST_DAYS),
    "late_rows": (m.late_rows, oracle.LATE_ROWS),
    "tail_shares": (m.history_tail_shares, oracle.TAIL_SHARES),
    "churn_probability": (m.history_churn_probability, oracle.CHURN_PROBABILITY),
    "dormancy_override": (m.history_dormancy_override, oracle.DORMANCY_OVERRIDE),
    "risk_tiers": (m.history_risk_tiers, oracle.RISK_TIERS),
    "legacy_risk_tiers": (m.legacy_risk_tiers, oracle.LEGACY_RISK_TIERS),
    "all_scores": (m.all_history_scores, oracle.ALL_HISTORY_SCORES),
    "at_risk": (m.at_risk_history, oracle.AT_RISK_HISTORY),
    "score_job": (m.score_history_job, oracle.HISTORY_SCORES),
    "tier_counts": (m.history_tier_counts, oracle.TIER_COUNTS),
    "score_series": (m.history_score_series, oracle.SCORE_SERIES),
    "merged_last_active": (m.merged_last_active, oracle.MERGED_LAST_ACTIVE),
    "orders_churn": (m.orders_churn, oracle.ORDERS_CHURN),
    "purchases_churn": (m.purchases_churn, oracle.PURCHASES_CHURN),
    "suppliers_churn": (m.suppliers_churn, oracle.SUPPLIERS_CHURN),
    "full_history_churn": (m.full_history_churn, oracle.FULL_HISTORY_CHURN),
    "feed_activity": (m.feed_activity, oracle.FEED_ACTIVITY),
    "feed_users": (m.feed_users, oracle.FEED_USERS),
    "feed_rejects": (m.rejected_feed_lines, oracle.FEED_LINE_REJECTS),
    "legacy_gap_histogram": (m.legacy_gap_histogram, oracle.LEGACY_GAP_HISTOGRAM),
    "legacy_gap_shares": (m.legacy_gap_shares, oracle.LEGACY_GAP_SHARES),
    "legacy_tail_shares": (m.legacy_tail_shares, oracle.LEGACY_TAIL_SHARES),
    "legacy_scores": (m.legacy_scores, oracle.LEGACY_SCORES),
    "merged_histogram": (m.merged_histogram, oracle.MERGED_HISTOGRAM),
    "profile_lines": (m.exported_profile_lines, oracle.PROFILE_LINES),
    "score_lines": (m.exported_score_lines, oracle.SCORE_LINES),
    "profile_rejects": (m.rejected_profile_lines, oracle.PROFILE_LINE_REJECTS),
    "share_mismatches": (m.share_mismatch_report, oracle.SHARE_MISMATCHES),
    "daily_run": (m.daily_run, oracle.DAILY_RUN),
    "backfill_run": (m.backfill_run, oracle.BACKFILL_RUN),
    "score_text": (m.score_text_job, oracle.PROFILE_TEXT_SCORES),
    "legacy_merged_histogram": (m.legacy_merged_histogram, oracle.LEGACY_MERGED_HISTOGRAM),
    "history_repeats": (m.history_repeats, oracle.REPEATED_HISTORY_RECORDS),
    "tier_series": (m.history_tier_series, oracle.TIER_SERIES),
    "update_drift": (m.update_drift, oracle.UPDATE_DRIFT),
    "churn_backtest": (m.churn_backtest, oracle.CHURN_BACKTEST),
    "churn_alerts": (m.churn_alerts, oracle.CHURN_ALERTS),
    "winback_list": (m.winback_list, oracle.WINBACK_LIST),
    "risk_calendar": (m.risk_calendar, oracle.RISK_CALENDAR),
    "return_curves": (m.return_curves, oracle.RETURN_CURVES),
    "cohort_retention": (m.cohort_retention, oracle.COHORT_RETENTION),
    "churn_report": (m.churn_report, oracle.CHURN_REPORT),
    "postings_with_user_then": (m.postings_with_user_then, oracle.POSTINGS_WITH_USER_THEN),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


@pytest.fixture(scope="module")
def duck01(sf01):
    return _duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf01, duck01, name):
    fn, sql = CASES[name]
    assert _rows(fn(spark, sf01).collect()) == _rows(duck01.execute(sql).fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "gap_shares",
        "cohort_activity",
        "late_rows",
        "all_scores",
        "merged_last_active",
        "full_history_churn",
        "feed_rejects",
        "legacy_gap_shares",
        "legacy_scores",
        "merged_histogram",
        "profile_lines",
        "score_lines",
        "profile_rejects",
        "share_mismatches",
        "daily_run",
        "backfill_run",
        "score_text",
        "legacy_merged_histogram",
        "history_repeats",
        "update_drift",
        "churn_backtest",
        "churn_alerts",
        "winback_list",
        "risk_calendar",
    ],
)
def test_query_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    fn, sql = CASES[name]
    assert _rows(fn(spark, odd).collect()) == _rows(duck_odd.execute(sql).fetchall())


def test_binding_counts(spark, sf001, sf01):
    assert m.orders_churn(spark, sf001).count() == 11
    assert m.orders_churn(spark, sf01).count() == 83
    tiers = {r["tier"]: r["count"] for r in m.purchases_churn(spark, sf01).groupBy("tier").count().collect()}
    assert tiers == {0: 18, 1: 10, 2: 11}
    tiers = {r["tier"]: r["count"] for r in m.suppliers_churn(spark, sf01).groupBy("tier").count().collect()}
    assert tiers == {0: 8, 1: 18, 2: 6}


def test_dates_are_dates(spark, sf001):
    row = m.orders_churn(spark, sf001).first()
    assert isinstance(row["last_day"], dt.date)
