"""Alerts, the win-back list, risk dates and the tier backtest on small rows.

All users, contacts and postings here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from lapse.operators.scoring import risk_dates, score_records
from lapse.plans.jobs import build_profiles, build_profiles_on
from lapse.plans.outreach import run_alert_series, run_alerts, winback_list
from lapse.plans.reports import return_rates
from tests.helpers import activity, day, profiles, rows_of, users

SCORES = "user_id string, last_day date, idle_days int, probability double, tier int"


def _daily(first: str, count: int) -> list[str]:
    return [f"{day(first) + dt.timedelta(days=k):%Y%m%d}" for k in range(count)]


def test_profiles_on_dates_equal_separate_builds(spark):
    rows = activity(
        spark,
        {
            "a": ["20170101", "20170103", "20170103", "20170120", "20170301"],
            "b": ["20170110"],
            "c": ["20170215", "20170216"],
            "d": ["20170101", "20170102"],
        },
    )
    owners = users(spark, [("a", "2"), ("a", "2"), ("b", "2"), ("c", "2"), ("d", "1")])
    dates = [dt.date(2017, 1, 1), dt.date(2017, 1, 31), dt.date(2017, 2, 28), dt.date(2017, 3, 1)]
    got = build_profiles_on(rows, dates, owners).drop("next_day")
    for date in dates:
        alone = build_profiles(rows.where(rows.day <= date), owners)
        assert rows_of(got.where(got.as_of == date).drop("as_of")) == rows_of(alone)
    assert build_profiles_on(rows.limit(0), dates).count() == 0


def test_return_rates_count_only_the_days_after_the_run(spark):
    rows = activity(spark, {"a": _daily("20170101", 5) + ["20170402"], "b": ["20170101"], "c": _daily("20170101", 9)})
    runs = [dt.date(2017, 1, 8), dt.date(2017, 1, 2)]
    scores = score_records(build_profiles_on(rows, runs), F.col("as_of"), keep=("as_of", "next_day"))
    got = {(r["as_of"].day, r["band"]): (r["users"], r["returned"]) for r in return_rates(scores).collect()}
    # On 8 January user a is silent for two days and comes back 84 days later.
    assert got == {(8, "0"): (1, 1), (8, "unscored"): (1, 0), (8, "none"): (1, 1), (2, "none"): (2, 2), (2, "unscored"): (1, 0)}


def test_risk_dates_are_the_first_days_with_each_tier(spark):
    known = profiles(
        spark,
        [
            ("mixed", {0: 70, 3: 15, 16: 15}, "20170101"),
            ("seldom", {31: 4}, "20170101"),
            ("never", {0: 1, 31: 1}, "20170101"),
        ],
    )
    known = known.unionByName(spark.createDataFrame([("once", [], day("20170101"))], known.schema))
    got = {r["user_id"]: r for r in risk_dates(known).collect()}
    assert set(got) == {"mixed", "seldom", "never"}
    assert tuple(got["never"])[2:] == (None, None, None)
    # Silences of 90 days are certain churn if all gaps were long ones.
    assert set(tuple(got["seldom"])[2:]) == {dt.date(2017, 4, 2)}
    for silent in (0, 1, 2, 4, 5, 17, 18, 32, 33, 90, 91, 92):
        date = dt.date(2017, 1, 1) + dt.timedelta(days=silent)
        for row in score_records(known, date).collect():
            for tier in (0, 1, 2):
                start = got[row["user_id"]][f"tier{tier}_from"] if row["user_id"] in got else None
                at_risk = row["tier"] is not None and row["tier"] <= tier
                assert at_risk == (start is not None and date >= start)


def test_alerts_report_each_silence_once(spark, tmp_path):
    # Posts daily, is silent from 11 to 14 January, and again from 16 January on.
    rows = activity(spark, {"a": _daily("20170101", 10) + ["20170115"], "b": _daily("20170101", 20)})
    dates = [day(d) for d in _daily("20170109", 12)]
    scores = score_records(build_profiles_on(rows, dates), F.col("as_of"), keep=("as_of",))
    got = rows_of(run_alert_series(spark, scores, dates, str(tmp_path)).select("user_id", "last_day", "as_of"))
    assert got == [("a", day("20170110"), day("20170112")), ("a", day("20170115"), day("20170117"))]


def test_a_repeated_alert_run_replaces_its_own_output(spark, tmp_path):
    scores = spark.createDataFrame(
        [("a", day("20170101"), 9, 0.95, 0), ("b", day("20170101"), 9, 0.75, 2), ("c", day("20170109"), 1, 0.1, None)],
        SCORES,
    )
    listed = spark.createDataFrame([("a", day("20170101")), ("c", day("20170102"))], "user_id string, last_day date")
    out = str(tmp_path / "alerts"), str(tmp_path / "churned")
    for _ in range(2):
        alerts, churned = run_alerts(spark, scores, listed, *out)
        assert [r["user_id"] for r in alerts.collect()] == ["b"]
        assert sorted(r["user_id"] for r in churned.collect()) == ["a", "b"]  # c has posted again


def test_winback_list_counts_the_latest_version_of_each_posting(spark):
    scores = spark.createDataFrame([("a", day("20170101"), 99, 1.0, 0), ("b", day("20170101"), 99, 0.7, 2)], SCORES)
    at = lambda hour: dt.datetime(2017, 1, 1, hour)
    contacts = spark.createDataFrame(
        [("a", "old", "X", "1", at(1)), ("a", None, "Y", None, at(2)), ("a", None, "Y", None, at(2))],
        "user_id string, nickname string, city string, phone_masked string, updated_at timestamp",
    )
    posts = spark.createDataFrame(
        [
            (1, "a", "posted", 5.0, at(1)),
            (1, "a", "completed", 7.0, at(2)),
            (1, "a", "completed", 7.0, at(2)),
            (2, "a", "completed", 9.0, at(1)),
            (2, "a", "cancelled", 9.0, at(2)),
            (3, "a", "completed", None, at(1)),
            (4, None, "completed", 3.0, at(1)),
            (5, " b", "completed", 3.0, at(1)),
        ],
        "post_id bigint, shipper_id string, status string, price_yuan double, updated_at timestamp",
    )
    assert rows_of(winback_list(scores, contacts, posts)) == [
        ("a", 0, 1.0, day("20170101"), None, "Y", None, 2, 7.0),
        ("b", 2, 0.7, day("20170101"), None, None, None, 0, 0.0),
    ]
