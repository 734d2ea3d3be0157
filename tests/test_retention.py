"""Estimates and forecasts against exact results, and the history's catch-up."""

import datetime as dt

import duckdb
import pytest

from lapse.operators.activity import posting_activity
from lapse.operators.versions import with_version_then
from lapse.plans import marketplace as m
from lapse.plans import oracle
from lapse.plans.jobs import build_profiles, catch_up_profiles
from lapse.plans.reach import active_users, daily_summaries


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_active_shippers_within_the_stated_error(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW cargo_posts AS SELECT * FROM '{sf01}/cargo_posts.parquet'")
    exact = {r[0]: r[1:] for r in con.execute(oracle.ACTIVE_SHIPPERS).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in m.active_shippers(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(g - e) <= 0.05 * e for day in exact for g, e in zip(got[day], exact[day]))


def test_large_numbers_of_users(spark):
    day = "date_add(date'2020-01-01', cast(id % 3 as int)) AS day"
    activity = spark.range(300_000).selectExpr("cast(id % 150000 as string) AS user_id", day)
    got = {r["day"].day: r for r in active_users(daily_summaries(activity)).collect()}
    assert got[1]["active_1"] == pytest.approx(50_000, rel=0.05)
    assert got[3]["active_7"] == pytest.approx(150_000, rel=0.05)


def test_forecast_error_and_independence_of_the_future(spark, data_dir):
    got = m.return_forecast(spark, f"{data_dir}/sf0.1").collect()
    assert len({r["user_id"] for r in got}) == len(got) > 300
    assert all(0 <= r["return_probability"] <= 1 for r in got)
    error = sum((r["return_probability"] - r["returned"]) ** 2 for r in got) / len(got)
    assert error <= 0.05


def test_catching_up_in_two_steps_equals_one(spark, sf01):
    activity = lambda end: posting_activity(spark.read.parquet(f"{sf01}/cargo_posts.parquet"), end=end)
    users, history = m.users(spark, sf01), m.history(spark, sf01)
    whole = catch_up_profiles(activity("2017-05-31"), users, history)
    half = catch_up_profiles(activity("2017-05-10"), users, history)
    again = half.selectExpr("*", "timestamp'2017-05-10 00:00:00' AS updated_at")
    assert rows(catch_up_profiles(activity("2017-05-31"), users, again)) == rows(whole)


def test_catch_up_counts_the_gap_between_runs(spark):
    day = lambda n: dt.date(2020, 1, n)
    users = spark.createDataFrame([("a", "2"), ("b", "2"), ("c", "1")], "user_id string, user_type string")
    activity = spark.createDataFrame([("a", day(n)) for n in (1, 4, 10, 11)] + [("b", day(3)), ("c", day(9))], "user_id string, day date")
    schema = "user_id string, buckets array<struct<bucket:int,gap_count:bigint,share_milli:int>>, last_day date, updated_at timestamp"
    stored = [
        ("a", [(2, 1, 1000)], day(4), dt.datetime(2020, 1, 5)),
        ("a", [(9, 9, 1000)], day(1), dt.datetime(2020, 1, 2)),  # replaced since
        ("c", None, day(2), dt.datetime(2020, 1, 5)),
    ]
    got = catch_up_profiles(activity, users, spark.createDataFrame(stored, schema))
    assert rows(got) == [
        ("a", [(0, 1, 333), (2, 1, 333), (5, 1, 333)], day(11)),
        ("b", [], day(3)),
        ("c", [], day(2)),
    ]
    fresh = catch_up_profiles(activity, users, spark.createDataFrame([], schema))
    assert rows(fresh) == rows(build_profiles(activity, users))


def test_versions_before_at_and_after_an_event(spark):
    at = lambda n: dt.datetime(2020, 1, n)
    events = spark.createDataFrame([(1, "a", at(1)), (2, "a", at(2)), (3, "a", at(5)), (4, None, at(5)), (5, "x", at(5))], "id int, who string, time timestamp")
    versions = spark.createDataFrame([("a", at(2), "old")] * 2 + [("a", at(4), None), ("a", at(9), "late")], "user string, since timestamp, city string")
    got = with_version_then(events, "who", "time", versions, "user", {"city": "city", "since": "version"}, "since")
    assert [(r["id"], r["city"], r["version"]) for r in sorted(got.collect())] == [
        (1, None, None), (2, "old", at(2)), (3, None, at(4)), (4, None, None), (5, None, None)
    ]
