"""Worked examples of the build, update and score jobs, in both modes.

All ids and days are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapse.functions import columns as C
from lapse.operators.activity import backfill_window, trailing_window
from lapse.operators.histogram import merge_profiles, stack_profiles
from lapse.operators.scoring import score_records
from lapse.plans.jobs import build_profiles, score_profiles, update_profiles
from lapse.sources.profile_text import parse_profile_lines
from tests.helpers import activity, day, histograms, profiles, users

BUILD_DAYS = {
    "u1": ["20170220", "20170221", "20170221", "20170222", "20170223", "20170225"],
    "u2": ["20170101", "20170113", "20170125", "20170206", "20170207"],
    "u3": ["20161001", "20161201"],
    "u4": ["20170210"],
    "u5": ["20170301", "20170227", "20170228"],
    "u6": ["20170101", "20170102"],
    "u7": ["20170101", "20170102"],
    "31000000000000001": ["20170101", "20170104"],
}
BUILD_USERS = [
    ("u1", "2"),
    ("u2", "2"),
    ("u3", "2"),
    ("u4", "2"),
    ("u5", "2"),
    ("u6", "1"),
    ("u2", "2"),
    ("31000000000000001", "2"),
    ("31000000000000001", " 2"),
]


@pytest.mark.parametrize("legacy", [False, True])
def test_build_examples(spark, legacy):
    out = build_profiles(activity(spark, BUILD_DAYS), users(spark, BUILD_USERS), legacy=legacy)
    got = histograms(out)
    want = {
        "u1": {0: 3, 1: 1},
        "u2": {0: 1, 11: 1} if legacy else {0: 1, 11: 3},
        "u3": {31: 1},
        "u4": {},
        "u5": {0: 2},
        "31000000000000001": {2: 1},
    }
    assert got == want
    last = {r["user_id"]: r["last_day"] for r in out.collect()}
    assert last["u1"] == day("20170225")
    assert last["u4"] == day("20170210")
    assert last["u5"] == day("20170301")
    shares = {
        (r["user_id"], e["bucket"]): e["share_milli"] for r in out.collect() for e in r["buckets"]
    }
    assert shares[("u1", 0)] == 750 and shares[("u1", 1)] == 250
    if legacy:
        assert shares[("u2", 0)] == 500 and shares[("u2", 11)] == 500
    else:
        assert shares[("u2", 0)] == 250 and shares[("u2", 11)] == 750


def test_build_without_users_keeps_everyone(spark):
    got = histograms(build_profiles(activity(spark, BUILD_DAYS)))
    assert set(got) == set(BUILD_DAYS)


def test_bucket_edges(spark):
    df = spark.createDataFrame([(g,) for g in [None, -1, 0, 10, 11, 15, 16, 30, 31, 400]], "g int")
    got = [r[0] for r in df.select(C.gap_bucket("g")).collect()]
    assert got == [None, -1, 0, 10, 11, 11, 16, 16, 31, 31]


def test_share_rounding(spark):
    df = spark.createDataFrame([(1, 16), (7, 80), (1, 3), (2, 3), (0, 5), (1, 0)], "c long, t long")
    exact = [r[0] for r in df.select(C.share_milli("c", "t")).collect()]
    single = [r[0] for r in df.select(C.share_milli_float32("c", "t")).collect()]
    assert exact == [63, 88, 333, 667, 0, None]
    assert single == [63, 87, 333, 667, 0, None]


def test_windows_exclude_start(spark):
    days = {"w": [f"201705{d:02d}" for d in range(1, 32)]}
    act = activity(spark, days)
    got = sorted(r["day"] for r in backfill_window(act, "20170502", "2017-05-15").collect())
    assert got[0] == day("20170503") and got[-1] == day("20170515") and len(got) == 13
    got = sorted(r["day"] for r in trailing_window(act, dt.date(2017, 5, 31), 30).collect())
    assert got[0] == day("20170502") and got[-1] == day("20170531") and len(got) == 30


@pytest.mark.parametrize("legacy", [False, True])
def test_update_examples(spark, legacy):
    recent = profiles(
        spark,
        [
            ("m1", {0: 2, 3: 1}, "20170520"),
            ("m3", {5: 1}, "20170519"),
            ("m4", {}, "20170521"),
        ],
    )
    history = profiles(
        spark,
        [
            ("m1", {0: 1, 1: 1}, "20170410"),
            ("m2", {2: 4}, "20170401"),
            ("m4", {0: 1}, "20170301"),
        ],
    )
    out = update_profiles(recent, history, legacy=legacy)
    got = histograms(out)
    assert got == {
        "m1": {0: 3, 1: 1} if legacy else {0: 3, 1: 1, 3: 1},
        "m2": {2: 4},
        "m3": {5: 1},
        "m4": {0: 1},
    }
    last = {r["user_id"]: r["last_day"] for r in out.collect()}
    assert last == {
        "m1": day("20170520"),
        "m2": day("20170401"),
        "m3": day("20170519"),
        "m4": day("20170521"),
    }


def test_update_single_record_keeps_stored_shares(spark):
    recent = profiles(spark, [("a", {0: 1, 1: 1}, "20170520")], shares=[{0: 900, 1: 50}])
    out = update_profiles(recent, None).collect()[0]
    assert [(e["bucket"], e["share_milli"]) for e in out["buckets"]] == [(0, 900), (1, 50)]


AS_OF = dt.date(2017, 3, 3)
SCORE_CASES = [
    # user, histogram, idle days, default (milli, tier), legacy (milli, tier)
    ("s1", {0: 7, 1: 3}, 1, (700, 2), (700, None)),
    ("s2", {0: 3, 1: 1}, 1, (750, 2), (750, 2)),
    ("s3", {0: 4, 1: 1}, 1, (800, 1), (800, 1)),
    ("s4", {0: 9, 1: 1}, 1, (900, 1), (900, 1)),
    ("s5", {0: 19, 1: 1}, 1, (950, 0), (950, 0)),
    ("s6", {0: 1, 10: 1}, 5, (500, None), (1000, 0)),
    ("s7", {2: 9, 10: 1}, 10, (900, 1), (0, None)),
    ("s8", {31: 1}, 89, (0, None), (0, None)),
    ("s9", {31: 1}, 90, (1000, 0), (1000, 0)),
    ("s10", {0: 1, 31: 1}, 400, (500, None), (500, None)),
    ("s11", {0: 1}, -1, (0, None), (0, None)),
    ("s12", {}, 20, (None, None), (None, None)),
]


def _score_input(spark):
    rows = []
    for user, hist, idle, _, _ in SCORE_CASES:
        last = AS_OF - dt.timedelta(days=idle + 1)
        rows.append((user, hist, last.strftime("%Y%m%d")))
    return profiles(spark, rows)


@pytest.mark.parametrize("legacy", [False, True])
def test_score_examples(spark, legacy):
    scored = score_records(_score_input(spark), AS_OF, legacy=legacy)
    got = {r["user_id"]: r for r in scored.collect()}
    for user, _, idle, default, old in SCORE_CASES:
        milli, tier = old if legacy else default
        row = got[user]
        assert row["idle_days"] == idle, user
        assert row["probability_milli"] == milli, user
        assert row["tier"] == tier, user
        if milli is not None:
            assert row["probability"] == milli / 1000
    at_risk = score_profiles(_score_input(spark), AS_OF, legacy=legacy)
    expected = {u for u, _, _, d, o in SCORE_CASES if (o if legacy else d)[1] is not None}
    assert {r["user_id"] for r in at_risk.collect()} == expected


def test_score_trusts_stored_shares(spark):
    lines = spark.createDataFrame([("s13#(0,1,0.950)\t(1,1,0.050)#20170301",)], "line string")
    scored = score_records(parse_profile_lines(lines), AS_OF).collect()[0]
    assert scored["probability"] == 0.95 and scored["tier"] == 0


def test_tier_edges(spark):
    df = spark.createDataFrame([(p,) for p in [None, 699, 700, 701, 799, 800, 900, 901]], "p int")
    default = [r[0] for r in df.select(C.risk_tier("p")).collect()]
    legacy = [r[0] for r in df.select(C.risk_tier("p", legacy=True)).collect()]
    assert default == [None, None, 2, 2, 2, 1, 1, 0]
    assert legacy == [None, None, None, 2, 2, 1, 1, 0]


def test_parse_day(spark):
    texts = [None, "", "20170231", "2017-05-03", "2O170105", "20161301", "0", "20170503\r", "20170503"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(C.parse_day("d")).collect()]
    assert got == [None] * 8 + [day("20170503")]
    back = df.select(C.format_day(C.parse_day("d")).alias("t"), "d").where(F.col("t").isNotNull())
    assert all(r["t"] == r["d"] for r in back.collect())


def test_decimal_text(spark):
    df = spark.createDataFrame([(m,) for m in [1000, 750, 800, 0, -5, 123, 900]], "m int")
    got = [r[0] for r in df.select(C.decimal_text("m")).collect()]
    assert got == ["1.0", "0.75", "0.8", "0.0", "-0.005", "0.123", "0.9"]


def test_merge_rejects_unknown_buckets(spark):
    odd = profiles(spark, [("u1", {12: 1}, "20170501")])
    with pytest.raises(Exception, match="unknown gap bucket 12"):
        merge_profiles(stack_profiles(odd)).collect()
