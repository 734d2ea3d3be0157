"""Laws of the model: invariance to repetition and order, counts that add
up, order-free merges and probabilities that never fall as time passes."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapse.operators.activity import active_days, activity_gaps
from lapse.operators.scoring import score_records
from lapse.plans import marketplace as m
from lapse.plans.jobs import build_profiles, update_profiles
from tests.helpers import histograms, profiles, rows_of
from tests.test_brute_force import _bucket, _with_shares


def test_repeating_and_reordering_events_changes_nothing(spark, sf01):
    act = m.activity(spark, sf01)
    users = m.users(spark, sf01)
    once = rows_of(build_profiles(act, users))
    twice = rows_of(build_profiles(act.unionByName(act).orderBy(F.rand(7)), users))
    assert once == twice


def test_counts_add_up_to_active_days_minus_one(spark, sf01):
    days = active_days(m.activity(spark, sf01))
    n_days = {r["user_id"]: r["n"] for r in days.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    for user, hist in histograms(build_profiles(m.activity(spark, sf01))).items():
        assert sum(hist.values()) == n_days[user] - 1


def test_gap_law(spark, sf01):
    gaps = activity_gaps(active_days(m.activity(spark, sf01)))
    per_user = gaps.groupBy("user_id").agg(
        F.count("gap").alias("n"),
        F.sum("gap").alias("s"),
        F.count("*").alias("days"),
        F.datediff(F.max("day"), F.min("day")).alias("span"),
    )
    for r in per_user.collect():
        assert r["n"] == r["days"] - 1
        if r["n"]:
            assert r["s"] == r["span"] - (r["days"] - 1)


hist_st = st.dictionaries(st.sampled_from([0, 1, 2, 5, 10, 11, 16, 31]), st.integers(1, 40), max_size=5)


@settings(max_examples=15, deadline=None)
@given(a=hist_st, b=hist_st, c=hist_st)
def test_merge_is_order_free(spark, a, b, c):
    recs = [("u", h, f"2017050{i + 1}") for i, h in enumerate([a, b, c])]
    forward = update_profiles(profiles(spark, recs[:1]), profiles(spark, recs[1:]))
    backward = update_profiles(profiles(spark, recs[2:]), profiles(spark, recs[:2]))
    first_two = update_profiles(profiles(spark, recs[:1]), profiles(spark, recs[1:2]))
    stepwise = update_profiles(first_two, profiles(spark, recs[2:]))
    total = {}
    for h in (a, b, c):
        for k, v in h.items():
            total[k] = total.get(k, 0) + v
    assert histograms(forward) == histograms(backward) == histograms(stepwise) == {"u": total}
    assert rows_of(forward) == rows_of(backward) == rows_of(stepwise)


def test_probability_never_falls_as_days_pass(spark, sf01):
    # A record is identified by its user and update time.
    history = m.history(spark, sf01)
    days = [dt.date(2017, 5, 1) + dt.timedelta(days=k) for k in range(0, 400, 13)]
    scored = None
    for d in days:
        one = score_records(history, d, keep=("updated_at",)).select(
            "user_id", "updated_at", F.lit(d).alias("as_of"), "probability_milli"
        )
        scored = one if scored is None else scored.unionByName(one)
    rows = sorted(
        (r["user_id"], r["updated_at"], r["as_of"], r["probability_milli"]) for r in scored.collect()
    )
    last = {}
    for user, updated, _, p in rows:
        if p is None:
            continue
        assert p >= last.get((user, updated), -(10**9))
        last[(user, updated)] = p


# Made-up activity: up to six users, days within two years, repeats allowed.
activity_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "31000000000000001", " a", "d"]), st.integers(0, 700)),
    min_size=1,
    max_size=60,
)


def _python_profiles(rows, legacy):
    days = {}
    for user, d in rows:
        days.setdefault(user, set()).add(d)
    out = {}
    for user, ds in days.items():
        ordered = sorted(ds)
        hist = {}
        for x, y in zip(ordered, ordered[1:]):
            b = _bucket((y - x).days - 1)
            hist[b] = hist.get(b, 0) + 1
        if legacy and 11 in hist:
            hist[11] = 1
        out[user] = (_with_shares(hist, legacy), ordered[-1])
    return out


@settings(max_examples=12, deadline=None)
@given(raw=activity_st, legacy=st.booleans())
def test_build_matches_python_on_random_activity(spark, raw, legacy):
    start = dt.date(2016, 1, 1)
    rows = [(u, start + dt.timedelta(days=k)) for u, k in raw]
    df = spark.createDataFrame(rows, "user_id string, day date")
    got = {
        r["user_id"]: ([tuple(e) for e in r["buckets"]], r["last_day"])
        for r in build_profiles(df, legacy=legacy).collect()
    }
    assert got == _python_profiles(rows, legacy)
