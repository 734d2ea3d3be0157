"""Profiles, merges and legacy outputs against a plain-Python computation
over the collected rows of the tables."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from lapse.plans import marketplace as m

AS_OF = dt.date(2017, 5, 31)


def _valid_day(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def _bucket(g):
    if g <= 10:
        return g
    if g <= 15:
        return 11
    if g <= 30:
        return 16
    return 31


def _share(c, t, legacy):
    if legacy:
        ratio = float(np.float32(c) / np.float32(t))
        return int(Decimal(repr(ratio)).quantize(Decimal("0.001"), ROUND_HALF_UP) * 1000)
    return (2000 * c + t) // (2 * t)


def _with_shares(hist, legacy):
    total = sum(hist.values())
    return [(b, hist[b], _share(hist[b], total, legacy)) for b in sorted(hist)]


def brute_profiles(posts, shippers=None, lo=None, hi=None, legacy=False):
    cohort = None
    if shippers is not None:
        cohort = {r["user_id"] for r in shippers if r["user_type"] == "2" and r["user_id"] is not None}
    days = defaultdict(set)
    for r in posts:
        d = _valid_day(r["day"])
        u = r["shipper_id"]
        if u is None or d is None:
            continue
        if lo is not None and not (lo < d <= hi):
            continue
        if cohort is not None and u not in cohort:
            continue
        days[u].add(d)
    out = {}
    for u, ds in days.items():
        ordered = sorted(ds)
        hist = defaultdict(int)
        for a, b in zip(ordered, ordered[1:]):
            hist[_bucket((b - a).days - 1)] += 1
        if legacy and 11 in hist:
            hist[11] = min(hist[11], 1)
        out[u] = (_with_shares(dict(hist), legacy), ordered[-1])
    return out


def brute_merge(recent, history_rows, legacy=False):
    records = defaultdict(list)
    for u, (entries, last) in recent.items():
        records[u].append((entries, last, False))
    for r in history_rows:
        entries = [(e["bucket"], e["gap_count"], e["share_milli"]) for e in (r["buckets"] or [])]
        records[r["user_id"]].append((entries, r["last_day"], True))
    out = {}
    for u, recs in records.items():
        last = max(x[1] for x in recs)
        if len(recs) == 1:
            out[u] = (recs[0][0], last)
            continue
        sums, in_hist = defaultdict(int), set()
        for entries, _, is_hist in recs:
            for b, c, _ in entries:
                sums[b] += c
                if is_hist:
                    in_hist.add(b)
        kept = {b: c for b, c in sums.items() if (b in in_hist if legacy else c > 0)}
        out[u] = (_with_shares(kept, legacy), last)
    return out


def _as_dict(df):
    return {
        r["user_id"]: ([tuple(e) for e in r["buckets"]], r["last_day"]) for r in df.collect()
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    posts = spark.read.parquet(f"{root}/cargo_posts.parquet").select("shipper_id", "day").collect()
    shippers = spark.read.parquet(f"{root}/shippers.parquet").select("user_id", "user_type").collect()
    history = spark.read.parquet(f"{root}/gap_history.parquet").collect()
    return root, posts, shippers, history


@pytest.mark.parametrize("legacy", [False, True])
def test_full_profiles(spark, tables, legacy):
    root, posts, shippers, _ = tables
    fn = m.legacy_profiles if legacy else m.full_profiles
    assert _as_dict(fn(spark, root)) == brute_profiles(posts, shippers, legacy=legacy)


def test_profiles_without_cohort(spark, tables):
    root, posts, _, _ = tables
    assert _as_dict(m.shipper_profiles(spark, root)) == brute_profiles(posts)


def test_backfill_profiles(spark, tables):
    root, posts, shippers, _ = tables
    want = brute_profiles(posts, shippers, dt.date(2017, 5, 2), dt.date(2017, 5, 15))
    assert _as_dict(m.backfill_profiles_job(spark, root)) == want


def test_recent_profiles(spark, tables):
    root, posts, shippers, _ = tables
    want = brute_profiles(posts, shippers, dt.date(2017, 5, 1), AS_OF)
    got = _as_dict(m.recent_profiles_job(spark, root))
    assert got == want
    assert all(b <= 16 for entries, _ in got.values() for b, _, _ in entries)


@pytest.mark.parametrize("legacy", [False, True])
def test_update(spark, tables, legacy):
    root, posts, shippers, history = tables
    recent = brute_profiles(posts, shippers, dt.date(2017, 5, 1), AS_OF, legacy=legacy)
    want = brute_merge(recent, history, legacy)
    fn = m.legacy_update if legacy else m.update_history_job
    assert _as_dict(fn(spark, root)) == want


@pytest.mark.parametrize("legacy", [False, True])
def test_merged_histogram(spark, tables, legacy):
    root, posts, shippers, history = tables
    recent = brute_profiles(posts, shippers, dt.date(2017, 5, 1), AS_OF, legacy=legacy)
    merged = brute_merge(recent, history, legacy)
    want = sorted(
        (u, b, c, s) for u, (entries, _) in merged.items() for b, c, s in entries
    )
    fn = m.legacy_merged_histogram if legacy else m.merged_histogram
    got = sorted(tuple(r) for r in fn(spark, root).collect())
    assert got == want


def test_rolling_update(spark, tables):
    root, posts, shippers, history = tables
    start = dt.date(2016, 12, 1)
    recents = []
    for k in range(6):
        lo, hi = start + dt.timedelta(days=30 * k), start + dt.timedelta(days=30 * (k + 1))
        recents.append(brute_profiles(posts, shippers, lo, hi))
    state = brute_merge({}, history)
    for recent in recents:
        rows = [
            {"user_id": u, "buckets": [dict(zip(("bucket", "gap_count", "share_milli"), e)) for e in entries],
             "last_day": last}
            for u, (entries, last) in state.items()
        ]
        state = brute_merge(recent, rows)
    assert _as_dict(m.rolling_history(spark, root)) == state


LABELS = {11: "[11,15]", 16: "[16,30]", 31: "[31,)"}


def _label(n):
    return str(n) if n <= 10 else LABELS[_bucket(n)]


def _legacy_score(row):
    idle = (AS_OF - row["last_day"]).days - 1
    entries = row["buckets"] or []
    if not entries:
        return idle, None, None, None
    tail = sum(e["share_milli"] or 0 for e in entries if _label(e["bucket"]) >= _label(idle))
    p = 1000 if tail == 1000 and idle >= 90 else 1000 - tail
    tier = 0 if p > 900 else 1 if p >= 800 else 2 if p > 700 else None
    return idle, tail, p, tier


def test_legacy_tail_and_scores(spark, tables):
    root, _, _, history = tables
    want_tails = sorted((r["user_id"], r["last_day"], *_legacy_score(r)[:2]) for r in history)
    got_tails = sorted(tuple(r) for r in m.legacy_tail_shares(spark, root).collect())
    assert got_tails == want_tails
    want = sorted(
        (r["user_id"], r["last_day"], s[0], s[2] / 1000, s[3])
        for r in history
        for s in [_legacy_score(r)]
        if s[3] is not None
    )
    assert sorted(tuple(r) for r in m.legacy_scores(spark, root).collect()) == want
