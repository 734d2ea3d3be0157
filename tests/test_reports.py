"""Reports on small made-up history records, odd rows included: NULL lists,
NULL shares, repeated users and identical copies."""

import datetime as dt

from lapse.plans.reports import profile_drift, repeated_history_records, tier_counts

HISTORY_SCHEMA = (
    "user_id string, buckets array<struct<bucket:int,gap_count:bigint,share_milli:int>>, "
    "last_day date, updated_at timestamp"
)
MERGED_SCHEMA = (
    "user_id string, buckets array<struct<bucket:int,gap_count:bigint,share_milli:int>>, last_day date"
)
D1, D2 = dt.date(2017, 4, 1), dt.date(2017, 5, 20)
T1, T2 = dt.datetime(2017, 4, 2, 8), dt.datetime(2017, 5, 21, 8)


def _history(spark):
    rows = [
        ("a", [(0, 3, 750), (1, 1, 250)], D1, T1),
        ("a", [(0, 1, 500), (2, 1, 500)], D2, T2),
        ("b", None, D1, T1),
        ("c", [(5, 2, None)], D1, T1),
        ("c", [(5, 2, None)], D1, T1),
        ("d", [], D1, T1),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_repeated_history_records(spark):
    got = {r["user_id"]: tuple(r)[1:] for r in repeated_history_records(_history(spark)).collect()}
    assert got == {"a": (2, 2, 4, D2, T2), "c": (2, 2, 2, D1, T1)}


def test_profile_drift(spark):
    merged = spark.createDataFrame(
        [
            ("a", [(0, 4, 667), (1, 1, 167), (2, 1, 167)], D2),
            ("b", [(3, 1, 1000)], D2),
            ("c", [(5, 4, 1000)], D1),
            ("d", [], D1),
            ("e", [(0, 1, 1000)], D2),
        ],
        MERGED_SCHEMA,
    )
    got = {r["user_id"]: tuple(r)[1:] for r in profile_drift(_history(spark), merged).collect()}
    # a: compared with its latest record {0: 500, 2: 500}.
    assert got["a"] == (2, 6, 167 + 167 + 333, D2, D2)
    assert got["b"] == (0, 1, 1000, D1, D2)
    assert got["c"] == (2, 4, 1000, D1, D1)
    assert got["d"] == (0, 0, 0, D1, D1)
    assert "e" not in got


def test_tier_counts_by_date(spark):
    rows = [(dt.date(2017, 5, 1), 0), (dt.date(2017, 5, 1), 0), (dt.date(2017, 5, 2), 2)]
    df = spark.createDataFrame(rows, "as_of date, tier int")
    got = sorted(tuple(r) for r in tier_counts(df, by=("as_of",)).collect())
    assert got == [(dt.date(2017, 5, 1), 0, 2), (dt.date(2017, 5, 2), 2, 1)]
