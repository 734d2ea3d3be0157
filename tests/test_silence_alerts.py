"""Silence alerts equal a day-by-day count, however the postings arrive."""

import random
from datetime import date, timedelta

import pytest

from lapse.streaming import run_silence_alerts, silence_alerts
from tests.helpers import rows_of, users

SCHEMA = "post_id long, shipper_id string, day string, dt int"
FIRST = date(2017, 1, 1)


def _number(day):
    return int(f"{day:%Y%m%d}")


def _post(i, user, lag, on):
    """A posting that lands on day ``on`` for activity ``lag`` days earlier."""
    landed = FIRST + timedelta(days=on)
    return i, user, f"{landed - timedelta(days=lag):%Y%m%d}", _number(landed)


def _day_by_day(posts, owners, last_on, silent_days):
    """Look at every owner on every day of the feed."""
    found = set()
    for on in range(last_on + 1):
        today = FIRST + timedelta(days=on)
        for owner in owners:
            known = [p[2] for p in posts if p[1] == owner and p[3] <= _number(today) and p[2] and len(p[2]) == 8]
            if known:
                text = max(known)
                last = date(int(text[:4]), int(text[4:6]), int(text[6:]))
                if (today - last).days - 1 >= silent_days and (owner, last) not in {f[:2] for f in found}:
                    found.add((owner, last, today))
    return sorted(found, key=repr)


@pytest.fixture
def landing(spark, tmp_path):
    source = str(tmp_path / "landing")

    def land(posts):
        spark.createDataFrame(posts, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def run(owners):
        schema = spark.createDataFrame([], SCHEMA).schema
        table, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
        return rows_of(
            run_silence_alerts(spark, source, schema, owners, table, checkpoint, 5, max_files_per_trigger=1)
        )

    return land, run


def test_alerts_equal_a_day_by_day_count_after_a_restart(spark, landing):
    land, run = landing
    rng = random.Random(5)
    owners = ["a", "b", "c", "d"]
    posts = [_post(0, "a", 0, 0), _post(1, "b", 0, 3), _post(2, "other", 0, 40)]
    posts += [_post(3 + i, rng.choice(owners), rng.choice([0, 0, 1, 4, 9]), rng.randrange(41)) for i in range(24)]
    posts += [(90, "a", None, _number(FIRST + timedelta(days=9))), (91, "b", "2017", posts[1][3]), (92, None, "20170110", posts[1][3])]
    posts = sorted(posts + posts[:6], key=lambda p: p[3])
    cohort = users(spark, [(o, "2") for o in owners] + [("a", "2"), ("other", "1")])
    # Cuts fall inside a day as well as between days.
    cuts = [0, 7, 15, 22, len(posts)]
    for low, high in list(zip(cuts, cuts[1:]))[:2]:
        land(posts[low:high])
    early = run(cohort)
    for low, high in list(zip(cuts, cuts[1:]))[2:]:
        land(posts[low:high])
    land([(None, None, None, _number(FIRST + timedelta(days=41)))])
    got = run(cohort)
    assert got == _day_by_day(posts, owners, 40, 5)
    assert set(early) <= set(got) and len(got) == len(set(got)) > 4


def test_a_late_posting_starts_a_new_silence(spark, landing):
    land, run = landing
    land([_post(1, "a", 0, 0), _post(2, "other", 0, 10)])
    land([_post(3, "a", 8, 12), _post(4, "other", 0, 13)])
    day = lambda n: FIRST + timedelta(days=n)
    assert run(users(spark, [("a", "2")])) == [("a", day(0), day(6)), ("a", day(4), day(12))]


def test_a_posting_older_than_an_alerted_day_brings_no_alert(spark, landing):
    land, run = landing
    land([_post(1, "a", 0, 10), _post(2, "b", 0, 10), _post(3, "other", 0, 17)])
    # Both land after the alert of day 16; one is for an earlier day, one for a later day that is overdue too.
    land([_post(4, "a", 15, 20), _post(5, "b", 9, 20), _post(6, "a", 14, 22), _post(7, "other", 0, 23)])
    day = lambda n: FIRST + timedelta(days=n)
    assert run(users(spark, [("a", "2"), ("b", "2")])) == [
        ("a", day(10), day(16)), ("b", day(10), day(16)), ("b", day(11), day(20))
    ]


def test_no_python_call_for_each_user(spark, tmp_path, capsys):
    posts = spark.readStream.schema(SCHEMA).parquet(str(tmp_path))
    silence_alerts(posts, users(spark, [("a", "2")])).explain()
    plan = capsys.readouterr().out
    assert "SessionWindowStateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
