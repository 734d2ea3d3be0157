"""Profiles follow postings that are cancelled, restored or moved."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapse.operators.activity import posting_activity
from lapse.operators.versions import latest_versions
from lapse.plans import marketplace as m
from lapse.plans.jobs import build_profiles
from lapse.sources.storage import read_table
from lapse.streaming import run_stream_net_profiles, start_stream_net_profiles
from tests.helpers import day, rows_of, users

SCHEMA = "post_id long, shipper_id string, day string, status string, updated_at timestamp"


def _version(post, user, on, status, hour):
    return post, user, on, status, datetime(2017, 2, 1, hour)


@pytest.fixture
def stream(spark, tmp_path):
    """Lands one file of versions and returns the profiles after it."""
    source = str(tmp_path / "landing")
    cohort = users(spark, [("a", "2"), ("b", "2"), ("c", "1")])

    def after(*versions):
        rows = spark.createDataFrame(versions, SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(source)
        table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
        got = run_stream_net_profiles(spark, source, rows.schema, cohort, table, checkpoint, compact_every=3)
        return {r["user_id"]: ([(b["bucket"], b["gap_count"]) for b in r["buckets"]], r["last_day"]) for r in got.collect()}

    return after


def test_cancelled_restored_and_moved_postings(stream):
    first = [_version(i, "a", f"201701{d:02}", "posted", 1) for i, d in enumerate([1, 4, 6])]
    both = {"a": ([(1, 1), (2, 1)], day("20170106"))}
    assert stream(*first, _version(9, "c", "20170101", "posted", 1)) == both
    # The gaps on both sides of a cancelled day become one.
    assert stream(_version(1, "a", "20170104", "cancelled", 3)) == {"a": ([(4, 1)], day("20170106"))}
    # An older version and a replay change nothing; a second posting keeps its day.
    assert stream(_version(1, "a", "20170104", "matched", 2), first[1], _version(3, "a", "20170106", "posted", 1)) == {
        "a": ([(4, 1)], day("20170106"))
    }
    assert stream(_version(2, "a", "20170106", "cancelled", 2)) == {"a": ([(4, 1)], day("20170106"))}
    assert stream(_version(1, "a", "20170104", "posted", 4)) == both
    # The posting moves to another user, and the last day moves back.
    assert stream(_version(3, "b", "20170107", "posted", 5)) == {
        "a": ([(2, 1)], day("20170104")),
        "b": ([], day("20170107")),
    }
    gone = [_version(i, "a", "20170101", "cancelled", 9) for i in (0, 1)]
    assert stream(*gone, _version(3, "b", None, "posted", 9)) == {}


def test_equals_the_batch_build_of_what_stands(spark, odd, tmp_path):
    posts = read_table(spark, odd, "cargo_posts")
    source = str(tmp_path / "landing")
    posts.repartition(3, "updated_at").write.parquet(source)
    got = run_stream_net_profiles(
        spark, source, posts.schema, m.users(spark, odd), str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1
    )
    latest = latest_versions(posts, "post_id", ["shipper_id", "day", "status"])
    standing = latest.where(~F.col("status").eqNullSafe("cancelled"))
    assert rows_of(got) == rows_of(build_profiles(posting_activity(standing), m.users(spark, odd)))


def test_postings_are_not_held_in_memory(spark, odd, tmp_path):
    posts = read_table(spark, odd, "cargo_posts")
    source = str(tmp_path / "landing")
    posts.repartition(2, "updated_at").write.parquet(source)
    query = start_stream_net_profiles(
        spark, source, posts.schema, m.users(spark, odd), str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1
    )
    query.awaitTermination()
    assert query.lastProgress.numInputRows > 0 and query.lastProgress.stateOperators == []
