"""Streaming profiles and last activity equal the batch jobs, with late,
reordered and replayed rows, and survive a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapse.operators.activity import active_days, last_active, posting_activity
from lapse.plans import marketplace as m
from lapse.plans.jobs import build_profiles
from lapse.sources.storage import read_table
from lapse.streaming import profile_from_days, run_stream_last_active, run_stream_profiles
from tests.helpers import activity, rows_of


def _land(posts, folder, parts):
    """Write postings as ``parts`` files in one landing folder, the rows
    spread over the files by hash."""
    posts.repartition(parts, "post_id", "updated_at", "day").write.mode("append").parquet(folder)


def _profiles(df):
    return sorted((r["user_id"], [tuple(e) for e in r["buckets"]], r["last_day"]) for r in df.collect())


def test_profile_from_days_matches_build(spark):
    days = {
        "a": ["20170101", "20170102", "20170104", "20170120", "20170301", "20170301"],
        "b": ["20170210"],
        "c": ["20170105", "20170101", "20170113", "20170125", "20170206"],
    }
    act = activity(spark, days)
    sets = act.groupBy("user_id").agg(F.collect_list("day").alias("days"))
    buckets, last = profile_from_days("days")
    streamed = sets.select("user_id", buckets.alias("buckets"), last.alias("last_day"))
    assert _profiles(streamed) == _profiles(build_profiles(act))


def test_stream_profiles_equal_batch(spark, sf01, tmp_path):
    posts = read_table(spark, sf01, "cargo_posts")
    # Replay a slice of the rows in a later arrival.
    replayed = posts.where(F.col("dt") > 20170101)
    source = str(tmp_path / "landing")
    _land(posts.unionByName(replayed), source, 5)
    users = m.users(spark, sf01)
    table, ckpt = str(tmp_path / "profiles"), str(tmp_path / "ckpt")
    got = run_stream_profiles(spark, source, posts.schema, users, table, ckpt, max_files_per_trigger=1)
    want = build_profiles(m.activity(spark, sf01), users)
    assert _profiles(got) == _profiles(want)


def test_stream_resumes_after_stop(spark, sf01, tmp_path):
    posts = read_table(spark, sf01, "cargo_posts")
    source = str(tmp_path / "landing")
    early = posts.where(F.col("dt") <= 20161231)
    late = posts.where(F.col("dt") > 20161231)
    _land(early, source, 2)
    users = m.users(spark, sf01)
    table, ckpt = str(tmp_path / "profiles"), str(tmp_path / "ckpt")
    first = run_stream_profiles(spark, source, posts.schema, users, table, ckpt)
    assert _profiles(first) == _profiles(build_profiles(posting_activity(early), users))
    # New files arrive, including late rows for old days; the stream goes on.
    late.coalesce(1).write.mode("append").parquet(source)
    second = run_stream_profiles(spark, source, posts.schema, users, table, ckpt)
    assert _profiles(second) == _profiles(build_profiles(m.activity(spark, sf01), users))


def test_stream_last_active_equals_batch(spark, odd, tmp_path):
    posts = read_table(spark, odd, "cargo_posts")
    source = str(tmp_path / "landing")
    _land(posts, source, 4)
    got = run_stream_last_active(
        spark, source, posts.schema, str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1
    )
    want = last_active(active_days(m.activity(spark, odd)))
    assert rows_of(got) == rows_of(want)
    assert all(isinstance(r["last_day"], dt.date) for r in got.collect())


def test_snapshots_keep_reads_short_and_results_equal(spark, sf01, tmp_path):
    posts = read_table(spark, sf01, "cargo_posts")
    source = str(tmp_path / "landing")
    _land(posts, source, 7)
    users = m.users(spark, sf01)
    table, ckpt = str(tmp_path / "profiles"), str(tmp_path / "ckpt")
    got = run_stream_profiles(
        spark, source, posts.schema, users, table, ckpt, max_files_per_trigger=1, compact_every=3
    )
    assert _profiles(got) == _profiles(build_profiles(m.activity(spark, sf01), users))
    snaps = sorted(r["batch"] for r in spark.read.parquet(table + "/_snapshots").collect())
    assert snaps == [3, 6]
    # The latest snapshot alone holds every user seen before it.
    snap = spark.read.parquet(table).where(F.col("batch") == 6)
    before = spark.read.parquet(table).where(F.col("batch") < 6).select("user_id").distinct()
    assert before.join(snap, "user_id", "left_anti").count() == 0


def test_new_checkpoint_on_an_existing_table_is_refused(spark, sf001, tmp_path):
    posts = read_table(spark, sf001, "cargo_posts")
    source, table = str(tmp_path / "landing"), str(tmp_path / "table")
    _land(posts, source, 2)
    want = rows_of(run_stream_last_active(spark, source, posts.schema, table, str(tmp_path / "first")))
    with pytest.raises(ValueError):
        run_stream_last_active(spark, source, posts.schema, table, str(tmp_path / "second"))
    assert rows_of(run_stream_last_active(spark, source, posts.schema, table, str(tmp_path / "first"))) == want
