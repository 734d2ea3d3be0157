"""Gap histograms and profiles.

Between steps a profile is flat: one row per user and bucket,
``(user_id, bucket, gap_count, share_milli, last_day)``.  A user with no gap
keeps one row with a NULL bucket so that their last active day survives.
:func:`collect_profiles` nests the rows into one record per user,
``(user_id, buckets, last_day)`` with ``buckets`` an ascending array of
``(bucket, gap_count, share_milli)``; :func:`flatten_profiles` undoes it.

Every step here groups by user (or by user and bucket), so after the first
exchange on ``user_id`` the rest of a job reuses that partitioning.  A user
has at most 14 buckets, so no step collects an unbounded group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import BUCKETS, as_date, gap_bucket, share_milli, share_milli_float32

BUCKET_TYPE = "array<struct<bucket:int,gap_count:bigint,share_milli:int>>"

# The bucket whose count is capped at one when reproducing legacy outputs.
LEGACY_CAPPED_BUCKET = 11


def empty_buckets():
    """An empty bucket list of the profile type."""
    return F.array().cast(BUCKET_TYPE)


def gap_histogram(gaps: DataFrame, legacy: bool = False) -> DataFrame:
    """Count gaps per user and bucket, keeping each user's last active day.

    Input: :func:`~lapse.operators.activity.activity_gaps` rows.  Buckets
    without gaps are absent.  Each user's first day has no gap and gives the
    row with a NULL bucket and count 0.  ``legacy`` caps the count of the
    11-15 bucket at one.
    """
    hist = gaps.groupBy("user_id", gap_bucket("gap").alias("bucket")).agg(
        F.count("gap").alias("gap_count"), F.max("day").alias("last_day")
    )
    if legacy:
        hist = hist.withColumn(
            "gap_count",
            F.when(
                F.col("bucket") == LEGACY_CAPPED_BUCKET, F.least("gap_count", F.lit(1))
            ).otherwise(F.col("gap_count")),
        )
    return hist


def gap_shares(histogram: DataFrame, legacy: bool = False) -> DataFrame:
    """Give each bucket its share of the user's gaps, in thousandths rounded
    half up.  Shares need not add up to 1000.

    ``legacy`` divides in single precision before rounding (7/80 gives 87).
    """
    total = F.sum(F.when(F.col("bucket").isNotNull(), F.col("gap_count"))).over(
        Window.partitionBy("user_id")
    )
    share = share_milli_float32 if legacy else share_milli
    return (
        histogram.withColumn("_total", total)
        .withColumn(
            "share_milli",
            F.when(F.col("bucket").isNotNull(), share(F.col("gap_count"), F.col("_total"))),
        )
        .drop("_total")
    )


def collect_profiles(histogram: DataFrame) -> DataFrame:
    """One record per user: ascending buckets and the last active day.  A
    user with only a NULL-bucket row gets an empty list."""
    entry = F.when(
        F.col("bucket").isNotNull(),
        F.struct(
            F.col("bucket").cast("int").alias("bucket"),
            F.col("gap_count").cast("bigint").alias("gap_count"),
            F.col("share_milli").cast("int").alias("share_milli"),
        ),
    )
    return histogram.groupBy("user_id").agg(
        F.array_sort(F.collect_list(entry)).alias("buckets"),
        F.max("last_day").alias("last_day"),
    )


def profiles_on(gaps: DataFrame, dates: Sequence[_dt.date | str]) -> DataFrame:
    """Each user's profile as it stood on each of ``dates``, that day included.

    Input: :func:`~lapse.operators.activity.activity_gaps` rows.  Returns
    ``as_of``, the columns of a profile, and ``next_day``, the user's first
    active day after the date (NULL if there is none).  Users without a day
    up to a date have no row for it.

    Running counts along a user's days give the profile after every day, and a
    date takes that of the last day before it, so no day is repeated per date.
    """
    by_day = Window.partitionBy("user_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = gaps.select(
        "user_id",
        F.col("day").alias("last_day"),
        F.lead("day").over(by_day).alias("next_day"),
        *[F.count(F.when(gap_bucket("gap") == b, 1)).over(so_far).alias(f"_count{b}") for b in BUCKETS],
    )
    current = lambda d: (d >= F.col("last_day")) & (F.col("next_day").isNull() | (d < F.col("next_day")))
    as_of = F.explode(F.filter(F.array(*[F.lit(as_date(d)) for d in dates]), current))
    counts = {b: F.col(f"_count{b}") for b in BUCKETS}
    total = reduce(add, counts.values())
    entries = F.array(
        *[
            F.struct(F.lit(b).alias("bucket"), n.alias("gap_count"), share_milli(n, total).alias("share_milli"))
            for b, n in counts.items()
        ]
    )
    return running.withColumn("as_of", as_of).select(
        "as_of",
        "user_id",
        F.filter(entries, lambda e: e["gap_count"] > 0).cast(BUCKET_TYPE).alias("buckets"),
        "last_day",
        "next_day",
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Profile records back to the flat form; a NULL or empty list gives one
    NULL-bucket row."""
    return profiles.select(
        "user_id", "last_day", F.explode_outer("buckets").alias("_e")
    ).select(
        "user_id",
        F.col("_e.bucket").alias("bucket"),
        F.col("_e.gap_count").alias("gap_count"),
        F.col("_e.share_milli").alias("share_milli"),
        "last_day",
    )


def stack_profiles(recent: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Recent records followed by historical ones, marked by ``is_history``;
    nothing is merged or removed.  Without history only recent records."""
    cols = ["user_id", "buckets", "last_day"]
    out = recent.select(*cols, F.lit(False).alias("is_history"))
    if history is not None:
        out = out.unionByName(history.select(*cols, F.lit(True).alias("is_history")))
    return out


def merge_profiles(stacked: DataFrame, legacy: bool = False) -> DataFrame:
    """Fold each user's records into one profile.

    A user with one record keeps its entries and stored shares (a NULL list
    becomes empty).  Users with several get summed counts per bucket,
    recomputed shares and the latest last day.  Of their buckets, those with a
    positive count are kept; with ``legacy`` those found in one of their
    historical records, whatever the count.  A bucket that
    :func:`~lapse.functions.columns.gap_bucket` never gives is an error.

    One aggregate by user holds a count and a share for each of the 14
    buckets.  It combines records before the only shuffle, so a user with a
    large share of all records is one row from each task.
    """
    bucket = F.col("_e.bucket")
    unknown = F.raise_error(F.concat(F.lit("unknown gap bucket "), bucket.cast("string")))
    bit = F.when(bucket.isin(*BUCKETS), F.expr("shiftleft(1L, _e.bucket)"))
    merged = (
        stacked.select(
            "user_id", "last_day", "is_history", F.posexplode_outer("buckets").alias("_pos", "_e")
        )
        .select("*", bit.when(bucket.isNotNull(), unknown.cast("bigint")).alias("_bit"))
        .groupBy("user_id")
        .agg(
            F.max("last_day").alias("last_day"),
            F.expr("count_if(_pos IS NULL OR _pos = 0)").alias("_records"),
            F.expr("bit_or(_bit)").alias("_found"),
            F.expr("bit_or(_bit) FILTER (WHERE is_history)").alias("_in_history"),
            *[F.expr(f"sum(_e.gap_count) FILTER (WHERE _e.bucket = {b}) AS _count{b}") for b in BUCKETS],
            *[F.expr(f"max(_e.share_milli) FILTER (WHERE _e.bucket = {b}) AS _share{b}") for b in BUCKETS],
        )
    )
    entries = F.expr(
        "array("
        + ", ".join(
            f"struct({b} AS bucket, _count{b} AS gap_count, _share{b} AS share_milli)" for b in BUCKETS
        )
        + ")"
    )
    single = F.col("_records") == 1
    has = lambda bits, e: F.coalesce(F.getbit(bits, e["bucket"]) == 1, F.lit(False))
    merged_keeps = lambda e: has("_in_history", e) if legacy else e["gap_count"] > 0
    kept = F.filter(entries, lambda e: F.when(single, has("_found", e)).otherwise(merged_keeps(e)))
    total = F.aggregate(
        "_kept", F.lit(0).cast("bigint"), lambda n, e: n + F.coalesce(e["gap_count"], F.lit(0))
    )
    share = share_milli_float32 if legacy else share_milli
    recomputed = F.transform(
        "_kept",
        lambda e: F.struct(
            e["bucket"], e["gap_count"], share(e["gap_count"], F.col("_total")).alias("share_milli")
        ),
    )
    return (
        merged.withColumn("_kept", kept)
        .withColumn("_total", total)
        .select(
            "user_id",
            F.when(single, F.col("_kept")).otherwise(recomputed).cast(BUCKET_TYPE).alias("buckets"),
            "last_day",
        )
    )


def merge_histograms(stacked: DataFrame, legacy: bool = False) -> DataFrame:
    """The profiles of :func:`merge_profiles` in the flat form: one row per
    user and bucket, none for users without buckets."""
    flat = flatten_profiles(merge_profiles(stacked, legacy))
    return flat.where(F.col("bucket").isNotNull()).select(
        "user_id", "bucket", "gap_count", "share_milli", "last_day"
    )


def merge_last_active(stacked: DataFrame) -> DataFrame:
    """Each user's latest last day across their records."""
    return stacked.groupBy("user_id").agg(F.max("last_day").alias("last_day"))
