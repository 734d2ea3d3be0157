"""A history stored by user, so that an update does not shuffle it.

The history is a catalog table whose files are bucketed by ``user_id``.  An
update brings only the recent profiles to the buckets, merges bucket by
bucket and writes the next version in the same buckets.  What moves between
machines follows the period's active users, not everyone ever seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import BUCKETS, share_milli
from lapse.operators.histogram import BUCKET_TYPE
from lapse.plans.jobs import PROFILE_COLUMNS, update_profiles
from lapse.sources.storage import check_output_path


def create_history(history: DataFrame, table: str, path: str, buckets: int = 64) -> DataFrame:
    """Store ``history`` as ``table`` with its files in ``path``, one record for each user.

    This shuffles everything once.  Choose ``buckets`` so that one holds
    some hundred megabytes.  Several records of a user are merged as an update
    would merge them; records without a user are left out.
    """
    merged = update_profiles(history.where(F.col("user_id").isNotNull()))
    return _write(merged.repartition(buckets, "user_id"), table, path, buckets)


def update_history(recent: DataFrame, table: str, new_table: str, path: str) -> DataFrame:
    """Fold ``recent``, one profile for each user, into ``table`` and store the
    result as ``new_table``, with its files in ``path``.

    ``table`` itself stays as it is, so a stopped update can simply run again.
    """
    buckets = bucket_count(recent.sparkSession, table)
    return _write(merged_history(recent, table), new_table, path, buckets)


def merged_history(recent: DataFrame, table: str) -> DataFrame:
    """``table`` with ``recent`` folded in: what
    :func:`~lapse.plans.jobs.update_profiles` gives, without a shuffle of the history."""
    spark = recent.sparkSession
    record = F.struct("buckets", "last_day")
    old = spark.table(table).select("user_id", record.alias("_old"))
    new = recent.where(F.col("user_id").isNotNull()).select("user_id", record.alias("_new"))
    both = old.join(new.repartition(bucket_count(spark, table), "user_id"), "user_id", "full")
    one = F.coalesce("_old", "_new")
    merged = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    return both.select(
        "user_id",
        F.when(merged, _added(F.col("_old.buckets"), F.col("_new.buckets")))
        .otherwise(F.coalesce(one["buckets"], F.array()))
        .cast(BUCKET_TYPE)
        .alias("buckets"),
        F.greatest("_old.last_day", "_new.last_day").alias("last_day"),
    )


def bucket_count(spark: SparkSession, table: str) -> int:
    """How many buckets the files of ``table`` are dealt into."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()
    if about is None:
        raise ValueError(f"{table} is not bucketed; store it with create_history")
    return int(about["data_type"])


def _added(old: Column, new: Column) -> Column:
    """Two histograms added up, with new shares."""
    entries = F.concat(F.coalesce(old, F.array()), F.coalesce(new, F.array()))
    none = F.lit(0).cast("bigint")
    count = lambda e: F.coalesce(e["gap_count"], none)
    held = lambda b: F.aggregate(F.filter(entries, lambda e: e["bucket"] == b), none, lambda n, e: n + count(e))
    total = F.aggregate(entries, none, lambda n, e: n + count(e))
    sums = F.transform(
        F.array(*map(F.lit, BUCKETS)), lambda b: F.struct(b.alias("bucket"), held(b).alias("gap_count"))
    )
    return F.transform(
        F.filter(sums, lambda e: e["gap_count"] > 0),
        lambda e: F.struct(e["bucket"], e["gap_count"], share_milli(e["gap_count"], total).alias("share_milli")),
    )


def _write(rows: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    check_output_path(rows, path)
    writer = rows.select(*PROFILE_COLUMNS).write.mode("overwrite").format("parquet")
    writer.bucketBy(buckets, "user_id").option("path", path).saveAsTable(table)
    return rows.sparkSession.table(table)
