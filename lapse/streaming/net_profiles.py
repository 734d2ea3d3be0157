"""Keep gap profiles current while postings are cancelled, moved or restored.

Two tables are kept.  One, beside the stream's progress, holds the version of
each posting that counts.  It turns a new version into at most two moves: the
posting leaves one user's day and joins another.  The profile table holds, for
each user, how many postings stand on each active day.  A micro-batch reads the
rows of the postings and users it touches, applies the moves, and stores those
rows anew.  A day without postings is gone, so the gaps on both sides of it
become one.

Both are tables rather than stream state, since every posting ever seen has to
be remembered: that would fill the memory of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapse.functions.columns import parse_day
from lapse.operators.activity import CARGO_OWNER, in_cohort, select_users
from lapse.streaming.profiles import COMPACT_EVERY, current_rows, profile_from_days, start_upserts, upsert_into

WITHDRAWN = "cancelled"


def posting_versions(posts: DataFrame) -> DataFrame:
    """``post_id`` and ``version``: when it was updated, and the user and day it stands on.

    A version stands nowhere if it is withdrawn or lacks a user or a real day.
    """
    day = parse_day("day")
    stands = F.col("shipper_id").isNotNull() & day.isNotNull() & ~F.col("status").eqNullSafe(WITHDRAWN)
    place = F.when(stands, F.struct(F.col("shipper_id").alias("user_id"), day.alias("day")))
    return posts.select("post_id", F.struct(F.col("updated_at"), place.alias("place")).alias("version"))


def newer_versions(versions: DataFrame, held: DataFrame | None) -> DataFrame:
    """Each posting's latest of ``versions``, if it is later than the one in ``held``.

    ``before`` is the place of the version it replaces.  Replays and versions
    older than the one that holds give no row.
    """
    latest = versions.groupBy("post_id").agg(F.max("version").alias("version"))
    if held is None:
        return latest.withColumn("before", F.lit(None).cast(latest.select("version.place").schema[0].dataType))
    # A small micro-batch is sent to the held versions, which then need no shuffle.
    touched = held.join(versions.select("post_id"), "post_id", "left_semi").withColumnRenamed("version", "held")
    newer = F.col("held").isNull() | (F.col("version") > F.col("held"))
    return latest.join(touched, "post_id", "left").where(newer).select("post_id", "version", F.col("held.place").alias("before"))


def posting_moves(newer: DataFrame) -> DataFrame:
    """``user_id``, ``day`` and ``n``: +1 where a posting now stands, -1 where it stood."""
    changed = newer.select("before", F.col("version.place").alias("after")).where(
        ~F.col("before").eqNullSafe(F.col("after"))
    )
    moves = F.array(
        F.struct(F.col("before").alias("place"), F.lit(-1).alias("n")),
        F.struct(F.col("after").alias("place"), F.lit(1).alias("n")),
    )
    return changed.select(F.inline(moves)).where(F.col("place").isNotNull()).select("place.*", "n")


def _apply_versions(table: str, postings: str, cohort: DataFrame, compact_every: int):
    """A ``foreachBatch`` sink: new versions become the new rows of the users they touch."""
    store = upsert_into(table, "user_id", compact_every)
    hold = upsert_into(postings, "post_id", compact_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = current_rows(spark, postings, "post_id", below=batch_id) if batch_id > 0 else None
        newer = newer_versions(batch, held).persist()
        hold(newer.select("post_id", "version"), batch_id)
        moves = in_cohort(posting_moves(newer).groupBy("user_id", "day").agg(F.sum("n").alias("n")), cohort)
        moves.persist()
        days = moves
        if batch_id > 0:
            older = current_rows(spark, table, "user_id", below=batch_id)
            touched = older.join(moves.select("user_id").distinct(), "user_id", "left_semi")
            days = moves.unionByName(touched.select("user_id", F.inline("postings")))
        counts = days.groupBy("user_id", "day").agg(F.sum("n").alias("n"))
        standing = F.when(F.col("n") > 0, F.struct("day", "n"))
        users = counts.groupBy("user_id").agg(F.collect_list(standing).alias("postings"))
        buckets, last_day = profile_from_days(F.col("postings.day"))
        store(users.select("user_id", "postings", buckets.alias("buckets"), last_day.alias("last_day")), batch_id)
        moves.unpersist()
        newer.unpersist()

    return apply


def current_net_profiles(spark: SparkSession, table: str) -> DataFrame:
    """The profiles in ``table``; users whose postings are all withdrawn have none."""
    rows = current_rows(spark, table, "user_id")
    return rows.where(F.col("last_day").isNotNull()).select("user_id", "buckets", "last_day")


def start_stream_net_profiles(
    spark: SparkSession,
    source: str,
    schema: StructType,
    users: DataFrame,
    table: str,
    checkpoint: str,
    user_type: str = CARGO_OWNER,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start keeping the cohort's profiles in ``table`` current from versions
    of postings landing in ``source``, in any order.

    Read the table with :func:`current_net_profiles`.  Starting again with the
    same ``checkpoint`` continues where the last run stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = _apply_versions(table, f"{checkpoint}/postings", select_users(users, user_type), compact_every)
    return start_upserts(posting_versions(reader.parquet(source)), table, checkpoint, trigger, sink)


def run_stream_net_profiles(
    spark: SparkSession,
    source: str,
    schema: StructType,
    users: DataFrame,
    table: str,
    checkpoint: str,
    user_type: str = CARGO_OWNER,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process every posting available in ``source`` and return the current profiles."""
    start_stream_net_profiles(
        spark, source, schema, users, table, checkpoint, user_type, max_files_per_trigger, compact_every=compact_every
    ).awaitTermination()
    return current_net_profiles(spark, table)
