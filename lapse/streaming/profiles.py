"""Keep profiles and last active days current from a stream of postings.

Postings may arrive in any order, late by any amount, and replayed.  No
watermark can therefore drop state: the state is each user's set of distinct
active days (the same data the batch build de-duplicates to, bounded by the
calendar, not by how much a user posts) and, for last activity, one date per
user.  Each micro-batch emits the users whose state changed; their complete
profiles are recomputed from the day set with array expressions and upserted
into the output table.

The output table is a folder of ``batch=<id>`` parts; a user's current row is
the one of the highest batch (:func:`current_rows`).  Every few batches a
part holds a full snapshot, and readers start from the latest one, so reads
do not grow with the number of batches.  A micro-batch that is replayed
after a failure rewrites its own part, so a restart neither loses nor
double-counts rows.  For large state, run the session with the RocksDB
state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapse.functions.columns import BUCKETS, gap_bucket, share_milli
from lapse.operators.activity import CARGO_OWNER, posting_activity, select_users

# Micro-batches between full snapshots of an upserted table.
COMPACT_EVERY = 20


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def profile_from_days(days: Column | str) -> tuple[Column, Column]:
    """Buckets and last day of a user from the array of their distinct
    active days: the per-user result of the batch build, computed inside
    one row.  No days give no buckets and no last day."""
    days = F.col(days) if isinstance(days, str) else days

    def gaps(d: Column) -> Column:
        others = F.greatest(F.size(d) - 1, F.lit(0))
        return F.zip_with(
            F.slice(d, 2, others),
            F.slice(d, 1, others),
            lambda later, earlier: gap_bucket(F.datediff(later, earlier) - 1),
        )

    def shares(found: Column) -> Column:
        counts = F.transform(
            F.array(*[F.lit(b) for b in BUCKETS]),
            lambda b: F.struct(
                b.alias("bucket"),
                F.size(F.filter(found, lambda g: g == b)).cast("bigint").alias("gap_count"),
            ),
        )
        return F.transform(
            F.filter(counts, lambda e: e["gap_count"] > 0),
            lambda e: F.struct(
                e["bucket"].cast("int").alias("bucket"),
                e["gap_count"].alias("gap_count"),
                share_milli(e["gap_count"], F.size(found).cast("bigint")).alias("share_milli"),
            ),
        )

    buckets = _bind(F.array_sort(F.array_distinct(days)), lambda d: _bind(gaps(d), shares))
    return buckets, F.array_max(days)


def _latest_snapshot(spark: SparkSession, table: str, below: int | None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{table}/_snapshots")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if below is not None:
        snaps = snaps.where(F.col("batch") < below)
    return snaps.agg(F.max("batch")).first()[0]


def current_rows(
    spark: SparkSession, table: str, key: str, below: int | None = None
) -> DataFrame:
    """The current row per key of an upserted table: the latest batch's.

    Only parts from the latest snapshot on are read (older ones are pruned
    by their ``batch`` folder); ``below`` stops before that batch.
    """
    parts = spark.read.parquet(table)
    since = _latest_snapshot(spark, table, below)
    if since is not None:
        parts = parts.where(F.col("batch") >= since)
    if below is not None:
        parts = parts.where(F.col("batch") < below)
    cols = [c for c in parts.columns if c not in (key, "batch")]
    latest = F.max_by(F.struct(*cols), F.col("batch"))
    return parts.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")


def upsert_into(table: str, key: str, compact_every: int):
    """A ``foreachBatch`` sink: each micro-batch writes its changed rows to
    ``batch=<id>``; every ``compact_every`` batches that folder holds a full
    snapshot instead (earlier current rows merged with the changes), so
    readers start from it.  A replayed batch rewrites the same folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table}/batch={batch_id}"
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            batch.persist()
            older = current_rows(spark, table, key, below=batch_id)
            kept = older.join(batch.select(key), key, "left_anti")
            kept.unionByName(batch).write.mode("overwrite").parquet(path)
            batch.unpersist()
            spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").parquet(
                f"{table}/_snapshots"
            )
        else:
            batch.write.mode("overwrite").parquet(path)

    return write


def _exists(spark: SparkSession, path: str, format: str) -> bool:
    try:
        spark.read.format(format).load(path).take(1)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def start_upserts(
    changed: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start storing ``changed`` in ``table``, each micro-batch by ``sink``.

    A new checkpoint numbers its micro-batches from 0 again, so rows left by
    an earlier stream would win over newer ones; such a table is refused.
    """
    spark = changed.sparkSession
    if not _exists(spark, f"{checkpoint}/metadata", "text") and _exists(spark, table, "parquet"):
        raise ValueError(f"{table} holds another stream's rows; use its checkpoint or a new table")
    return (
        changed.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_posting_activity(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Usable postings of a folder that Parquet files land in, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return posting_activity(reader.parquet(source))


def start_stream_profiles(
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
    """Start keeping the cohort's profiles in ``table`` current from the
    postings landing in ``source``.

    ``users`` is a static table; the cohort is its users of ``user_type``.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (by default the
    query processes what is available and stops).  Progress and state live
    in ``checkpoint``: starting again continues where the last run stopped.
    Every ``compact_every`` micro-batches the table gets a full snapshot.
    """
    events = stream_posting_activity(spark, source, schema, max_files_per_trigger)
    cohort = select_users(users, user_type).distinct()
    # An inner join stays above the aggregate, so each task sends a user's
    # distinct days once, however many postings it read.
    day_sets = events.groupBy("user_id").agg(F.collect_set("day").alias("days")).join(cohort, "user_id")
    buckets, last_day = profile_from_days("days")
    changed = day_sets.select(
        "user_id", buckets.alias("buckets"), last_day.alias("last_day")
    )
    return start_upserts(changed, table, checkpoint, trigger, upsert_into(table, "user_id", compact_every))


def run_stream_profiles(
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
    """Process every posting available in ``source`` and return the current
    profiles of cohort users."""
    start_stream_profiles(
        spark,
        source,
        schema,
        users,
        table,
        checkpoint,
        user_type,
        max_files_per_trigger,
        compact_every=compact_every,
    ).awaitTermination()
    return current_rows(spark, table, "user_id")


def start_stream_last_active(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start keeping each shipper's last active day in ``table`` current.
    A late row never moves it back: the state is the running maximum."""
    events = stream_posting_activity(spark, source, schema, max_files_per_trigger)
    latest = events.groupBy("user_id").agg(F.max("day").alias("last_day"))
    return start_upserts(latest, table, checkpoint, trigger, upsert_into(table, "user_id", compact_every))


def run_stream_last_active(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process every posting available in ``source`` and return each
    shipper's current last active day."""
    start_stream_last_active(
        spark, source, schema, table, checkpoint, max_files_per_trigger, compact_every=compact_every
    ).awaitTermination()
    return current_rows(spark, table, "user_id")
