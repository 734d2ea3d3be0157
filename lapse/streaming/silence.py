"""Raise one alert for each long silence of a user, from a stream of postings.

The stream's clock is the posting feed's own date, ``dt``: its days arrive in
ascending order, the rows of one day in any order and any number of
micro-batches.  A day is over as soon as a row of a later day arrives.  A feed
that ends, or pauses, can close its last day by sending a row without a user,
dated one day later.

A silence is what is left when a session ends: postings keep a session open
until the alert for the latest active day is due, and the stream's clock closes
it.  So an alert needs no new posting of that user, and state holds one row for
each user whose alert is still to come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapse.functions.columns import parse_day
from lapse.operators.activity import CARGO_OWNER, in_cohort, select_users
from lapse.streaming.profiles import start_upserts

ALERT_SCHEMA = "user_id string, last_day date, alert_date date"
DAY_SECONDS = 86_400


def silence_alerts(posts: DataFrame, users: DataFrame, silent_days: int = 90, user_type: str = CARGO_OWNER) -> DataFrame:
    """Alerts of a stream of postings: ``user_id``, ``last_day``, ``alert_date``.

    An alert is due on the first day by whose end the user has been silent for
    ``silent_days`` full days, judged from the postings that had arrived.
    Each known last day brings one alert at most.  A late posting does not
    withdraw an alert; if it moves the last day, a new silence starts there.
    Postings without a user or a real day only move the clock.

    A posting that lands when its own alert is already due brings a row even if
    a later day of the user was known and alerted before.
    :func:`start_silence_alerts` leaves such rows out.
    """
    landed = F.unix_date(parse_day(F.col("dt").cast("string"))).cast("long")
    # No row is dropped before the clock is set, so every row of the feed moves it.
    timed = posts.select(
        F.coalesce("shipper_id", F.lit("")).alias("user_id"),
        F.when(F.col("shipper_id").isNotNull(), parse_day("day")).alias("last_day"),
        F.timestamp_seconds(landed * DAY_SECONDS).alias("clock"),
    ).withWatermark("clock", "0 seconds")
    # One row per user and feed day, combined within each task first: one busy user's postings never meet in one task.
    days = timed.groupBy(F.window("clock", "1 day"), "user_id").agg(F.max("last_day").alias("last_day"))
    watched = in_cohort(days.where(F.col("last_day").isNotNull()), select_users(users, user_type))

    landed_on = F.unix_seconds("window.start") / DAY_SECONDS
    wait = F.greatest(F.unix_date("last_day") + silent_days + 1 - landed_on, F.lit(0)).cast("int")
    # From the last microsecond of the feed day to the end of the day on which the alert is due.
    until_due = F.make_interval(hours=wait * 24, secs=F.lit(0.000001))
    open_until = watched.select("user_id", "last_day", F.window_time("window").alias("day_end"), until_due.alias("wait"))
    silences = open_until.groupBy("user_id", F.session_window("day_end", F.col("wait"))).agg(
        F.max("last_day").alias("last_day")
    )
    due = F.date_from_unix_date((F.unix_seconds("session_window.end") / DAY_SECONDS - 1).cast("int"))
    return silences.select("user_id", "last_day", due.alias("alert_date"))


def _append_new(table: str, silent_days: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink: each micro-batch's alerts go to ``batch=<id>``,
    except those for a day that was not the user's latest known one."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        overdue = F.date_diff("alert_date", "last_day") > silent_days + 1
        alerts = batch
        # Only alerts that were due before their posting landed can be outdated.
        if batch.where(overdue).count():
            earlier = batch
            if batch_id > 0:
                earlier = batch.unionByName(_alerts(batch.sparkSession, table, below=batch_id))
            known = earlier.toDF("_user", "_last", "_on")
            outdated = (
                (F.col("user_id") == F.col("_user"))
                & (F.col("_on") < F.col("alert_date"))
                & (F.col("_last") >= F.col("last_day"))
            )
            alerts = batch.where(~overdue).unionByName(batch.where(overdue).join(known, outdated, "left_anti"))
        alerts.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        batch.unpersist()

    return append


def _alerts(spark: SparkSession, table: str, below: int | None = None) -> DataFrame:
    rows = spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(table)
    return (rows if below is None else rows.where(F.col("batch") < below)).drop("batch")


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    users: DataFrame,
    table: str,
    checkpoint: str,
    silent_days: int = 90,
    user_type: str = CARGO_OWNER,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start appending alerts to ``table`` from the postings landing in ``source``.

    Files must land in the order of their days.  Progress and open sessions
    live in ``checkpoint``, and a micro-batch that is run again replaces its own
    part of the table, so a restart neither loses nor repeats alerts.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = silence_alerts(reader.parquet(source), users, silent_days, user_type)
    return start_upserts(alerts, table, checkpoint, trigger, _append_new(table, silent_days), "append")


def run_silence_alerts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    users: DataFrame,
    table: str,
    checkpoint: str,
    silent_days: int = 90,
    user_type: str = CARGO_OWNER,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every posting available in ``source`` and return all alerts so far."""
    start_silence_alerts(
        spark, source, schema, users, table, checkpoint, silent_days, user_type, max_files_per_trigger
    ).awaitTermination()
    return _alerts(spark, table)
