"""Acting on the scores: daily alerts and the list of users to win back."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.scoring import SCORE_COLUMNS, at_risk
from lapse.sources.storage import replace_table, write_and_reload

#: One silence of a user: it ends when the user posts again.
SILENCE = ["user_id", "last_day"]


def run_alerts(
    spark: SparkSession,
    scores: DataFrame,
    churned: DataFrame | None,
    alerts_out: str,
    churned_out: str,
    inputs: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Report the users who have become at risk since the last run.

    ``scores`` holds every profiled user's score on the run date.  ``churned``
    is the list that the run before wrote, None for the first run.  Users on
    it are not reported again until they have posted and fallen silent anew.

    Writes the alerts and the list for the next run, and returns both as
    written.  The earlier list is only read, so a repeated run replaces its own
    outputs and nothing else.
    """
    fresh = at_risk(scores)
    if churned is not None:
        fresh = fresh.join(churned, SILENCE, "left_anti")
    alerts = write_and_reload(spark, fresh.select(*SCORE_COLUMNS), alerts_out, inputs=inputs)
    listed = alerts.select(*SILENCE)
    if churned is not None:
        still_silent = churned.join(scores, SILENCE, "left_semi")
        listed = listed.unionByName(still_silent.select(*SILENCE))
    return alerts, write_and_reload(spark, listed, churned_out, inputs=inputs)


def run_alert_series(
    spark: SparkSession, scores: DataFrame, dates: Sequence[_dt.date], out_root: str
) -> DataFrame:
    """The alert runs of consecutive ``dates``, each with the list of the run
    before it.  ``scores`` has a column ``as_of`` besides those of a score.

    Writes ``<out_root>/alerts/<date>`` and ``<out_root>/churned/<date>``, and
    returns all alerts with their ``as_of``.
    """
    stored = f"{out_root}/scores"
    scores = scores.select("as_of", *SCORE_COLUMNS)
    replace_table(scores, stored, partition_by=["as_of"])
    daily = spark.read.schema(scores.schema).parquet(stored)
    churned, found = None, []
    for date in dates:
        alerts, churned = run_alerts(
            spark,
            daily.where(F.col("as_of") == F.lit(date)),
            churned,
            f"{out_root}/alerts/{date}",
            f"{out_root}/churned/{date}",
        )
        found.append(alerts.select(F.lit(date).alias("as_of"), "*"))
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first


def winback_list(scores: DataFrame, contacts: DataFrame, posts: DataFrame) -> DataFrame:
    """At-risk users with their contact details and what they were worth.

    ``contacts`` may hold several versions of a user, and ``posts`` of a
    posting; the one with the latest ``updated_at`` counts.  Of the postings
    only completed ones do; a missing price adds nothing.
    """
    details = ["nickname", "city", "phone_masked"]
    latest = lambda *columns: F.max_by(F.struct(*columns), "updated_at").alias("now")
    contact = contacts.groupBy("user_id").agg(latest(*details)).select("user_id", "now.*")
    worth = (
        posts.groupBy("post_id")
        .agg(latest("shipper_id", "status", "price_yuan"))
        .where("now.status = 'completed'")
        .groupBy(F.col("now.shipper_id").alias("user_id"))
        .agg(
            F.count("*").alias("completed_posts"),
            F.sum(F.coalesce("now.price_yuan", F.lit(0.0))).alias("completed_value"),
        )
    )
    return (
        at_risk(scores)
        .join(contact, "user_id", "left")
        .join(worth, "user_id", "left")
        .select(
            "user_id",
            "tier",
            "probability",
            "last_day",
            *details,
            F.coalesce("completed_posts", F.lit(0)).alias("completed_posts"),
            F.coalesce("completed_value", F.lit(0.0)).alias("completed_value"),
        )
    )
