"""Scoring: compare each user's current silence with their own past gaps.

All of it is one projection over profile records (plus a filter for the
at-risk users), so scoring never shuffles: it runs in the same tasks that
read the profiles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import (
    BUCKETS,
    DORMANCY_DAYS,
    as_date,
    churn_probability,
    dormancy_override,
    idle_days,
    milli_to_double,
    risk_tier,
    tail_milli,
    tail_milli_by_label,
)


def tail_share(
    profiles: DataFrame,
    as_of,
    legacy: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Idle days and the stored share (thousandths) of past gaps at least as
    long as the current silence, per profile record.

    ``as_of`` is a date or a date column; ``keep`` names extra columns to
    carry along.  ``legacy`` picks the buckets by comparing label text.
    """
    idle = idle_days("last_day", as_of)
    tail = tail_milli_by_label if legacy else tail_milli
    return profiles.select(
        *keep,
        "user_id",
        "last_day",
        idle.alias("idle_days"),
        tail("buckets", idle).alias("tail_milli"),
    )


def score_records(
    profiles: DataFrame,
    as_of,
    legacy: bool = False,
    dormancy_days: int = DORMANCY_DAYS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every profile record with its idle days, tail, probability and tier.

    The probability is one minus the tail, forced to 1 when the whole tail
    lies at or beyond a silence of at least ``dormancy_days``.  NULL or
    empty profiles get NULL probability and tier.  ``probability_milli``
    keeps the exact thousandths.
    """
    scored = tail_share(profiles, as_of, legacy, keep).withColumn(
        "probability_milli",
        dormancy_override(
            churn_probability("tail_milli"), "tail_milli", "idle_days", dormancy_days
        ),
    )
    return scored.select(
        *keep,
        "user_id",
        "last_day",
        "idle_days",
        "tail_milli",
        "probability_milli",
        milli_to_double("probability_milli").alias("probability"),
        risk_tier("probability_milli", legacy=legacy).alias("tier"),
    )


SCORE_COLUMNS = ["user_id", "last_day", "idle_days", "probability", "tier"]


def at_risk(scores: DataFrame) -> DataFrame:
    """Only the users who received a tier."""
    return scores.where(F.col("tier").isNotNull())


def score_series(
    profiles: DataFrame,
    first: _dt.date | str,
    last: _dt.date | str,
    legacy: bool = False,
) -> DataFrame:
    """At-risk scores of every record for each run date from ``first`` to
    ``last`` inclusive.

    The dates are generated per record (``sequence`` and ``explode``), not by
    a join, so the work stays in the tasks that read the profiles.
    """
    lo, hi = as_date(first), as_date(last)
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    dated = profiles.select(
        "user_id", "buckets", "last_day", F.explode(days).alias("as_of")
    )
    return at_risk(score_records(dated, F.col("as_of"), legacy, keep=("as_of",)))


def risk_dates(profiles: DataFrame, dormancy_days: int = DORMANCY_DAYS) -> DataFrame:
    """The dates from which each user is at risk if they stay silent.

    ``tier2_from``, ``tier1_from`` and ``tier0_from`` are the first dates, from
    the last active day on, with that tier or a more urgent one; NULL if no
    silence is long enough.  Profiles without gaps have no row.

    The probability changes only where a silence enters another bucket or
    reaches ``dormancy_days``, so those few silences are all that is scored.
    """

    def scored(idle):
        tail = tail_milli("buckets", idle)
        probability = dormancy_override(churn_probability(tail), tail, idle, dormancy_days)
        return F.struct(idle.alias("idle"), risk_tier(probability).alias("tier"))

    silences = F.array(*[F.lit(n) for n in sorted({-1, *BUCKETS, dormancy_days})])

    def start(tier: int):
        reached = F.filter("_steps", lambda s: s["tier"] <= tier)
        return F.date_add("last_day", F.get(reached, 0)["idle"] + 1).alias(f"tier{tier}_from")

    steps = profiles.where(F.size("buckets") > 0).withColumn("_steps", F.transform(silences, scored))
    return steps.select("user_id", "last_day", start(2), start(1), start(0))
