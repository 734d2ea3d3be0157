"""How many different users were active in any period, from daily summaries.

A summary is a distinct-count sketch.  Sketches of any days combine into one
for all of them, so a new period never reads the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: 2 to this power registers give a standard error under 1 %.
REGISTERS = 14


def daily_summaries(activity: DataFrame) -> DataFrame:
    """One row per ``day`` with the sketch ``users`` of who was active."""
    return activity.groupBy("day").agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users"))


def active_users(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """Estimated active users in the ``n`` days up to each day, as ``active_n``.

    Works on one small row per calendar day, however many events there were.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    recent = lambda n: Window.orderBy("number").rangeBetween(1 - n, 0)
    estimate = lambda n: F.hll_sketch_estimate(F.hll_union_agg("users").over(recent(n))).cast("double")
    return summaries.withColumn("number", number).select("day", *[estimate(n).alias(f"active_{n}") for n in periods])
