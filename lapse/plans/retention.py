"""How long users stay silent, how many stay, and who will come back.

All reports take distinct active days ``(user_id, day)`` or the profiles built
from them, so repeated events change nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import as_date


def silences(days: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Every silence as ``(user_id, silent_days, finished)``.

    The last one of each user is still going on at ``as_of``; it is left out for
    users who are active on that day.
    """
    after = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    until = F.coalesce("after", F.lit(as_date(as_of)))
    return (
        days.withColumn("after", after)
        .select("user_id", (F.datediff(until, "day") - 1).alias("silent_days"), F.col("after").isNotNull().alias("finished"))
        .where("silent_days >= 0")
    )


def return_curves(silent: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The chance that a silence outlasts any number of days, by ``group``.

    ``groups`` gives each ``user_id`` its group; null is a group of its own.  A
    row for each length at which a silence finished: ``silences`` as long or
    longer, those that ``returned`` then, and ``still_silent``, the product-limit estimate, which
    lets unfinished silences count for as long as they were watched.  Silences
    are counted by group and length before any group is gathered.
    """
    counts = (
        silent.join(groups, "user_id", "left")
        .groupBy(group, "silent_days")
        .agg(F.count("*").alias("ended"), F.count_if("finished").alias("returned"))
    )
    by_length = Window.partitionBy(group).orderBy("silent_days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stays = F.product(1 - F.col("returned") / F.col("silences"))
    return (
        counts.withColumn("silences", F.sum("ended").over(longer))
        .where("returned > 0")
        .withColumn("still_silent", stays.over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select(group, "silent_days", "silences", "returned", "still_silent")
    )


def cohort_retention(days: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """How many users of each month's newcomers were active in each later month.

    One row for each month with newcomers and each number of months after it up to that of
    ``as_of``, also where nobody was active.
    """
    months = days.select("user_id", F.trunc("day", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = lambda end: F.months_between(end, "cohort_month").cast("int")
    counts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", later("month").alias("months_after"))
        .agg(F.count("*").alias("active"))
    )
    end = F.trunc(F.lit(as_date(as_of)), "month")
    grid = counts.where("months_after = 0").select(
        "cohort_month", F.col("active").alias("owners"), F.explode(F.sequence(F.lit(0), later(end))).alias("months_after")
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort_month", "months_after"], "left").select(
        "cohort_month", "months_after", "owners", active.alias("active"), (active / F.col("owners")).alias("retention")
    )


def churn_report(banded: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Users by run date, ``group`` and risk band, with every subtotal.

    ``banded`` has ``as_of``, ``user_id`` and ``band``.  A totalled column is
    null; ``all_groups`` tells a total over groups from users whose group is null.
    All subtotals come from one pass, and a user counts once in each.
    """
    rows = banded.join(groups, "user_id", "left")
    return (
        rows.cube("as_of", group, "band")
        .agg(F.grouping(group).alias("total"), F.count_distinct("user_id").alias("users"))
        .select("as_of", group, (F.col("total") == 1).alias("all_groups"), "band", "users")
    )


#: Lengths of a silence that are told apart when returns are learnt.
IDLE_EDGES = (0, 1, 2, 3, 5, 8, 12, 18, 25, 35, 50, 70, 90, 120, 180, 270)


def _situation() -> list[Column]:
    """What a forecast looks at: the current silence, how unusual it is for the
    user, and how much is known of them."""
    idle = sum((F.col("idle_days") >= edge).cast("int") for edge in IDLE_EDGES)
    unusual = F.coalesce(F.floor(F.col("probability") * 5).cast("int"), F.lit(-1))
    return [idle.alias("idle"), unusual.alias("unusual")]


def return_forecast(scores: DataFrame, as_of: _dt.date | str, days: int = 90, weight: float = 5.0) -> DataFrame:
    """The chance that each user is active again within ``days`` of ``as_of``.

    ``scores`` has a row for each user and run date ``as_of``, with
    ``idle_days``, ``probability`` and ``next_day``, the first active day after
    it.  Earlier run dates whose ``days`` were over by ``as_of`` teach how many
    users in a like situation came back.  Situations seen seldom lean on all users with
    as long a silence, as if ``weight`` of those had been seen.
    """
    now = F.lit(as_date(as_of))
    back = F.coalesce(F.col("next_day") <= F.date_add("as_of", days), F.lit(False))
    seen = scores.select("as_of", "user_id", "last_day", back.alias("returned"), *_situation())
    past = seen.where(F.date_add("as_of", days) <= now)
    cells = past.groupBy("idle", "unusual").agg(F.count("*").alias("n"), F.count_if("returned").alias("came"))
    # A few hundred cells at most, whatever the number of users.
    alike = Window.partitionBy("idle")
    usual = (F.sum("came").over(alike) + 0.5) / (F.sum("n").over(alike) + 1)
    cells = cells.withColumn("usual", usual)
    by_idle = cells.groupBy("idle").agg(F.first("usual").alias("usual"))
    learnt = cells.select("idle", "unusual", ((F.col("came") + weight * F.col("usual")) / (F.col("n") + weight)).alias("own"))
    return (
        seen.where(F.col("as_of") == now)
        .join(F.broadcast(learnt), ["idle", "unusual"], "left")
        .join(F.broadcast(by_idle), "idle", "left")
        .select("user_id", "last_day", F.coalesce("own", "usual", F.lit(0.5)).alias("return_probability"), "returned")
    )
