"""Column expressions of the gap model.

All of them are built-in Spark SQL expressions, so they stay inside the JVM
and whole-stage code generation.  Shares and probabilities are kept as
integer thousandths ("milli") so that sums and tier thresholds are exact;
they become doubles only on output.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the gap buckets: one bucket per day count 0 to 10, then the
# ranges 11-15, 16-30 and 31 or more.
BUCKETS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 16, 31)

# Text labels of the three range buckets in profile text.
RANGE_LABELS = {11: "[11,15]", 16: "[16,30]", 31: "[31,)"}

# Scoring defaults: silence that forces certain churn, and the tier edges in
# thousandths (tier 0 above 900, tier 1 from 800 to 900, tier 2 from 700).
DORMANCY_DAYS = 90
TIER0_ABOVE = 900
TIER1_FROM = 800
TIER2_FROM = 700


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: _dt.date | str | int) -> _dt.date:
    """A parameter date from a date, ``yyyy-MM-dd`` or ``yyyyMMdd``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def parse_day(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything that is not exactly eight digits
    forming a real calendar date gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike("^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date")
    )


def format_day(c: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text, the form used in profile and score lines."""
    return F.date_format(_col(c), "yyyyMMdd")


def gap_bucket(days: Column | str) -> Column:
    """Bucket lower bound of a day count: itself up to 10, then 11, 16 or 31.

    Negative counts (idle days of a user active on or after the run date)
    stay as they are.  NULL stays NULL; there is deliberately no
    ``otherwise``, which would put NULL gaps into the last bucket.
    """
    d = _col(days)
    return (
        F.when(d <= 10, d).when(d <= 15, 11).when(d <= 30, 16).when(d > 30, 31)
    ).cast("int")


def bucket_label(bucket: Column | str) -> Column:
    """Text label of a bucket: the number up to 10, else its range."""
    b = _col(bucket)
    expr = F.when(b <= 10, b.cast("string"))
    for lower, label in RANGE_LABELS.items():
        expr = expr.when(b == lower, F.lit(label))
    return expr


def idle_label(days: Column | str) -> Column:
    """Label of the bucket a day count falls in (``-1`` for -1)."""
    return bucket_label(gap_bucket(days))


def idle_days(last_day: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Silent days since the last active day: active the day before ``as_of``
    gives 0, active on ``as_of`` gives -1."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    return (F.datediff(ref, _col(last_day)) - 1).cast("int")


def share_milli(count: Column | str, total: Column | str) -> Column:
    """``1000 * count / total`` rounded half up, in exact integer arithmetic.

    NULL when the total is not positive.
    """
    c = _col(count).cast("long")
    t = _col(total).cast("long")
    return F.when(
        t > 0, F.call_function("div", c * 2000 + t, t * 2).cast("int")
    )


def share_milli_float32(count: Column | str, total: Column | str) -> Column:
    """The share as a 32-bit float quotient, widened to double and rounded
    half up to three decimals, in thousandths.

    This reproduces outputs computed in single precision: 7/80 gives 87
    where exact rounding gives 88.
    """
    c = _col(count).cast("double")
    t = _col(total).cast("double")
    ratio = (c / t).cast("float").cast("double")
    return F.when(t > 0, F.round(F.round(ratio, 3) * 1000).cast("int"))


def _tail(buckets: Column, keep) -> Column:
    kept = F.filter(buckets, keep)
    total = F.aggregate(
        kept, F.lit(0), lambda acc, e: acc + F.coalesce(e["share_milli"], F.lit(0))
    )
    return F.when(F.size(buckets) > 0, total).cast("int")


def tail_milli(buckets: Column | str, idle: Column | str) -> Column:
    """Sum of stored shares (NULL as 0) of buckets at or above the bucket of
    ``idle`` days, compared as numbers.  NULL for a NULL or empty list."""
    ib = gap_bucket(idle)
    return _tail(_col(buckets), lambda e: e["bucket"] >= ib)


def tail_milli_by_label(buckets: Column | str, idle: Column | str) -> Column:
    """As :func:`tail_milli`, but choosing buckets by comparing label text in
    code-point order, so idle 2-9 leaves out bucket 10 and idle 10 takes in
    buckets 2-9."""
    il = idle_label(idle)
    return _tail(_col(buckets), lambda e: bucket_label(e["bucket"]) >= il)


def churn_probability(tail: Column | str) -> Column:
    """One minus the tail, in thousandths; not clamped."""
    return (F.lit(1000) - _col(tail)).cast("int")


def dormancy_override(
    probability: Column | str,
    tail: Column | str,
    idle: Column | str,
    days: int = DORMANCY_DAYS,
) -> Column:
    """Certain churn (1000) when the whole tail lies at or beyond the
    silence and the silence is at least ``days`` long."""
    p = _col(probability)
    return (
        F.when((_col(tail) == 1000) & (_col(idle) >= days), F.lit(1000))
        .otherwise(p)
        .cast("int")
    )


def risk_tier(probability: Column | str, legacy: bool = False) -> Column:
    """Action tier from a probability in thousandths: 0 above 900, 1 from 800
    to 900, 2 from 700 to under 800, else NULL.

    ``legacy`` needs strictly more than 700 for tier 2, as a single-precision
    comparison with 0.7 does.
    """
    p = _col(probability)
    tier2 = p > TIER2_FROM if legacy else p >= TIER2_FROM
    return (
        F.when(p > TIER0_ABOVE, 0).when(p >= TIER1_FROM, 1).when(tier2, 2)
    ).cast("int")


def milli_to_double(milli: Column | str) -> Column:
    """Thousandths to a double (700 gives 0.7)."""
    return _col(milli).cast("double") / F.lit(1000.0)


def decimal_text(milli: Column | str) -> Column:
    """Thousandths as the shortest decimal text with at least one fractional
    digit: 1000 gives ``1.0``, 750 gives ``0.75``, -5 gives ``-0.005``."""
    fixed = (_col(milli).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(23,3)")
    trimmed = F.regexp_replace(fixed.cast("string"), "0+$", "")
    return F.regexp_replace(trimmed, "\\.$", ".0")


def share_text(milli: Column | str) -> Column:
    """Thousandths as a share with exactly three decimals (NULL as 0.000)."""
    m = F.coalesce(_col(milli), F.lit(0))
    return (m.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(23,3)").cast("string")
