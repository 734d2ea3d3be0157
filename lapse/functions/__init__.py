"""Column expressions: day parsing, gap buckets, shares and the scoring model."""

from lapse.functions.columns import (
    BUCKETS,
    as_date,
    bucket_label,
    churn_probability,
    decimal_text,
    dormancy_override,
    format_day,
    gap_bucket,
    idle_days,
    idle_label,
    milli_to_double,
    parse_day,
    risk_tier,
    share_milli,
    share_milli_float32,
    share_text,
    tail_milli,
    tail_milli_by_label,
)

__all__ = [
    "BUCKETS",
    "as_date",
    "bucket_label",
    "churn_probability",
    "decimal_text",
    "dormancy_override",
    "format_day",
    "gap_bucket",
    "idle_days",
    "idle_label",
    "milli_to_double",
    "parse_day",
    "risk_tier",
    "share_milli",
    "share_milli_float32",
    "share_text",
    "tail_milli",
    "tail_milli_by_label",
]
