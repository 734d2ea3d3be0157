"""Text form of gap profiles and scores.

A profile line is ``user_id#entries#last_day``: entries are tab-separated
``(label,count,share)`` triples, written in label-string order with shares
of exactly three decimals; the day is ``yyyyMMdd``.  A score line is
``user_id#last_day#idle_days#probability#tier``.  Parsing and formatting are
column expressions over a ``line`` column, so import and export run as
ordinary narrow Spark stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import (
    bucket_label,
    decimal_text,
    format_day,
    parse_day,
    share_text,
)
from lapse.sources.feed import field, read_lines, split_fields
from lapse.sources.storage import replace_table

BUCKET_TYPE = "array<struct<bucket:int,gap_count:bigint,share_milli:int>>"

# One entry: a label (0 to 10 or one of the three ranges), a count and a share.
LABEL_PATTERN = r"^\(([0-9]|10|\[11,15\]|\[16,30\]|\[31,\)),"
# What the import can read: any whole number and any plain decimal.
READABLE_PATTERN = LABEL_PATTERN + r"([0-9]+),([0-9]+)(?:\.([0-9]+))?\)\z"
# What a sound entry holds: a positive count and a share between 0 and 1.
ENTRY_PATTERN = LABEL_PATTERN + r"(0*[1-9][0-9]{0,17}),([01](?:\.[0-9]{1,17})?)\)\z"


def _pieces(entries: Column) -> Column:
    return F.filter(F.split(entries, "\t", -1), lambda p: p != "")


def _label_bucket(label: Column) -> Column:
    return (
        F.when(label.startswith("["), F.regexp_extract(label, r"^\[([0-9]+),", 1))
        .otherwise(label)
        .cast("int")
    )


def _readable_part(piece: Column, group: int) -> Column:
    return F.regexp_extract(piece, READABLE_PATTERN, group)


def _share_milli(piece: Column) -> Column:
    """The share in thousandths, half up, from its digits; NULL if too large."""
    digits = F.rpad(_readable_part(piece, 4), 4, "0")
    up = (F.substring(digits, 4, 1) >= "5").cast("int")
    text = F.concat(_readable_part(piece, 3), F.substring(digits, 1, 3))
    return (text.try_cast("decimal(38,0)") + up).try_cast("int")


def _entry(piece: Column) -> Column:
    share = F.concat(_readable_part(piece, 3), F.lit("."), _readable_part(piece, 4), F.lit("0"))
    return F.struct(
        _label_bucket(_readable_part(piece, 1)).alias("bucket"),
        _readable_part(piece, 2).try_cast("bigint").alias("gap_count"),
        _share_milli(piece).alias("share_milli"),
        share.try_cast("decimal(24,17)").alias("share"),
    )


def _readable(line: Column | str, sep: str) -> Column:
    """Whether a line is one profile record whose values fit their columns."""
    parts = split_fields(line, sep)
    unreadable = F.exists(
        _pieces(field(parts, 1)),
        lambda p: ~p.rlike(READABLE_PATTERN)
        | _readable_part(p, 2).try_cast("bigint").isNull()
        | _share_milli(p).isNull(),
    )
    return (
        (F.size(parts) == 3)
        & (field(parts, 0) != "")
        & parse_day(field(parts, 2)).isNotNull()
        & ~unreadable
    )


def profile_line_reason(line: Column | str, sep: str = "#") -> Column:
    """Why a profile line is not sound, or NULL if it is.

    The first that applies of ``blank``, ``fields`` (not exactly three
    fields, or no id), ``bad_day`` and ``bad_entry``.  Shares that disagree
    with their counts are not a reason.  Entries with a zero count or a share
    above 1 are reported as ``bad_entry``, and imported all the same.
    """
    c = F.col(line) if isinstance(line, str) else line
    parts = split_fields(c, sep)
    bad_entry = F.exists(
        _pieces(field(parts, 1)),
        lambda p: ~p.rlike(ENTRY_PATTERN)
        | (F.regexp_extract(p, ENTRY_PATTERN, 3).cast("decimal(20,17)") > 1),
    )
    return (
        F.when(c.rlike("^\\s*$"), F.lit("blank"))
        .when((F.size(parts) != 3) | (field(parts, 0) == ""), F.lit("fields"))
        .when(parse_day(field(parts, 2)).isNull(), F.lit("bad_day"))
        .when(bad_entry, F.lit("bad_entry"))
    )


def parse_profile_lines(
    lines: DataFrame, sep: str = "#", with_shares: bool = False
) -> DataFrame:
    """Readable profile lines as typed records, duplicates kept.

    A zero count or a share above 1 never costs a record.  Stored shares are kept as they are (in thousandths, half up), even where
    they disagree with the counts.  Buckets are sorted ascending; a line
    with no entries gives an empty list.  ``with_shares`` adds ``shares``,
    the stored shares as exact decimals.
    """
    parts = split_fields("line", sep)
    entries = F.array_sort(F.transform(_pieces(field(parts, 1)), _entry))
    out = lines.where(_readable("line", sep)).select(
        field(parts, 0).alias("user_id"),
        entries.alias("_entries"),
        parse_day(field(parts, 2)).alias("last_day"),
    )
    cols = [
        "user_id",
        F.transform(
            "_entries",
            lambda e: F.struct(e["bucket"], e["gap_count"], e["share_milli"]),
        ).alias("buckets"),
        "last_day",
    ]
    if with_shares:
        cols.append(F.transform("_entries", lambda e: e["share"]).alias("shares"))
    return out.select(*cols)


def profile_line_rejects(lines: DataFrame, sep: str = "#") -> DataFrame:
    """Profile lines that are not sound, one row per occurrence, with the
    reason."""
    cols = [c for c in lines.columns if c != "line"]
    return lines.select(
        "line", *cols, profile_line_reason("line", sep).alias("reason")
    ).where(F.col("reason").isNotNull())


def read_profiles(
    spark: SparkSession, path: str | Sequence[str], sep: str = "#"
) -> DataFrame:
    """Import a folder of profile text as typed profile records."""
    return parse_profile_lines(read_lines(spark, path), sep)


def profile_line(
    user_id: Column | str = "user_id",
    buckets: Column | str = "buckets",
    last_day: Column | str = "last_day",
    sep: str = "#",
) -> Column:
    """The text line of a profile record.

    Entries are ordered by label text (``0, 1, 10, 2, ..., 9, [11,15],
    [16,30], [31,)``); a NULL share is written as ``0.000``; a NULL or empty
    list gives an empty entries field.
    """
    b = F.col(buckets) if isinstance(buckets, str) else buckets
    labelled = F.transform(
        b,
        lambda e: F.struct(
            bucket_label(e["bucket"]).alias("label"),
            F.concat(
                F.lit("("),
                bucket_label(e["bucket"]),
                F.lit(","),
                F.coalesce(e["gap_count"], F.lit(0)).cast("string"),
                F.lit(","),
                share_text(e["share_milli"]),
                F.lit(")"),
            ).alias("text"),
        ),
    )
    entries = F.array_join(
        F.transform(F.array_sort(labelled), lambda e: e["text"]), "\t"
    )
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.concat_ws(
        sep, uid.cast("string"), F.coalesce(entries, F.lit("")), format_day(last_day)
    )


def profile_lines(profiles: DataFrame, sep: str = "#") -> DataFrame:
    """Profiles as a single ``line`` column."""
    return profiles.select(profile_line(sep=sep).alias("line"))


def write_profiles(profiles: DataFrame, path: str, sep: str = "#", inputs: Sequence[str] = ()) -> None:
    """Export profiles as text, replacing the folder's earlier contents."""
    replace_table(profile_lines(profiles, sep), path, format="text", inputs=inputs)


def score_line(sep: str = "#") -> Column:
    """The text line of a score row; the probability is the shortest decimal
    with at least one fractional digit (``1.0``, ``0.75``)."""
    milli = F.round(F.col("probability") * 1000).cast("int")
    return F.concat_ws(
        sep,
        F.col("user_id").cast("string"),
        format_day("last_day"),
        F.col("idle_days").cast("string"),
        decimal_text(milli),
        F.col("tier").cast("string"),
    )


def score_lines(scores: DataFrame, sep: str = "#") -> DataFrame:
    """Scores as a single ``line`` column."""
    return scores.select(score_line(sep).alias("line"))


def write_scores(scores: DataFrame, path: str, sep: str = "#", inputs: Sequence[str] = ()) -> None:
    """Export score rows as text, replacing the folder's earlier contents."""
    replace_table(score_lines(scores, sep), path, format="text", inputs=inputs)
