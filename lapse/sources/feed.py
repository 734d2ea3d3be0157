"""Delimited text feeds: cargo postings and users.

Lines are split on a literal separator with no quoting and no trimming, the
way the upstream systems write them.  Only the fields the jobs use are
projected; a line that cannot be used is skipped by the readers and
reported, with its reason, by :func:`activity_line_rejects`.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import as_date, parse_day

# Positions (zero-based) of the fields the jobs read.  A posting line has at
# least 14 fields: 3 is the posting user, 13 the activity day yyyyMMdd.  A
# user line has 50 fields: 0 is the user id, 4 the user type.
POST_USER_FIELD = 3
POST_DAY_FIELD = 13
POST_MIN_FIELDS = 14
USER_ID_FIELD = 0
USER_TYPE_FIELD = 4


def literal_pattern(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally (``split`` takes
    a pattern)."""
    if "\\E" in sep:
        return re.escape(sep)
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str = "#", limit: int = -1) -> Column:
    """The fields of a line, trailing empty ones included.  With a ``limit``
    the last of that many holds the unsplit rest of the line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, literal_pattern(sep), limit)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (zero-based), NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(pos + 1))


def read_lines(spark: SparkSession, path: str | Sequence[str], base_path: str | None = None) -> DataFrame:
    """Text lines split on ``\\n`` only, so a carriage return stays part of
    its line.  Folders named ``key=value`` become partition columns."""
    reader = spark.read.option("lineSep", "\n")
    if base_path:
        reader = reader.option("basePath", base_path)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.text(paths).withColumnRenamed("value", "line")


def _blank(line: Column) -> Column:
    return line.rlike("^\\s*$")


def _with_activity_fields(
    lines: DataFrame, sep: str, user_field: int, day_field: int, min_fields: int
) -> DataFrame:
    """``lines`` with the fields that postings need as ``_fields``, and
    ``_reason``, why a line is unusable (NULL if it is usable).

    The first reason that applies of ``blank``, ``short`` (too few fields),
    ``no_user`` (empty user field) and ``bad_day`` (day not a real
    ``yyyyMMdd`` date; a trailing carriage return makes it bad).

    Each line is split once, and only as far as needed: the optimizer copies
    a projected column into every filter on it, but not a generated one.
    """
    needed = max(user_field + 1, day_field + 1, min_fields)
    split = F.explode(F.array(split_fields("line", sep, needed + 1)))
    fields = F.col("_fields")
    reason = (
        F.when(_blank(F.col("line")), F.lit("blank"))
        .when(F.size(fields) < min_fields, F.lit("short"))
        .when(field(fields, user_field) == "", F.lit("no_user"))
        .when(parse_day(field(fields, day_field)).isNull(), F.lit("bad_day"))
    )
    return lines.select("*", split.alias("_fields")).withColumn("_reason", reason)


def parse_activity_lines(
    lines: DataFrame,
    sep: str = "#",
    user_field: int = POST_USER_FIELD,
    day_field: int = POST_DAY_FIELD,
    min_fields: int = POST_MIN_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Usable posting lines as ``(user_id, day)`` rows, duplicates kept.

    ``lines`` has a ``line`` column; columns named in ``keep`` (such as the
    partition column ``dt``) are carried along.
    """
    parsed = _with_activity_fields(lines, sep, user_field, day_field, min_fields)
    return parsed.where(F.col("_reason").isNull()).select(
        field(F.col("_fields"), user_field).alias("user_id"),
        parse_day(field(F.col("_fields"), day_field)).alias("day"),
        *keep,
    )


def activity_line_rejects(
    lines: DataFrame,
    sep: str = "#",
    user_field: int = POST_USER_FIELD,
    day_field: int = POST_DAY_FIELD,
    min_fields: int = POST_MIN_FIELDS,
) -> DataFrame:
    """Posting lines the build cannot use, one row per occurrence, with the
    reason.  Together with :func:`parse_activity_lines` it accounts for
    every line."""
    parsed = _with_activity_fields(lines, sep, user_field, day_field, min_fields)
    cols = [c for c in lines.columns if c != "line"]
    return parsed.where(F.col("_reason").isNotNull()).select(
        "line", *cols, F.col("_reason").alias("reason")
    )


def read_activity(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "#",
    user_field: int = POST_USER_FIELD,
    day_field: int = POST_DAY_FIELD,
) -> DataFrame:
    """Scan a delimited posting feed into ``(user_id, day)`` activity rows."""
    return parse_activity_lines(read_lines(spark, path), sep, user_field, day_field)


def partition_value(day: _dt.date | str | int) -> int:
    """A day as the integer ``yyyyMMdd`` of its daily partition folder."""
    return int(as_date(day).strftime("%Y%m%d"))


def read_activity_partitions(
    spark: SparkSession,
    root: str,
    start: _dt.date | str | int,
    end: _dt.date | str | int,
    sep: str = "#",
    partition_column: str = "dt",
) -> DataFrame:
    """Activity of the daily ``dt=yyyyMMdd`` folders in ``(start, end]``.

    Folders are selected by their name, not by the day inside a row, so a
    late row is found in the folder it landed in.  The range filter is on the
    partition column only, so Spark prunes the other folders before listing
    their files; missing days are simply absent.
    """
    lo, hi = partition_value(start), partition_value(end)
    lines = read_lines(spark, root).where(
        (F.col(partition_column) > lo) & (F.col(partition_column) <= hi)
    )
    return parse_activity_lines(lines, sep, keep=[partition_column])


def union_sources(
    spark: SparkSession, paths: Sequence[str], base_path: str | None = None
) -> DataFrame:
    """Raw lines of several folders as one table, duplicates and blank lines
    kept.  With ``base_path``, the ``key=value`` folder names below it become
    columns."""
    return read_lines(spark, list(paths), base_path=base_path)


def parse_user_lines(
    lines: DataFrame,
    sep: str = "#",
    id_field: int = USER_ID_FIELD,
    type_field: int = USER_TYPE_FIELD,
) -> DataFrame:
    """User lines as ``(user_id, user_type)``, exactly as written.

    Lines with too few fields (blank ones included) are skipped; ``NULL`` and
    empty fields stay strings.
    """
    fields = split_fields("line", sep)
    needed = max(id_field, type_field) + 1
    return lines.where(
        (F.col("line") != "") & (F.size(fields) >= needed)
    ).select(
        field(fields, id_field).alias("user_id"),
        field(fields, type_field).alias("user_type"),
    )


def read_users(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "#",
    id_field: int = USER_ID_FIELD,
    type_field: int = USER_TYPE_FIELD,
) -> DataFrame:
    """Scan the delimited user table into ``(user_id, user_type)`` rows."""
    return parse_user_lines(read_lines(spark, path), sep, id_field, type_field)
