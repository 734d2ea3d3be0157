"""Small builders shared by the tests."""

import contextlib
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

PROFILE_SCHEMA = (
    "user_id string, buckets array<struct<bucket:int,gap_count:bigint,share_milli:int>>, "
    "last_day date"
)


def day(text: str) -> dt.date:
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))


def activity(spark: SparkSession, rows: dict[str, list[str]]) -> DataFrame:
    data = [(u, day(d)) for u, days in rows.items() for d in days]
    return spark.createDataFrame(data, "user_id string, day date")


def users(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rows, "user_id string, user_type string")


def profiles(spark: SparkSession, rows: list[tuple[str, dict[int, int], str]], shares=None) -> DataFrame:
    """Profile records from ``{bucket: count}`` histograms; shares are exact
    half-up thousandths unless given."""
    data = []
    for i, (u, hist, last) in enumerate(rows):
        total = sum(hist.values())
        entries = []
        for b in sorted(hist):
            c = hist[b]
            s = (2000 * c + total) // (2 * total)
            if shares is not None and shares[i] is not None:
                s = shares[i][b]
            entries.append((b, c, s))
        data.append((u, entries, day(last)))
    return spark.createDataFrame(data, PROFILE_SCHEMA)


def histograms(df: DataFrame) -> dict[str, dict[int, int]]:
    return {
        r["user_id"]: {e["bucket"]: e["gap_count"] for e in r["buckets"]}
        for r in df.collect()
    }


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
