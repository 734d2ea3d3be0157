"""Rows that have versions: the latest one, and the one valid at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(rows: DataFrame, key: str, columns: list[str], updated: str = "updated_at") -> DataFrame:
    """``key`` and ``columns`` of each key's latest row; copies of a row count once.

    One aggregate that combines within each task first, so a key with many
    versions is never gathered.
    """
    latest = F.max_by(F.struct(*columns), updated)
    return rows.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")


def with_version_then(
    events: DataFrame, key: str, time: str, versions: DataFrame, version_key: str, columns: dict[str, str],
    updated: str = "updated_at",
) -> DataFrame:
    """``events`` with the version that their ``key`` had at ``time``.

    That is the latest row of ``versions`` not after it; equal times count.
    ``columns`` names the version's columns and what they are called in the
    result.  Events without such a version keep nulls.  Each version is given
    the time at which the next one replaces it, so the join has an equality to
    work with and matches at most one version for each event.
    """
    each = Window.partitionBy("_key").orderBy("_from")
    spans = (
        versions.select(
            F.col(version_key).alias("_key"),
            F.col(updated).alias("_from"),
            *[F.col(name).alias(f"_then_{alias}") for name, alias in columns.items()],
        )
        .dropDuplicates(["_key", "_from"])
        .withColumn("_until", F.lead("_from").over(each))
    )
    valid = (F.col(time) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    joined = events.join(spans, (F.col(key) == F.col("_key")) & valid, "left")
    return joined.select(*[events[c] for c in events.columns], *[F.col(f"_then_{a}").alias(a) for a in columns.values()])
