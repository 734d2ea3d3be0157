"""Helpers shared by the operators: stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapse.sources.storage import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs one
    step and a costly column is computed once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
