"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.tables import stored

def hold_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def hashed_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` of the rows, the first by a hash of ``key``, then of the row.

    They are spread over the whole table and the same in every run.  Rows that
    cannot be among the first are filtered out where they are read, so about
    1.5 times ``size`` rows move, however many partitions there are.
    """
    share = min(1.0, (1.5 * size + 100) / max(1, rows.count()))
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40))
    early = rows.where(place < int(share * (1 << 40)))
    return early.orderBy(place, key, F.xxhash64(*rows.columns)).limit(size)


def sampled_texts(docs: DataFrame, chosen: DataFrame, max_rows: int, max_chars: int) -> pd.DataFrame:
    """Texts of the ``chosen`` ids with the other columns of ``chosen``, in a fixed random order.

    ``chosen`` has a few times ``max_rows`` rows at most.  Texts of any length
    are taken, in the order of a hash of their id, until they have
    ``max_chars`` characters together, which bounds what the caller holds.
    Equal rows are taken once.
    """
    names = ["doc_id", *[c for c in chosen.columns if c != "doc_id"]]
    found = stored(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "sampled-texts"
    ).withColumn("digest", F.xxhash64("text"))
    order = (F.xxhash64("doc_id"), *names, "digest")
    sizes = found.groupBy(*names, "digest").agg(F.max(F.length("text")).alias("size")).orderBy(*order).limit(max_rows)
    so_far = F.sum("size").over(Window.orderBy(*order)) - F.col("size")  # max_rows rows
    taken = sizes.withColumn("before", so_far).where(F.col("before") < max_chars).select(*names, "digest")
    texts = found.join(F.broadcast(taken), [*names, "digest"]).dropDuplicates([*names, "digest"])
    texts = texts.toPandas().sort_values(["doc_id", "digest", *names[1:]], ignore_index=True)
    return texts.sample(frac=1, random_state=7, ignore_index=True)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    held_out: Column,
    max_rows: int,
    max_chars: int = 40_000_000,
) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts as ``(text, label)``, see ``sampled_texts``.

    Held-out rows and null labels are left out.
    """
    known = labels.where(~held_out & F.col(label).isin(0, 1))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    return sampled_texts(docs, hashed_sample(known, max_rows), max_rows, max_chars)[["text", "label"]]
