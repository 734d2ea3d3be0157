"""Turns raw documents into training sequences, in five stages.

Each stage takes ``(spark, docs, root)``: the documents that the stage before
it kept, and the folder of tables that holds the labels.  ``run`` applies all
of them to ``documents``, and stores what each stage returns before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.llm import bytenet, line_dedup, mixing, packing, simhash
from lapse.llm.samples import hold_out
from lapse.llm.tables import stored
from lapse.sources.storage import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    net = bytenet.fit_quality(docs, read_table(spark, root, "labels"), hold_out(5, 0))
    return bytenet.keep_quality(docs, net)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete passages that an earlier document has."""
    return line_dedup.delete_shared_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat small sources up to twice; a repeated document is a repeated row."""
    return mixing.mix_sources(docs, max_repeats=2.0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
