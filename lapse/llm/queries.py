"""The corpus operators bound to a folder of tables, with production settings.

Each function takes ``(spark, root)``, reads ``<root>/<name>.parquet`` and
returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import (
    bytenet,
    decontamination,
    line_dedup,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality_rules,
    secrets,
    simhash,
    toxicity,
    vector_codes,
)
from lapse.llm.samples import hold_out
from lapse.sources.storage import read_table


def _spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _with_digest(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts of the ``base`` kinds, a hash of their places, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_spelled(plain), 256).alias("base_sha256"),
        _spelled(F.col("spans")).alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and network addresses, card and phone
    numbers, logins and accounts."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return _with_digest(found, ["email", "ip", "card", "phone"])


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = read_table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    return _with_digest(found, ["assign", "access", "hex"])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, small sources repeated up to twice."""
    return mixing.mix_sources(read_table(spark, root, "documents"), max_repeats=2.0)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return line_dedup.delete_shared_lines(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 512 to 4096 tokens that hold all documents."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is never learnt."""
    docs, held_out = read_table(spark, root, "documents"), hold_out(4, 2)
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"), held_out)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is never learnt."""
    docs, held_out = read_table(spark, root, "documents"), hold_out(5, 0)
    net = bytenet.fit_quality(docs, read_table(spark, root, "labels"), held_out)
    scored = bytenet.score_quality(docs, net)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), every=20, nearest=20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents")
    return simhash.near_duplicates(docs, shingle_words=4, max_bits=4)


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = decontamination.find_benchmark_passages(docs, benchmark)
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector as 16 bytes, and what that loses."""
    codes = vector_codes.compress_vectors(read_table(spark, root, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
