"""Mixes sources to target weights by temperature.

Each source's share of all tokens is raised to one exponent and normalised.
At 1 the mix is the natural one, at 0 all sources weigh the same, and beyond 1
large sources weigh more than their share.  The exponent is
found by bisection: the flattest mix that keeps a limit on how often a
source is repeated, or one with a given entropy.

A source gets its weight's part of the token budget as whole passes over its
documents and a part of one more.  Documents are dealt into blocks, in a new
permutation for each pass, and the last pass takes blocks, then cells of the
next block, while they fit the budget.  Rows come out in that order, so the
copies of a document lie a pass apart and in different partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.tables import stored

#: Blocks of a source, and cells of a block.
BLOCKS = 1024
#: Exponents that are tried for an entropy below that of the natural mix.
SHARPER = (1, 2, 4, 8, 16, 32)


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    words = F.size(F.split(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), " "))
    return F.when(F.trim(F.translate(text, "\t\n\v\f\r", "     ")) != "", words).otherwise(0).cast("bigint")


@dataclass
class Mix:
    """Exponent, tokens to emit, and the sum that normalises the weights."""

    exponent: float
    budget: float
    norm: float


def find_mix(
    shares: DataFrame,
    tokens: int,
    max_repeats: float | None = None,
    entropy: float | None = None,
    budget: int | None = None,
) -> Mix:
    """Bisect the exponent for ``shares``, one row with a positive ``share`` each source.

    Give either ``max_repeats``, how often a source may be passed over, or
    ``entropy`` in nats.  The default ``budget`` is the smallest one with
    which every document appears.  If the limit on repeats is out of reach, the
    natural mix is used; for an entropy out of reach, the sharpest one tried.  Each look at the table tries 15 exponents, four halvings.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    least, most = shares.agg(F.min("share"), F.max("share")).first()

    def look(exponents: list[float]) -> list[tuple[Mix, bool]]:
        power = lambda e: F.pow("share", F.lit(e))
        sums = [F.sum(power(e)) for e in exponents] + [F.sum(power(e) * F.log("share")) for e in exponents]
        row = shares.agg(*sums).first()
        found = []
        for n, e in enumerate(exponents):
            norm, logs = row[n], row[n + len(exponents)]
            spend = budget or tokens * norm * most ** (1 - e)
            repeats = spend / tokens / norm * least ** (e - 1)
            spread = math.log(norm) - e * logs / norm
            met = repeats <= max_repeats * (1 + 1e-9) if max_repeats else spread <= entropy
            found.append((Mix(e, spend, norm), met))
        return found

    low, high = 0.0, 1.0
    best, (flat, met) = look([1.0])[0][0], look([0.0])[0]
    if met:
        return flat
    if entropy is not None:
        tried = look([float(e) for e in SHARPER])
        reached = next((k for k, (_, met) in enumerate(tried) if met), None)
        if reached is None:
            return tried[-1][0]
        best, low, high = tried[reached][0], float(SHARPER[reached - 1] if reached else 0), float(SHARPER[reached])
    for _ in range(5):
        grid = look([low + (high - low) * k / 16 for k in range(1, 16)])
        first = next((k for k, (_, met) in enumerate(grid) if met), 15)
        if first < 15:
            best = grid[first][0]
        low, high = low + (high - low) * first / 16, low + (high - low) * (first + 1) / 16
    return best


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` as often as the mix wants each row, with its ``epoch``.

    ``epoch`` counts the passes over a source from 0; each pass has its own order.  ``tokens`` measures a
    row, by default in words.  With the default budget every row appears at
    least once.  Rows with a null source form a source of their own; a source
    without tokens appears once.  Equal rows are taken together.  A column
    named ``epoch`` in ``docs`` is replaced.
    """
    size = word_count(F.col("text")) if tokens is None else tokens
    key = F.xxhash64("doc_id", "text")
    rows = stored(docs.select("source", key.alias("key"), size.alias("tokens")), "mix")
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("held")), "sources")
    total = totals.agg(F.sum("held")).first()[0] or 0
    names = [c for c in docs.columns if c.lower() != "epoch"]
    if not total:
        return docs.select(*names, F.lit(0).alias("epoch"))
    filled = totals.where("held > 0").withColumn("share", F.col("held") / total)
    mix = find_mix(filled, total, max_repeats, entropy, budget)
    quota = mix.budget * F.pow("share", F.lit(mix.exponent)) / mix.norm
    # A quota a hair below a whole number of passes means that number.
    passes = F.floor(quota / F.col("held") + 1e-6).cast("int")
    plan = filled.select("source", passes.alias("passes"), (quota - F.col("held") * passes + 1e-3).alias("rest"))
    place = lambda key: F.pmod(F.xxhash64(key, "passes"), F.lit(BLOCKS * BLOCKS))

    def taken(cells: DataFrame, cell: str) -> DataFrame:
        """Cells in order while they fit; the first that does not is the border."""
        so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy(cell))
        over = cells.withColumn("after", so_far).where(F.col("after") > F.col("rest"))
        border = over.groupBy("source").agg(F.min_by(F.struct(cell, F.col("rest") - F.col("after") + F.col("tokens")), cell).alias("b"))
        return border.select("source", F.col(f"b.{cell}").alias(f"{cell}_end"), F.col("b.col2").alias("left"))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = rows.join(plan, same(rows, plan)).select(
        rows["source"], "tokens", "rest", place("key").alias("place")
    )
    by_block = placed.groupBy("source", "rest", F.floor(F.col("place") / BLOCKS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    blocks = stored(taken(by_block, "block"), "blocks")
    in_border = placed.join(blocks, same(placed, blocks) & (F.floor(F.col("place") / BLOCKS) == F.col("block_end")))
    by_cell = in_border.groupBy(placed["source"], F.col("left").alias("rest"), F.col("place").alias("cell")).agg(F.sum("tokens").alias("tokens"))
    cells = taken(by_cell, "cell").select(F.col("source").alias("__cut"), F.lit(True).alias("__border"), F.col("cell_end").alias("__end"))
    plan = plan.select(F.col("source").alias("__source"), "passes")
    ends = stored(
        plan.join(cells, F.col("__source").eqNullSafe(F.col("__cut")) & F.col("__border"), "left")
        .select("__source", F.col("passes").alias("__passes"), F.coalesce("__end", F.lit(BLOCKS * BLOCKS)).alias("__end")),
        "mix-ends",
    )
    extra = F.pmod(F.xxhash64(key, "__passes"), F.lit(BLOCKS * BLOCKS)) < F.col("__end")
    times = F.coalesce(F.col("__passes") + extra.cast("int"), F.lit(1))
    own_place = F.pmod(F.xxhash64(key, "epoch"), F.lit(BLOCKS * BLOCKS))
    return (
        docs.join(ends, docs["source"].eqNullSafe(ends["__source"]), "left")
        .withColumn("__times", times)
        .where("__times > 0")
        .select(*names, F.explode(F.sequence(F.lit(0), F.col("__times") - 1)).alias("epoch"))
        .withColumn("__place", own_place)
        .repartition("epoch", "__place")
        .sortWithinPartitions("epoch", "__place")
        .drop("__place")
    )
