"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import stored


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's lowest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = F.least("a", "low")
    return (
        both.join(_lowest_neighbour(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), low.alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the lowest of them."""
    joined = links.join(_lowest_neighbour(links), "a")
    return (
        joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Lowest reachable node of every linked node.

    ``links`` has two bigint columns ``a`` and ``b`` without nulls; direction,
    repeats and self-links do not matter.  Returns ``(node, root)`` for nodes
    that have a link to another one, roots themselves included.

    Alternates the large-star and small-star steps, which need a number of
    passes that grows with the logarithm of the longest chain.  Neighbour
    lists are never gathered: each pass is a minimum per node (combined
    before the shuffle) joined back to the links.
    """
    ordered = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    now = stored(ordered.distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        now = stored(_small_star(_large_star(now)), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
