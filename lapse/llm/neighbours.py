"""Nearest neighbours by inner product, through learned partitions.

A bounded sample of vectors gives a neighbour graph, which is cut into
balanced partitions with few links between them.  A small classifier learns
which partition a vector's neighbours lie in.  Every vector is indexed under
its most probable partition; a query looks into its several most probable
ones and ranks what it finds there by exact inner products.

In large tables each partition is cut again by a router of its own, fitted on
a sample of that partition.  The number of partitions then grows with the
table, and a partition stays small enough for one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.llm.samples import hashed_sample
from lapse.llm.tables import stored

#: Vectors of one partition that one task compares, and queries.
CANDIDATE_BLOCK, QUERY_BLOCK = 20_000, 5_000


@dataclass
class PartitionRouter:
    """Classifier weights (dimension + 1, partition), and how many partitions
    a query needs for the wanted recall."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable partitions of each vector, best first."""
        scores = vectors @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :count]


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Indexes of each vector's ``degree`` nearest others."""
    found = []
    for at in range(0, len(vectors), 128):
        distances = -vectors[at : at + 128] @ vectors.T
        distances[np.arange(len(distances)), np.arange(at, at + len(distances))] = np.inf
        found.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree].copy())
    return np.concatenate(found)


def balanced_partition(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 8) -> np.ndarray:
    """Partition of each node: most neighbours in the same one, none overfull.

    Starts from the nearest of ``parts`` random vectors.  In each round the
    nodes that gain most choose first, among partitions that have room.
    """
    rng = np.random.default_rng(3)
    limit = -(-len(graph) * 11 // (10 * parts))
    pull = vectors @ vectors[rng.choice(len(vectors), parts, replace=False)].T
    own = np.zeros(len(graph), np.int64)
    for turn in range(rounds):
        if turn:
            pull = np.zeros((len(graph), parts))
            np.add.at(pull, (np.repeat(np.arange(len(graph)), graph.shape[1]), own[graph].ravel()), 1)
            np.add.at(pull, (graph.ravel(), np.repeat(own, graph.shape[1])), 1)
        wishes = np.argsort(-pull, axis=1, kind="stable")
        best = np.take_along_axis(pull, wishes[:, :2], 1)
        room = [limit] * parts
        for node in np.argsort(best[:, 1] - best[:, 0], kind="stable").tolist():
            part = next(p for p in wishes[node].tolist() if room[p])
            own[node] = part
            room[part] -= 1
    return own


def fit_router(vectors: np.ndarray, parts: int, nearest: int, recall: float) -> PartitionRouter:
    """Learn the partitions of a sample and the number of probes for ``recall``,
    measured on the sample, whose neighbours are farther than the table's."""
    dims = vectors.shape[1]
    degree = min(nearest, len(vectors) - 1)
    if parts < 2 or degree < 1:
        return PartitionRouter(np.zeros((dims + 1, 1)), 1)
    graph = neighbour_graph(vectors, degree)
    own = balanced_partition(graph, vectors, parts)
    cells = np.arange(len(graph))[:, None] * parts + own[graph]
    target = np.bincount(cells.ravel(), minlength=len(graph) * parts).reshape(-1, parts) / degree
    target[np.arange(len(graph)), own] += 1
    target /= 2
    inputs = np.column_stack((vectors / np.linalg.norm(vectors, axis=1).mean(), np.ones(len(vectors))))
    weights, speed = np.zeros((dims + 1, parts)), np.zeros((dims + 1, parts))
    for _ in range(300):
        scores = inputs @ weights
        odds = np.exp(scores - scores.max(1, keepdims=True))
        slope = inputs.T @ (target - odds / odds.sum(1, keepdims=True)) / len(inputs)
        speed = 0.9 * speed + slope - 1e-5 * weights
        weights += 5.0 * speed
    weights[:-1] /= np.linalg.norm(vectors, axis=1).mean()
    router = PartitionRouter(weights, parts)
    order = router.ranked(vectors, parts)
    place = np.argsort(order, axis=1)  # rank of each partition for each query
    needed = np.sort(np.take_along_axis(place, order[:, 0][graph], 1).ravel())
    router.probes = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return router


def _dealt(table: DataFrame, key: str, size: int, name: str) -> DataFrame:
    """Blocks of each partition, and how many blocks it has."""
    counts = table.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))
    block = F.pmod(F.xxhash64(key), F.col(f"{name}s")).cast("int")
    return table.join(F.broadcast(counts), "part").withColumn(name, block)  # one row a partition


def split_partitions(
    index: DataFrame,
    wanted: DataFrame,
    nearest: int,
    recall: float,
    sample_rows: int,
    max_parts: int,
    part_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Cut each ``part`` into ones of about ``part_rows`` vectors, ``max_parts`` at most.

    ``index`` has ``vec_id, vector, part`` and ``wanted`` has ``query, vector,
    part``.  Both return with new parts: an indexed vector in one, a query
    in as many as the partition's router needs.  About ``sample_rows`` vectors of each
    partition are learnt from.  The routers stay in a table and meet blocks
    of rows there, so neither the driver nor a task holds them all.
    """
    sizes = index.groupBy("part").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
    sample = index.join(F.broadcast(sizes), "part").where(place * F.col("size").cast("double") < sample_rows * 2.0**40)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        known = np.unique(_matrix(rows["vector"]), axis=0)
        parts = min(max_parts, -(-int(rows["size"].iloc[0]) // part_rows), max(1, len(known) // 32))
        router = fit_router(known, parts, nearest, recall)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "weights": [router.weights.tobytes()], "probes": router.probes})

    routers = stored(sample.groupBy("part").applyInPandas(fit, "part int, weights binary, probes int"), "routers")

    def routed(table: DataFrame, key: str, probes: Column) -> DataFrame:
        blocks = _dealt(table, key, CANDIDATE_BLOCK, "block")
        counts = blocks.select("part", "blocks").distinct()
        each = routers.join(counts, "part").select(
            "part", "weights", probes.alias("probes"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        )

        def route(rows: pd.DataFrame, router: pd.DataFrame) -> pd.DataFrame:
            rows = rows[[key, "vector", "part"]]
            if rows.empty or router.empty:
                return rows.iloc[:0]
            vectors, count = _matrix(rows["vector"]), int(router["probes"].iloc[0])
            weights = np.frombuffer(router["weights"].iloc[0]).reshape(vectors.shape[1] + 1, -1)
            ranked = PartitionRouter(weights, count).ranked(vectors, count)
            found = rows.iloc[np.repeat(np.arange(len(rows)), ranked.shape[1])]
            return found.assign(part=found["part"].to_numpy() * max_parts + ranked.ravel())

        pairs = blocks.groupBy("part", "block").cogroup(each.groupBy("part", "block"))
        return pairs.applyInPandas(route, f"{key} bigint, vector array<double>, part int")

    return (
        stored(routed(index, "vec_id", F.lit(1)), "split-index"),
        stored(routed(wanted, "query", F.col("probes")), "split-searches"),
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best rows for each query; ties go to the smaller id."""
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    found = []
    for at in range(0, len(queries), 128):
        part = queries.iloc[at : at + 128]
        wanted = _matrix(part["vector"])
        scores = wanted @ vectors.T
        last = min(count, len(ids)) - 1
        floor = -np.partition(-scores, last, axis=1)[:, last]
        slack = 1e-9 * (1 + np.abs(scores).max(1))
        for query, vector, row, least in zip(part["query"], wanted, scores, floor - slack):
            near = np.flatnonzero(row >= least)
            # One fixed order of summation, so equal vectors get equal scores.
            exact = (vectors[near] * vector).sum(1)
            best = np.lexsort((ids[near], -exact))[:count]
            found.append(pd.DataFrame({"query": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found, ignore_index=True)


def nearest_neighbours(
    vectors: DataFrame,
    every: int = 20,
    nearest: int = 20,
    recall: float = 0.97,
    sample_rows: int = 8_000,
    max_parts: int = 256,
    part_rows: int = 12_500,
) -> DataFrame:
    """The ``nearest`` other vectors of each row whose ``vec_id`` is divisible by ``every``.

    Reads ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go
    to the smaller ``vec_id``.  Rows that are null, zero, hold a null or
    non-finite component, have no id or another dimension than most of the
    sample take no part.  Of rows that repeat an id, one counts.

    The router is fitted on at most ``sample_rows`` vectors, the first by a
    hash of their id; every row is indexed.  It knows ``max_parts`` partitions at
    most; a table of more than ``max_parts * part_rows`` vectors has them cut
    again, see ``split_partitions``.  Copies of a vector are searched
    for once, and of each vector only the ``nearest + 1`` smallest ids can be
    in a result, so large groups of copies cost no more than small ones.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
        .where(F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["vec_id"])
    )
    rows = stored(rows, "vectors")
    total = rows.count()
    sample = hashed_sample(rows, sample_rows, "vec_id").toPandas()
    sizes = sample["vector"].map(len)
    dims = int(sizes.mode()[0]) if len(sample) else 1
    known = _matrix(sample["vector"][sizes == dims]) if len(sample) else np.zeros((0, 1))
    parts = min(max_parts, max(1, round(total**0.5 / 7)))
    router = fit_router(np.unique(known, axis=0), min(parts, max(1, len(known) // 32)), nearest, recall)

    def partitions(count: int):
        @F.pandas_udf("array<int>")
        def ranked(column: pd.Series) -> pd.Series:
            return pd.Series([*router.ranked(_matrix(column), count).astype(np.int32)], dtype=object)

        return ranked

    rows = rows.where(F.size("vector") == dims)
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    kept = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= nearest + 1)
    index = stored(kept.select("vec_id", "vector", F.explode(partitions(1)("vector")).alias("part")), "index")
    asked = rows.where(F.col("vec_id") % every == 0)
    first = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    wanted = first.select("query", "vector", F.explode(partitions(router.probes)("vector")).alias("part"))
    wanted = stored(wanted, "searches")
    if total > max_parts * part_rows:
        index, wanted = split_partitions(index, wanted, nearest, recall, sample_rows, max_parts, part_rows)

    left, right = _dealt(wanted, "query", QUERY_BLOCK, "q"), _dealt(index, "vec_id", CANDIDATE_BLOCK, "c")
    q_blocks, c_blocks = left.select("part", "qs").distinct(), right.select("part", "cs").distinct()
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = left.join(F.broadcast(c_blocks), "part").select("part", "q", "query", "vector", each("cs").alias("c"))
    right = right.join(F.broadcast(q_blocks), "part").select("part", "c", "vec_id", "vector", each("qs").alias("q"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        return _closest(queries, candidates, nearest + 1)

    found = (
        left.groupBy("part", "q", "c")
        .cogroup(right.groupBy("part", "q", "c"))
        .applyInPandas(search, "query bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1)
    # Copies of a query share its result; each leaves out itself.
    askers = asked.join(first, "vector").select(F.col("vec_id").alias("query_id"), "query")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        askers.join(found, "query")
        .where("query_id <> vec_id")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
