"""Compresses vectors to one byte for each of their parts.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook.  Codebooks start from the vectors
with the smallest ids and are refined by assigning all parts and averaging.
Everything is computed in integers, so results do not depend on how rows are
spread over machines.

The nearest entry is found through a GNAT: some entries are split points, the
others hang below the nearest split point, and each split point knows the range
of its distances to every group.  A query's distances to the split points then
rule out whole groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: One unit of a component, and the largest integer it can become.
SCALE, LARGEST = 256, 1 << 24
#: Split points of a node; groups of up to LEAF entries are compared one by one.
SPLITS, LEAF = 6, 6
#: Labels whose sums are sent to every task; more are joined in a shuffle.
FEW_LABELS, SALTS = 100_000, 32


def _squares(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row for each query."""
    apart = queries[:, None, :] - entries[None, :, :]
    return np.einsum("qew,qew->qe", apart, apart)


@dataclass
class Gnat:
    """A node: its split points, the group below each one, and the ranges
    ``least[i, j]`` to ``most[i, j]`` of the distances from split point ``i``
    to the entries of group ``j``.  A leaf has no groups."""

    own: np.ndarray
    entries: np.ndarray
    groups: list[Gnat | None] = field(default_factory=list)
    least: np.ndarray | None = None
    most: np.ndarray | None = None


def build_gnat(entries: np.ndarray, own: np.ndarray | None = None) -> Gnat:
    """The tree over the rows of ``entries``, whose numbers are ``own``."""
    own = np.arange(len(entries)) if own is None else own
    if len(own) <= LEAF:
        return Gnat(own, entries)
    chosen = [0]  # each further split point is the entry farthest from the others
    nearest = _squares(entries, entries[:1])[:, 0]
    while len(chosen) < SPLITS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squares(entries, entries[chosen[-1:]])[:, 0])
    if len(chosen) == 1:  # all entries are equal; the first one wins every tie
        return Gnat(own[:1], entries[:1])
    rest = np.setdiff1d(np.arange(len(own)), chosen)
    apart = np.sqrt(_squares(entries[chosen], entries[rest]).astype(float))
    below = apart.argmin(0)
    node = Gnat(own[chosen], entries[chosen], [], np.zeros((len(chosen),) * 2), np.zeros((len(chosen),) * 2))
    for group in range(len(chosen)):
        members = rest[below == group]
        node.groups.append(build_gnat(entries[members], own[members]) if len(members) else None)
        if len(members):
            node.least[:, group] = apart[:, below == group].min(1)
            node.most[:, group] = apart[:, below == group].max(1)
    return node


def nearest_entries(tree: Gnat, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each query's nearest entry and the squared distance.

    Ties go to the smaller number.  Roots are rounded, so a group is left out only if
    it is too far by more than rounding could explain; what remains is
    compared by exact squares.
    """
    best = np.full(len(queries), np.iinfo(np.int64).max)
    entry = np.full(len(queries), np.iinfo(np.int64).max)
    work = [(tree, np.arange(len(queries)))]
    while work:
        node, rows = work.pop()
        squares = _squares(queries[rows], node.entries)
        least = squares.min(1)
        number = np.where(squares == least[:, None], node.own, np.iinfo(np.int64).max).min(1)
        better = (least < best[rows]) | ((least == best[rows]) & (number < entry[rows]))
        best[rows[better]], entry[rows[better]] = least[better], number[better]
        if not node.groups:
            continue
        away, reach = np.sqrt(squares.astype(float)), np.sqrt(best[rows].astype(float))[:, None]
        slack = 1e-9 * (1 + away + reach)
        for group, below in enumerate(node.groups):
            if below is not None:
                too_near = away + reach + slack < node.least[:, group]
                too_far = away - reach - slack > node.most[:, group]
                open_ = ~(too_near | too_far).any(1)
                if open_.any():
                    work.append((below, rows[open_]))
    return entry, best


def _parts(vectors: pd.Series, width: int) -> np.ndarray:
    """``(row, part, component)``; the last part is filled up with zeros."""
    flat = np.stack(vectors.to_numpy()).astype(np.int64)
    full = np.zeros((len(flat), PARTS * width), np.int64)
    full[:, : flat.shape[1]] = flat
    return full.reshape(-1, PARTS, width)


@dataclass
class Codebooks:
    """Integer entries ``(part, entry, component)``."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, written in decimal."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts of the vectors, their entries and squared distances."""
        parts = _parts(vectors, self.entries.shape[2])
        found = [nearest_entries(tree, parts[:, p]) for p, tree in enumerate(self._trees())]
        return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def _trees(self) -> list[Gnat]:
        if not hasattr(self, "_built"):
            self._built = [build_gnat(part) for part in self.entries]
        return self._built


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` with each component as ``floor(256 * x)``.

    Rows whose vector is null, empty or holds a null or non-finite component are
    left out, as are vectors of another length than most have.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    rows = (
        vectors.select(F.col("vec_id").cast("bigint"), F.col("label"), vector.alias("vector"))
        .where(F.coalesce(sound, F.lit(False)) & (F.size("vector") > 0))
        .withColumn("vector", F.transform("vector", whole))
    )
    rows = stored(rows, "integer-vectors")
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("vector") == (usual["dims"] if usual else 0))


def fit_codebooks(rows: DataFrame, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``integer_vectors``; None if there are no rows.

    Each part's codebook starts as that part of the vectors with the smallest
    ids.  A round assigns every part of every row and moves each entry to the
    rounded-down mean of its parts; entries without parts stay.
    """
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).toPandas()
    if first.empty:
        return None
    width = -(-len(first["vector"][0]) // PARTS)
    books = Codebooks(_parts(first["vector"], width).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _moved(rows, books)
    return books


def _moved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """One round; every task sends one row for each part and entry."""
    count, width = books.entries.shape[1:]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, used = np.zeros((PARTS, count, width), np.int64), np.zeros((PARTS, count), np.int64)
        for batch in batches:
            parts, entry, _ = books.assign(batch["vector"])
            for part in range(PARTS):
                np.add.at(totals[part], entry[:, part], parts[:, part])
                used[part] += np.bincount(entry[:, part], minlength=count)
        part, entry = np.nonzero(used)
        if len(part):
            yield pd.DataFrame(
                {"part": part, "entry": entry, "used": used[part, entry], "total": [*totals[part, entry]]}
            )

    partial = rows.select("vector").mapInPandas(sums, "part int, entry int, used bigint, total array<bigint>")
    added = partial.groupBy("part", "entry").agg(
        F.sum("used").alias("used"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")
    )
    entries = books.entries.copy()
    for row in added.collect():  # PARTS * ENTRIES rows at most
        entries[row["part"], row["entry"]] = np.array(row["total"]) // row["used"]
    return Codebooks(entries)


def encode(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``(vec_id, label, code, error)`` of ``integer_vectors``.

    ``code`` has two hex digits for each part, ``error`` is the sum of the
    parts' squared distances from their entries.
    """

    @F.pandas_udf("struct<code:string,error:bigint>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"code": [], "error": []})
        _, entry, squares = books.assign(vectors)
        return pd.DataFrame({"code": [bytes(row).hex() for row in entry.astype(np.uint8)], "error": squares.sum(1)})

    return rows.select("vec_id", "label", coded("vector").alias("c")).select("vec_id", "label", "c.*")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """The code of every vector and how much it loses.

    Reads ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``,
    ``label``, ``code``, ``error``, ``label_error`` (the error summed over the
    rows with an equal label, null being one of them, or null where a sum
    exceeds a long) and ``codebooks_sha256``.  Rows without a usable vector are
    left out, see ``integer_vectors``; components beyond 65,536 count as that.
    Repeated rows count as often as they occur, null ids come last.  An empty
    table gives an empty result.
    """
    rows = integer_vectors(vectors)
    books = fit_codebooks(rows)
    if books is None:
        result = "vec_id bigint, label {}, code string, error bigint, label_error bigint, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], result.format(rows.schema["label"].dataType.simpleString()))
    codes = stored(encode(rows, books), "vector-codes")
    sums = codes.groupBy(F.col("label").alias("__label")).agg(F.try_sum("error").alias("label_error"))
    same = F.col("label").eqNullSafe(F.col("__label"))
    if sums.count() <= FEW_LABELS:
        joined = codes.join(F.broadcast(sums), same)
    else:  # a frequent label is dealt over several tasks
        salted = sums.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = codes.join(salted, same & (F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)) == F.col("__salt")))
    return joined.select(
        "vec_id", "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
