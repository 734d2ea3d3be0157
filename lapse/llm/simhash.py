"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most ``max_bits`` bits (seven
at most) agree in at least ``8 - max_bits`` of their 8 bytes.  An inverted
index over byte positions finds them: postings are keyed by several
positional bytes at once, shared bytes are tallied per candidate pair, and
pairs that reach the guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.components import connected_components
from lapse.llm.tables import stored

HASH_SEED = 42
POSTING_ROWS = 20_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of one text; 0 if it has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set if it is set in over half of the shingle hashes.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        octets = hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, bits)`` of every document; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def _byte_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which any ``8 - max_bits`` equal bytes hold one.

    From four equal bytes on, 20 sets of three are enough: with the positions
    dealt into three rings, those with two positions or more in one ring and
    none in the ring before it.
    """
    equal = 8 - max_bits
    if equal < 4:
        return list(combinations(range(8), equal))
    rings = ({0, 1, 2}, {3, 4, 5}, {6, 7})
    return [
        s
        for s in combinations(range(8), 3)
        if any(len(r & {*s}) >= 2 and {*s} <= r | rings[i - 2] for i, r in enumerate(rings))
    ]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within ``max_bits`` bits.

    Every fingerprint is compared with those not reached yet, so a dense
    group of near copies is done after few comparisons, and a group of n
    yields at most n - 1 links.
    """
    found, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _close(rest, at, max_bits)
            if near.any():
                reached = rest[near]
                found.append((np.full(len(reached), at), reached))
                queue.extend(reached)
                rest = rest[~near]
    return found


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Count filter over positional bytes, then the exact bit distance."""
    differ = np.atleast_1d(np.bitwise_xor(a, b))
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    close = shared >= 8 - max_bits
    close[close] = np.bitwise_count(differ[close].view(np.uint64)) <= max_bits
    return close


def _posting_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within whole posting lists, given as sorted keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(keys)])))
    small = np.repeat(sizes <= 16, sizes)
    found = []
    for step in range(1, 16):
        pair = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(pair):
            break
        close = pair[_close(prints[pair], prints[pair + step], max_bits)]
        found.append((prints[close], prints[close + step]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        found += spanning_links(np.unique(prints[start : start + size]), max_bits)
    ends = [np.concatenate([f[i] for f in found] or [prints[:0]]) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``max_bits``.

    A posting list of over ``POSTING_ROWS`` fingerprints is dealt into blocks,
    and every pair of blocks is one unit of work, so no task holds more than
    two blocks of a list and no link between blocks is lost.
    """
    octet = lambda i: F.shiftrightunsigned("bits", 8 * i).bitwiseAND(F.lit(255))
    keys = []
    for n, positions in enumerate(_byte_sets(max_bits)):
        key = F.lit(n).cast("bigint")
        for i in positions:
            key = key * 256 + octet(i)
        keys.append(key)
    postings = prints.select("bits", F.explode(F.array(*keys)).alias("key"))
    sizes = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / POSTING_ROWS).cast("int")
    units = (
        postings.join(sizes, "key")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("bits"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bits", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch.column("unit").to_numpy()))
            held = np.concatenate((held, batch.column("bits").to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield _posting_links(keys[:whole], held[:whole], max_bits)
                keys, held = keys[whole:], held[whole:]
        if len(keys):
            yield _posting_links(keys, held, max_bits)

    return (
        units.repartition("unit").sortWithinPartitions("unit").mapInArrow(link, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group.  Null and empty
    texts have fingerprint zero and are linked like any other.  Rows without
    a ``doc_id`` never name a group; a group of only such rows has a null
    ``component_id``.  Repeated rows give repeated results.

    Copies are first reduced to distinct fingerprints, so only links between
    different ones are searched for.  The groups are stored before rows are joined
    to them: only a join of two stored tables can be split where one fingerprint,
    such as that of many copies, has a large part of all rows.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(groups, max_bits))
    linked = linked.withColumnRenamed("node", "bits")
    lowest = linked.join(groups, "bits").groupBy("root").agg(F.min("first_id").alias("root_id"))
    named = linked.join(lowest, "root").select("bits", "root_id")
    component = (
        groups.join(named, "bits", "left")
        .select("bits", F.coalesce("root_id", "first_id").alias("component_id"))
    )
    return prints.join(stored(component, "components"), "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    All columns of ``docs`` are returned.  Rows without a ``doc_id`` stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
