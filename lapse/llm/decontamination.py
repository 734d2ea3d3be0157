"""Finds passages of benchmark items in documents, by a Wu-Manber search.

The search runs over words.  Each item gives windows of WINDOW consecutive
words, or one window if it is shorter.  For windows of one length, a table says
how far the search may move on after seeing a certain block of words: a block
that stands in no window lets it skip almost a whole window.  Where it may not move,
the windows that end in that block are looked up and compared word by word.

Items are read in blocks of a bounded number of words, each of which is
searched for in all documents, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import stored

WINDOW = 10
#: Words that decide how far the search moves on.
BLOCK = 3
#: Words of benchmark items that are searched for at once.
WORDS_AT_ONCE = 250_000

#: Letters, digits and everything beyond ASCII; capitals are lower-cased first.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"


def words_of(text: str | None) -> tuple[str, ...]:
    """Words with A to Z in lower case; a null text has none."""
    return tuple(_WORD.findall((text or "").translate(_LOWER)))


@dataclass
class WindowSearch:
    """Windows of one length, by the block of words they end in."""

    size: int
    skips: dict[tuple[str, ...], int]
    buckets: dict[tuple[str, ...], dict[tuple[str, ...], set[str]]]

    @classmethod
    def of(cls, windows: dict[tuple[str, ...], set[str]]) -> WindowSearch:
        size = len(next(iter(windows)))
        block = min(BLOCK, size)
        skips: dict[tuple[str, ...], int] = {}
        buckets: dict[tuple[str, ...], dict] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(block, size):
                part = window[end - block : end]
                skips[part] = min(skips.get(part, size), size - end)
            buckets[window[-block:]][window] = items
        return cls(size, skips | dict.fromkeys(buckets, 0), dict(buckets))

    def find(self, words: tuple[str, ...]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each window that occurs."""
        block = min(BLOCK, self.size)
        free, end = self.size - block + 1, self.size
        while end <= len(words):
            last = words[end - block : end]
            skip = self.skips.get(last, free)
            if not skip:
                items = self.buckets[last].get(words[end - self.size : end])
                if items is not None:
                    yield end - self.size, items
                skip = 1
            end += skip


def build_searches(items: Iterable[tuple[str, tuple[str, ...]]]) -> list[WindowSearch]:
    """One search for each window length among ``(item, words)``."""
    by_size: dict[int, dict[tuple[str, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, words in items:
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            by_size[size][words[start : start + size]].add(item)
    return [WindowSearch.of(windows) for windows in by_size.values()]


def find_windows(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, stretches of words inside a window, and the items found.

    Stretches are sorted, do not touch, and exclude their end.
    """
    words, items, found = words_of(text), set(), []
    for search in searches:
        for start, owners in search.find(words):
            items |= owners
            found.append((start, start + search.size))
    return len(words), merged(found), items


def merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def item_blocks(benchmark: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> Iterator[list[tuple[str, tuple[str, ...]]]]:
    """The items' words in blocks of about ``words_at_once``, one at least.

    Longer items are cut so that every window stays whole.  An item without an
    id is spelled as an empty text.
    """
    block, held = [], 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct()
    for item, text in rows.toLocalIterator():
        words = words_of(text)
        for start in range(0, max(1, len(words) - WINDOW + 1), words_at_once):
            part = words[start : start + words_at_once + WINDOW - 1]
            if block and held + len(part) > words_at_once:
                yield block
                block, held = [], 0
            block.append((item, part))
            held += len(part)
    yield block


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Which words of every row stand in a benchmark passage, and whose it is.

    Returns ``doc_id``, ``n_words``, ``hits`` (stretches of word numbers from 0,
    ends excluded, that do not touch) and ``items``, the sorted ids, as text, of
    the items with a window in the row.  Only ``doc_id`` and ``text`` are read, and
    ``item_id`` and ``text`` of the benchmark.  Null and empty texts have no
    words; items without words are never found; repeated rows give repeated
    results, and items that share an id count as one.
    """

    def search(block: list[tuple[str, tuple[str, ...]]]):
        @F.pandas_udf(FOUND)
        def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            searches = build_searches(block)
            for texts, starts, ends, items in batches:
                rows = []
                for text, start, end, known in zip(texts, starts, ends, items):
                    n_words, hits, new = find_windows(text, searches)
                    hits = merged([*hits, *zip(map(int, start), map(int, end))])
                    rows.append((n_words, [{"start": a, "end": b} for a, b in hits], sorted(new.union(known))))
                yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        return found("text", "found.hits.start", "found.hits.end", "found.items")

    nothing = F.struct(
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    rows = docs.select("doc_id", "text", nothing.alias("found"))
    for n, block in enumerate(item_blocks(benchmark, words_at_once)):
        if n:
            rows = stored(rows, "benchmark-passages")
        rows = rows.withColumn("found", search(block))
    return rows.select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Rows that share a ``doc_id`` are dropped together; a null id never matches.
    """
    hit = find_benchmark_passages(docs, benchmark).where(F.size("hits") > 0)
    return docs.join(hit.select("doc_id").distinct(), "doc_id", "left_anti")
