"""Deletes passages of whole lines that an earlier document already has.

Documents are found to overlap through shared rare line hashes: a line of at
least ``min_words`` words, or a shortest run of lines that reaches them.
Short boilerplate lines are therefore no reason to compare documents, however
many share them.  Each later document is aligned with the earliest holder of
each hash by a patience diff, and aligned blocks of ``min_words`` words or
more are deleted from the later one.  Runs that both hold but one alignment
cannot match, since they stand in another order or repeat, are deleted too, so
no run of ``min_words`` words that an earlier document has is left.

A group of n documents with a common passage gives n - 1 alignments, all with
its first holder, and only that holder's shared lines are compared, so nothing
grows with the square of a group.  "Earlier" is the smaller ``doc_id``.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.tables import stored

BLANK = xxhash.xxh3_64_intdigest(b"") - (1 << 63)
#: Stands between stretches of a document that are not neighbours.
BREAK = BLANK + 1
#: Tasks that a document's later copies are dealt over.
SALTS = 64
_LINES = "struct<lines:array<bigint>,words:array<int>,runs:array<struct<run:bigint,at:int,size:int>>>"


def line_hashes(text: str | None) -> tuple[list[int], list[int]]:
    """Hash and number of words of each line; white space around it does not count."""
    lines = [line.strip() for line in (text or "").encode().split(b"\n")]
    return [xxhash.xxh3_64_intdigest(line) - (1 << 63) for line in lines], [len(line.split()) for line in lines]


def shortest_runs(hashes: Sequence[int], words: Sequence[int], min_words: int) -> list[tuple[int, int, int]]:
    """``(hash, first line, lines)`` of the shortest runs with ``min_words``
    words from each line on and up to each line.

    Together they cover every longer run.  Lines without words do not tell
    runs apart.
    """
    filled = [i for i, n in enumerate(words) if n]
    packed = memoryview(np.array([hashes[i] for i in filled], np.int64).tobytes())
    before = [0, *np.cumsum([words[i] for i in filled]).tolist()]  # words before each line
    runs = {}
    for place in range(len(filled)):
        end = bisect_left(before, before[place] + min_words)  # shortest run from this line on
        if end <= len(filled):
            runs[place, end] = None
        start = bisect_right(before, before[place + 1] - min_words) - 1  # and up to it
        if start >= 0:
            runs[start, place + 1] = None
    return [
        (xxhash.xxh3_64_intdigest(packed[8 * a : 8 * b]) - (1 << 63), filled[a], filled[b - 1] + 1 - filled[a])
        for a, b in runs
    ]


def patience_pairs(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of equal lines in both, rising in both.

    Lines that occur once on each side are matched in their longest rising
    sequence; the stretches between them are matched inwards from both ends
    and then aligned in the same way.
    """
    work = [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            yield a0, b0
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            yield a1, b1
        if a0 == a1 or b0 == b1:
            continue
        counts = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if counts[1][b[j]] == 1}
        once = [(i, place[a[i]]) for i in range(a0, a1) if counts[0][a[i]] == 1 and a[i] in place]
        if not once:
            continue
        tails, ends, before = [], [], []
        for n, (_, j) in enumerate(once):
            at = bisect_left(tails, j)
            before.append(ends[at - 1] if at else -1)
            tails[at : at + 1], ends[at : at + 1] = [j], [n]
        chain, n = [], ends[-1]
        while n >= 0:
            chain.append(once[n])
            n = before[n]
        for i, j in chain:  # from last to first
            yield i, j
            work.append((i + 1, a1, j + 1, b1))
            a1, b1 = i, j
        work.append((a0, a1, b0, b1))


def repeated_lines(later: Sequence[int], words: Sequence[int], earlier: Sequence[int], min_words: int) -> list[int]:
    """Positions in ``later`` of the runs of ``min_words`` words or more that
    ``earlier`` has.

    The alignment finds blocks that stand in the same order in both; runs that
    it leaves out are looked up by their hashes.  Lines without words neither
    break a block nor count in it.
    """
    mine = [i for i, n in enumerate(words) if n]
    lines = [later[i] for i in mine]
    theirs = [h for h in earlier if h != BLANK]
    found: set[int] = set()
    start, last = 0, (-2, -2)
    for i, j in [*sorted(patience_pairs(lines, theirs)), (len(lines) + 1, -1)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(words[mine[k]] for k in range(start, last[0] + 1)) >= min_words:
                found.update(mine[start : last[0] + 1])
            start = i
        last = (i, j)
    if len(found) < len(mine):
        size_of = dict(zip(later, words))
        held = {run for run, _, _ in shortest_runs(theirs, [size_of.get(h, 1) for h in theirs], min_words)}
        for run, at, size in shortest_runs(later, words, min_words):
            if run in held:
                found.update(i for i in range(at, at + size) if words[i])
    return sorted(found)


def shared_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``(doc_id, digest, cut)``: which lines of which documents to delete.

    ``digest`` is the hash of the text, which tells rows with the same
    ``doc_id`` apart; ``cut`` flags each of the text's lines.
    """

    @F.pandas_udf(_LINES)
    def hashes(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            lines, words = line_hashes(text)
            runs = {run: {"run": run, "at": at, "size": size} for run, at, size in shortest_runs(lines, words, min_words)}
            rows.append((lines, words, [*runs.values()]))
        return pd.DataFrame(rows, columns=["lines", "words", "runs"])

    @F.pandas_udf("array<struct<at:int,size:int>>")
    def joined(spans: pd.Series) -> pd.Series:
        """Overlapping and touching spans as one."""
        out = []
        for row in spans:
            whole: list[dict] = []
            for at, size in sorted((s["at"], s["size"]) for s in row):
                if whole and at <= whole[-1]["at"] + whole[-1]["size"]:
                    whole[-1]["size"] = max(whole[-1]["size"], at + size - whole[-1]["at"])
                else:
                    whole.append({"at": at, "size": size})
            out.append(whole)
        return pd.Series(out, dtype=object)

    doc = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    table = stored(docs.select(doc.alias("doc"), hashes("text").alias("h")).select("doc", "h.*"), "lines")
    runs = table.select("doc", F.inline("runs"))
    first = runs.groupBy("run").agg(F.min(F.struct("doc", "at", "size")).alias("holder"), F.max("doc").alias("latest"))
    # A document that many others copy from is dealt over several tasks.
    matched = (
        runs.select("doc", "run")
        .join(first.where("holder.doc < latest"), "run")
        .where("holder.doc < doc")
        .select("doc", F.col("holder.doc").alias("earlier"), "holder.at", "holder.size")
        .withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)))
    )
    spans = matched.groupBy("earlier", "salt").agg(F.collect_set(F.struct("at", "size")).alias("spans"))
    pairs = matched.select("doc", "earlier", "salt").distinct()

    @F.pandas_udf("array<int>")
    def align(later: pd.Series, words: pd.Series, earlier: pd.Series) -> pd.Series:
        rows = [repeated_lines(a.tolist(), w.tolist(), b.tolist(), min_words) for a, w, b in zip(later, words, earlier)]
        return pd.Series(rows, dtype=object)

    @F.pandas_udf("array<boolean>")
    def flags(cuts: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for cut, size in zip(cuts, sizes):
            row = np.zeros(size, bool)
            for part in cut:
                row[part] = True
            out.append(row)
        return pd.Series(out, dtype=object)

    lines = table.dropDuplicates(["doc"]).select("doc", "lines", "words")
    holders = lines.select(F.col("doc").alias("earlier"), F.col("lines").alias("theirs"))
    stretch = lambda s: F.concat(F.slice("theirs", s["at"] + 1, s["size"]), F.array(F.lit(BREAK)))
    theirs = spans.withColumn("spans", joined("spans")).join(holders, "earlier")
    theirs = theirs.select("earlier", "salt", F.flatten(F.transform("spans", stretch)).alias("theirs"))
    return (
        pairs.join(theirs, ["earlier", "salt"])
        .join(lines, "doc")
        .select("doc", F.size("lines").alias("size"), align("lines", "words", "theirs").alias("cut"))
        .where(F.size("cut") > 0)
        .groupBy("doc")
        .agg(F.collect_list("cut").alias("cuts"), F.first("size").alias("size"))
        .select("doc.doc_id", "doc.digest", flags("cuts", "size").alias("cut"))
    )


def delete_shared_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages deleted from the later documents.

    All rows and columns are kept; only ``text`` changes, and ``n_chars``,
    where there is such a column, follows it.  A later exact copy ends up
    empty.  Null texts stay null.  A null ``doc_id`` counts as earlier than
    any other.  Rows that are wholly equal are one document and keep their
    text; rows with the same id and different texts count as different
    documents, the one with the smaller text hash first.
    """
    cuts = shared_lines(docs.select("doc_id", "text"), min_words).select(
        F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"), F.col("cut").alias("__cut")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__digest"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.get("__cut", i))
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cleaned = docs.join(cuts, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cleaned.select(*docs.columns)
