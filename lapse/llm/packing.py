"""Packs documents into training sequences of several permitted lengths.

Best fit, longest pieces first: each piece goes where it leaves the least
room.  If it fits nowhere, a new sequence is opened in the length that will
cost least for each token it is likely to hold, judged by the pieces that are
still to come.  Every sequence finally shrinks to the smallest permitted
length that holds its contents.

A long sequence costs more than several short ones of the same total length, since
attention grows with the square of the length, but short ones are harder to
fill and each costs something by itself.

Packing runs within partitions, in blocks of a bounded number of tokens, so
no text is shuffled and no task holds more than a block.  Pieces with the same
text never share a sequence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
#: What a sequence costs by itself, and the length at which attention doubles its cost.
OVERHEAD, DOUBLED = 64, 8192
BLOCK_TOKENS = 2_000_000

_WORD = re.compile(r"[^ \t-\r]+")
SEQUENCES = (
    "capacity int, n_tokens int, "
    "pieces array<struct<doc_id:bigint,start:int,end:int,tokens:int>>, text string"
)


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence, in tokens of a very short one."""
    return OVERHEAD + length + length * length / DOUBLED


class _Waiting:
    """How many pieces of each size are still to be placed."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def remove(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.present ^= 1 << size

    def fill(self, room: int) -> int:
        """Tokens that fit into ``room`` if the largest pieces go first."""
        filled, largest = 0, room
        while fitting := self.present & ((2 << largest) - 1):
            size = fitting.bit_length() - 1
            if not size:
                break
            filled += size * min(self.counts[size], (room - filled) // size)
            largest = min(size - 1, room - filled)
        return filled


def best_fit(
    sizes: Sequence[int], texts: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float]
) -> list[list[int]]:
    """Indexes of the pieces in each bin.  Pieces with equal ``texts``, which
    have equal sizes, are kept apart."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    waiting = _Waiting(sizes)
    closed: list[tuple[int, int]] = []  # bins that hold the current text, and their room
    text = None
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], texts[i], i)):
        size = sizes[piece]
        if texts[piece] != text:
            for at, room in closed:
                by_room[room].append(at)
                rooms |= 1 << room
            closed, text = [], texts[piece]
        waiting.remove(size)
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            holds = lambda length: size + waiting.fill(length - size)
            room = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / holds(n), n))
            at = len(bins)
            bins.append([])
        bins[at].append(piece)
        if room > size:
            closed.append((at, room - size))
    return bins


def pack(
    sizes: Sequence[int],
    texts: Sequence[int] | None = None,
    lengths: Sequence[int] = LENGTHS,
    cost: Callable[[int], float] = sequence_cost,
) -> list[tuple[int, list[int]]]:
    """``(capacity, pieces)`` of each bin.  Without ``texts`` all pieces differ."""
    bins = best_fit(sizes, range(len(sizes)) if texts is None else texts, lengths, cost)
    held = [sum(sizes[i] for i in pieces) for pieces in bins]
    return [(min(n for n in lengths if n >= h), pieces) for h, pieces in zip(held, bins)]


def cut_pieces(text: str, longest: int) -> list[tuple[int, int, int]]:
    """``(start, end, tokens)`` of pieces of at most ``longest`` words, in
    code points; together they hold every word of the text."""
    words = [m.span() for m in _WORD.finditer(text)]
    parts = [words[i : i + longest] for i in range(0, len(words), longest)]
    return [(part[0][0], part[-1][1], len(part)) for part in parts]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Training sequences that hold every word of every row once.

    Returns ``bin_id``, ``capacity`` (the permitted length), ``n_tokens``,
    ``pieces`` (document, code points from start to end, tokens) and ``text``,
    the pieces separated by blank lines.  Tokens are words.  Longer documents
    are cut into pieces of the greatest length.  Rows without words are in no
    sequence.  Only ``doc_id`` and ``text`` are read; a null ``doc_id`` stays
    null, and repeated rows are packed as often as they occur, each time in
    another sequence.
    """
    lengths = sorted(lengths)

    def sequences(held: list[tuple]) -> pd.DataFrame:
        rows = []
        texts = [xxhash.xxh3_64_intdigest(h[4].encode()) for h in held]
        for capacity, members in pack([h[3] for h in held], texts, lengths):
            pieces = [dict(zip(("doc_id", "start", "end", "tokens"), held[i][:4])) for i in members]
            text = "\n\n".join(held[i][4] for i in members)
            rows.append((capacity, sum(p["tokens"] for p in pieces), pieces, text))
        return pd.DataFrame(rows, columns=["capacity", "n_tokens", "pieces", "text"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                for start, end, tokens in cut_pieces(text, lengths[-1]):
                    own = None if pd.isna(doc_id) else int(doc_id)
                    held.append((own, start, end, tokens, text[start:end]))
                    total += tokens
                    if total >= BLOCK_TOKENS:
                        yield sequences(held)
                        held, total = [], 0
        if held:
            yield sequences(held)

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    packed = rows.mapInPandas(run, SEQUENCES)
    return packed.select(F.monotonically_increasing_id().alias("bin_id"), "*")
