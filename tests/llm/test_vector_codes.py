"""Vector codes against plain loops over whole codebooks."""

import hashlib
import math
import random

import numpy as np

from lapse.llm.vector_codes import build_gnat, compress_vectors, nearest_entries

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _expected(rows, parts=16):
    kept = [(i, v, g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [[math.floor(256 * float(np.float32(x))) for x in v[p * width : (p + 1) * width]] for p in range(parts)]
    vectors = [(i, cut(v), g) for i, v, g in sorted(kept, key=lambda r: r[0])]
    books = [[v[p] for _, v, _ in vectors[:64]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((away(part, e), n) for n, e in enumerate(books[p]))
    for _ in range(2):
        for p in range(parts):
            groups = {}
            for _, v, _ in vectors:
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for n, members in groups.items():
                books[p][n] = [sum(xs) // len(members) for xs in zip(*members)]
    found = [(i, [nearest(p, v[p]) for p in range(parts)], g) for i, v, g in vectors]
    by_label = {}
    for _, best, g in found:
        by_label[g] = by_label.get(g, 0) + sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, g, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), by_label[g], digest) for i, best, g in found}


def test_codes_equal_plain_loops(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(32)], rng.choice([1, 2, None])) for i in range(150)]
    rows += [(i, list(rows[3][1]), 1) for i in range(150, 190)]  # copies: ties and unused entries
    rows += [(i, [0.5 * (k % 2) for k in range(32)], 2) for i in range(190, 200)]
    rows += [(200, None, 1), (201, [None] * 32, 1), (202, [float("nan")] * 32, 1), (203, [float("inf")] * 32, 2)]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == _expected(rows)
    few = rows[:5]
    assert {tuple(r) for r in compress_vectors(spark.createDataFrame(few, SCHEMA)).collect()} == _expected(few)


def test_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    # Another length than most, a length that 16 does not divide, a null id, a repeated row, a huge component.
    rows = [(1, [0.1] * 5, 1), (1, [0.1] * 5, 1), (None, [3e38] * 5, None), (2, [0.2] * 3, 1), (3, [], 1)]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["vec_id"] or 0, r["error"]) for r in got) == [(0, 0), (1, 0), (1, 0)]


def test_gnat_finds_the_nearest_entry_and_the_smallest_of_ties():
    rng = np.random.default_rng(1)
    for spread in (1, 3, 1000, 1 << 24):
        entries, queries = rng.integers(-spread, spread + 1, (64, 4)), rng.integers(-spread, spread + 1, (500, 4))
        squares = ((queries[:, None] - entries[None]) ** 2).sum(2)
        number, best = nearest_entries(build_gnat(entries), queries)
        assert (number == squares.argmin(1)).all() and (best == squares.min(1)).all()
