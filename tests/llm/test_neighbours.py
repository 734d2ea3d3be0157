import numpy as np

from lapse.llm.neighbours import fit_router, nearest_neighbours, split_partitions


def brute_force(vectors, every, nearest):
    out = {}
    for q, v in vectors.items():
        if q % every == 0:
            scores = {i: float((np.array(w) * np.array(v)).sum()) for i, w in vectors.items() if i != q}
            out[q] = sorted(scores, key=lambda i: (-scores[i], i))[:nearest]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_against_brute_force(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    expected, got = brute_force(vectors, 20, 20), found(nearest_neighbours(table))
    assert got.keys() == expected.keys()
    hits = sum(len({*got[q]} & {*expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


def test_ties_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = {i: [1.0, 0.5] for i in range(60)} | {i: [float(i % 7), 1.0] for i in range(60, 100)}
    odd = [(100, None), (120, [0.0, 0.0]), (140, [None, 1.0]), (160, [nan, 1.0]), (180, [inf, 1.0]), (200, [1.0])]
    rows = [*vectors.items(), *odd, (None, [1.0, 1.0]), (5, vectors[5])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    assert found(nearest_neighbours(table, nearest=5)) == brute_force(vectors, 20, 5)
    few = table.where("vec_id in (0, 1, 20)")
    assert found(nearest_neighbours(few)) == {0: [1, 20], 20: [0, 1]}
    assert nearest_neighbours(table.limit(0)).count() == 0


def test_selective_routing_keeps_the_recall():
    """Vectors in groups, as real ones are: few partitions are searched, and
    they hold the neighbours."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(120, 32))
    vectors = centres[rng.integers(0, 120, 12_000)] + 0.35 * rng.normal(size=(12_000, 32))
    parts, queries = 40, np.arange(0, 12_000, 50)
    router = fit_router(vectors[:6_000], parts, 20, 0.97)
    assert router.probes < parts / 3
    own = router.ranked(vectors, 1)[:, 0]
    searched = router.ranked(vectors[queries], router.probes)
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argpartition(-scores, 20, axis=1)[:, :20]
    found = (own[nearest][:, :, None] == searched[:, None, :]).any(2)
    share = (own[None, :] == searched[:, :, None]).any(1).mean()
    assert found.mean() >= 0.9 and share < 0.4


def grouped_vectors(count):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(120, 32))
    return centres[rng.integers(0, 120, count)] + 0.35 * rng.normal(size=(count, 32))


def test_partitions_are_cut_again(spark):
    """One partition of 8,000 vectors becomes about 20, of which a query
    searches few and still finds its neighbours."""
    vectors = grouped_vectors(8_000)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    index = spark.createDataFrame(rows, "vec_id long, vector array<double>, part int")
    wanted = index.where("vec_id % 40 = 0").withColumnRenamed("vec_id", "query")
    index, wanted = split_partitions(index, wanted, 20, 0.97, 4_000, 64, 400)
    own = dict(index.select("vec_id", "part").collect())
    assert own.keys() == {*range(8_000)} and 15 <= len({*own.values()}) <= 20
    searched = {}
    for r in wanted.select("query", "part").collect():
        searched.setdefault(r.query, set()).add(r.part)
    found, compared = 0, 0
    for q, parts in searched.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found += sum(own[i] in parts for i in np.argsort(-scores)[:20].tolist())
        compared += sum(p in parts for p in own.values())
    assert len(searched) == 200
    assert found >= 0.9 * 20 * 200 and compared < 0.5 * 8_000 * 200


def test_recall_with_partitions_cut_again(spark):
    vectors = dict(enumerate(grouped_vectors(6_000).tolist()))
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>")
    expected = brute_force({i: np.array(v) for i, v in vectors.items()}, 100, 10)
    got = found(nearest_neighbours(table, every=100, nearest=10, max_parts=4, part_rows=300))
    assert got.keys() == expected.keys() and all(len(g) == 10 for g in got.values())
    assert sum(len({*got[q]} & {*expected[q]}) for q in expected) >= 0.9 * 10 * len(expected)
