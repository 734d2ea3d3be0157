import random

from lapse.llm.packing import LENGTHS as DEFAULT_LENGTHS
from lapse.llm.packing import cut_pieces, pack, pack_documents, sequence_cost

LONGEST = DEFAULT_LENGTHS[-1]


LENGTHS = (16, 32, 64)


def test_bins_hold_every_piece_once_within_capacity():
    rng = random.Random(1)
    for _ in range(200):
        texts = [rng.randint(0, 30) for _ in range(rng.randint(0, 60))]
        sizes = [1 + text * 7 % 64 for text in texts]  # equal texts have equal sizes
        bins = pack(sizes, texts, LENGTHS)
        assert sorted(i for _, pieces in bins for i in pieces) == [*range(len(sizes))]
        for capacity, pieces in bins:
            held = sum(sizes[i] for i in pieces)
            assert capacity == min(n for n in LENGTHS if n >= held)
            assert len({texts[i] for i in pieces}) == len(pieces)


def _least_cost(sizes, cost):
    """The cheapest of all ways to group the pieces."""
    best = float("inf")

    def go(at, held):
        nonlocal best
        if at == len(sizes):
            best = min(best, sum(cost(min(n for n in LENGTHS if n >= h)) for h in held))
            return
        for k, h in enumerate(held):
            if h + sizes[at] <= LENGTHS[-1]:
                go(at + 1, [*held[:k], h + sizes[at], *held[k + 1 :]])
        go(at + 1, [*held, sizes[at]])

    go(0, [])
    return best


def test_cost_is_close_to_the_least_possible():
    rng = random.Random(6)
    cost = lambda n: 4 + n + n * n / 128
    spent = least = 0
    for _ in range(60):
        sizes = [rng.choice((rng.randint(1, 12), rng.randint(1, 64))) for _ in range(7)]
        spent += sum(cost(n) for n, _ in pack(sizes, None, LENGTHS, cost))
        least += _least_cost(sizes, cost)
    assert least <= spent < 1.1 * least


def test_several_lengths_cost_less_than_one(spark, data_dir):
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect()
    sizes = [end for r in texts for _, _, end in cut_pieces(r.text or "", LONGEST)]
    bins = pack(sizes)
    used = {n for n, _ in bins}
    assert len(used) > 2 and sum(sizes) > 0.9 * sum(n for n, _ in bins)
    total = sum(sequence_cost(n) for n, _ in bins)
    for usual in DEFAULT_LENGTHS:  # longer pieces still get the length they need
        one = pack(sizes, cost=lambda n: n != usual)
        assert total < sum(sequence_cost(n) for n, _ in one)


def test_sequences_hold_all_words(spark):
    texts = {1: "a b  c", 2: None, 3: " ", 4: "\tüx\n" * 5000, 5: "one"}
    rows = [*texts.items(), (5, "one"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pieces int")
    got = pack_documents(docs).collect()
    assert len({r.bin_id for r in got}) == len(got)
    found = []
    for r in got:
        assert r.n_tokens == len(r.text.split()) == sum(p.tokens for p in r.pieces) <= r.capacity
        for p, part in zip(r.pieces, r.text.split("\n\n") if len(r.pieces) > 1 else [r.text]):
            if p.doc_id in texts:
                assert part == texts[p.doc_id][p.start : p.end]
            found.append((p.doc_id or 0, part.split()))
    words = lambda pairs: sorted((i, w) for i, part in pairs for w in part)
    assert words(found) == words((i or 0, (t or "").split()) for i, t in rows)
    assert pack_documents(docs.limit(0)).count() == 0
    assert cut_pieces("a b c", 2) == [(0, 3, 2), (4, 5, 1)]
