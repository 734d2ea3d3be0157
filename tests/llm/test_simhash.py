import random
from itertools import combinations

import pytest
import xxhash

from lapse.llm import simhash


def fingerprint(text):
    """The definition, bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest reachable id by repeated relabelling over all pairs."""
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_byte_sets_cover_every_choice_of_equal_bytes():
    for bits in range(8):
        sets = [set(s) for s in simhash._byte_sets(bits)]
        for equal in combinations(range(8), 8 - bits):
            assert any(s <= {*equal} for s in sets)
    assert len(simhash._byte_sets(4)) == 20


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 300)))) for i in range(40)]
    for i in range(40, 100):
        parts = rows[rng.randrange(40)][1].split(" ")
        parts[rng.randrange(len(parts))] = "ChangedÄ"
        rows.append((i, "\t".join(parts)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "one word"), (104, rows[0][1]), (104, rows[0][1])]
    rows.append((105, "long text " * 200_000))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, bits string, key int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {i: fingerprint(t) for i, t in rows}
    expected = groups(prints, 4)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (prints[i], expected[i]) for i in prints
    }
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*expected.values()}


def test_links_in_large_posting_lists(spark, monkeypatch):
    """Many fingerprints that share most bytes, dealt into several blocks."""
    monkeypatch.setattr(simhash, "POSTING_ROWS", 50)
    rng = random.Random(5)
    prints = {}
    for i in range(300):
        bits = 0x5A5A if i % 2 else 0x7FFF << 40
        for b in rng.sample(range(48), rng.randint(0, 5)):
            bits ^= 1 << b
        prints.setdefault(bits, i)
    table = spark.createDataFrame([(b,) for b in prints], "bits long")
    links = simhash.near_links(table, 4)
    from lapse.llm.components import connected_components

    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = groups({b: b for b in prints}, 4)
    assert {b: roots.get(b, b) for b in prints} == expected


def test_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, "z"), (7, "z")], schema)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(None, None), (None, 7), (7, 7)}
    assert simhash.drop_near_duplicates(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=8)
