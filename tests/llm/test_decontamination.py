"""The search for benchmark passages against a look at every position."""

import random

from lapse.llm.decontamination import drop_contaminated, find_benchmark_passages, words_of


def _expected(text, items):
    words, hit, found = list(words_of(text)), set(), set()
    for item, passage in items:
        other = list(words_of(passage))
        size = min(10, len(other))
        windows = [other[i : i + size] for i in range(len(other) - size + 1)] if size else []
        for at in range(len(words) - size + 1):
            if words[at : at + size] in windows:
                hit.update(range(at, at + size))
                found.add("" if item is None else str(item))
    return len(words), sorted(hit), sorted(found)


def _rows(found):
    return sorted(
        (repr(r["doc_id"]), r["n_words"], [w for h in r["hits"] for w in range(h["start"], h["end"])], r["items"])
        for r in found.collect()
    )


def test_windows_equal_a_look_at_every_position(spark):
    rng = random.Random(2)
    words = ["ab", "C", "d3", "é", "ÀB", "日本"]
    text = lambda least, most: rng.choice([" ", "-", ".\n"]).join(rng.choices(words, k=rng.randint(least, most)))
    items = [(n, text(0, 14)) for n in range(30)] + [(3, "ab ab C"), (None, "unique words"), (40, None), (41, "...")]
    docs = [(n, text(0, 400)) for n in range(40)]
    docs += [(5, docs[5][1]), (None, "Unique, WORDS"), (51, None), (52, ""), (53, "?!"), (54, "ab " * 30_000)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, found int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = sorted((repr(i), *_expected(t, items)) for i, t in docs)
    assert _rows(find_benchmark_passages(table, benchmark)) == want
    # The same in many passes over the documents; items are cut into several parts.
    small = spark.createDataFrame(items[:12], "item_id bigint, text string")
    want = sorted((repr(i), *_expected(t, items[:12])) for i, t in docs)
    assert _rows(find_benchmark_passages(table, small, words_at_once=60)) == want


def test_empty_tables_and_dropping(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five"), (None, "two three")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(9, "Two, three")], "item_id bigint, text string")
    assert find_benchmark_passages(docs.limit(0), benchmark).collect() == []
    assert all(r["hits"] == [] for r in find_benchmark_passages(docs, benchmark.limit(0)).collect())
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {2, None}
