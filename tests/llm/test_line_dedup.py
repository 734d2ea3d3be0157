import random

from lapse.llm.line_dedup import delete_shared_lines, patience_pairs


def passage(n, words=30):
    return " ".join(f"p{n}w{i}" for i in range(words))


def test_patience_pairs_rise_and_match():
    rng = random.Random(2)
    for _ in range(500):
        a = rng.choices(range(12), k=rng.randint(0, 15))
        b = rng.choices(range(12), k=rng.randint(0, 15))
        pairs = sorted(patience_pairs(a, b))
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    both = list(range(50))
    assert sorted(patience_pairs(both, both)) == [(i, i) for i in both]
    assert sorted(patience_pairs([1, 2, 3, 4], [9, 2, 3, 8])) == [(1, 1), (2, 2)]


def test_deletes_from_later_documents(spark):
    short = "same short line"
    texts = {
        1: f"own one\n{passage(1)}\n{short}",
        2: f"{short}\nown two\n  {passage(1)} \nend",  # one line, spaced differently
        3: f"{short}\nown three",
        4: f"{passage(2, 15)}\n\n{passage(3, 15)}\n{passage(4, 10)}",
        5: f"x\n{passage(2, 15)}\n{passage(3, 15)}\n{passage(4, 10)}\ny",  # a run of short lines
        6: f"{passage(2, 15)}\nz",  # too short alone
        7: f"own one\n{passage(1)}\n{short}",  # exact copy
        8: None,
        9: "",
        10: f"{passage(1)}\nmiddle\n{passage(5)}",
        11: f"{passage(5)}\nmiddle\n{passage(1)}",  # two holders, other order
    }
    rows = [(i, t, "s", 0) for i, t in texts.items()] + [(11, texts[11], "s", 0)]
    rows += [(None, passage(6), "s", 0), (12, passage(6), "s", 0), (12, "other", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string, n_chars long")
    got = delete_shared_lines(docs)
    assert got.columns == docs.columns
    found = sorted(((r.doc_id or 0, r.text) for r in got.collect()), key=repr)
    expected = texts | {2: f"{short}\nown two\nend", 5: "x\n\ny".replace("\n\n", "\n"), 7: "", 10: f"middle\n{passage(5)}"}
    expected[11] = "middle"
    wanted = [*expected.items(), (11, "middle"), (0, passage(6)), (12, ""), (12, "other")]
    assert found == sorted(wanted, key=repr)
    assert delete_shared_lines(docs.limit(0)).count() == 0


def _shared(lines, words, other, least):
    """Places of all lines that stand in a run which both have."""
    found = set()
    for i in range(len(lines)):
        for j in range(len(other)):
            size = 0
            while i + size < len(lines) and j + size < len(other) and lines[i + size] == other[j + size]:
                size += 1
            if sum(words[i : i + size]) >= least:
                found.update(range(i, i + size))
    return found


def test_no_shared_run_is_left(spark):
    rng = random.Random(5)
    kinds = [" ".join(f"k{k}w{i}" for i in range(n)) for k, n in enumerate((1, 3, 5, 8, 8, 13))]
    docs = {i: rng.choices(kinds, k=rng.randint(1, 9)) for i in range(150)}
    docs |= {150: [kinds[3], kinds[3], kinds[5]], 151: [kinds[3], kinds[5]]}  # repeated before the passage
    expected = {}
    for i, lines in docs.items():
        words = [len(line.split()) for line in lines]
        cut = set().union(*(_shared(lines, words, docs[j], 12) for j in range(i)))
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in cut)
    table = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id long, text string")
    assert {r.doc_id: r.text for r in delete_shared_lines(table, min_words=12).collect()} == expected


def test_large_group_and_long_text(spark):
    """Every document but the first loses the common passage, and only that."""
    rows = [(i, f"own {i}\n{passage(1)}\n{passage(2)}\nend {i}") for i in range(400)]
    long = "\n".join(f"line {i}" for i in range(50_000))
    rows += [(1000, long), (1001, long + "\nnew")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in delete_shared_lines(docs).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == f"own {i}\nend {i}" for i in range(1, 400))
    assert got[1000] == long and got[1001] == "new"
