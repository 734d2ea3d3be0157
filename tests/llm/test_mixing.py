import math
from collections import Counter, defaultdict

import pytest

from lapse.llm.mixing import find_mix, mix_sources


def rows():
    sizes = {"big": 900, "mid": 300, "small": 40, None: 90}
    return [(f"{s}{i}", f"w{i} x y z", s, "e") for s, n in sizes.items() for i in range(n)]


def docs_of(spark, data):
    ids = [(n, t, s, e) for n, (_, t, s, e) in enumerate(data)]
    return spark.createDataFrame(ids, "doc_id long, text string, source string, epoch string")


def test_repetition_limit_and_weights(spark):
    docs = docs_of(spark, rows())
    got = mix_sources(docs, max_repeats=3.0).collect()
    assert {r.doc_id for r in got} == {*range(1330)}  # every document appears
    held, out = Counter(r[2] for r in rows()), Counter(r.source for r in got)
    repeats = {s: out[s] / held[s] for s in held}
    exponent = 1 - math.log(3) / math.log(900 / 40)
    for s in held:  # the flattest mix within the limit, to a document
        assert out[s] == pytest.approx(900 * (held[s] / 900) ** exponent, abs=1.01)
    assert repeats["big"] == 1 and repeats["small"] == pytest.approx(3, abs=0.03)
    seen = defaultdict(set)
    for r in got:
        assert r.epoch not in seen[r.doc_id]
        seen[r.doc_id].add(r.epoch)
    assert all(e == {*range(len(e))} for e in seen.values())


def test_entropy_and_budget(spark):
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    mix = find_mix(shares, 1000, entropy=1.0)
    weights = [p**mix.exponent / mix.norm for p in (0.7, 0.2, 0.1)]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.0, abs=1e-4)
    got = Counter(r.source for r in mix_sources(docs_of(spark, rows()), None, entropy=1.2, budget=2000).collect())
    assert 495 <= sum(got.values()) <= 500  # 2000 tokens, never more
    with pytest.raises(ValueError):
        find_mix(shares, 1000)


def test_entropy_below_the_natural_mix(spark):
    shares = spark.createDataFrame([(0.5,), (0.3,), (0.2,)], "share double")
    mix = find_mix(shares, 1000, entropy=0.6)
    weights = [p**mix.exponent / mix.norm for p in (0.5, 0.3, 0.2)]
    assert mix.exponent > 1
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.6, abs=1e-3)


def test_copies_lie_a_pass_apart(spark):
    data = [(f"{n}", "w x y z", "big" if n % 4 else "small", "") for n in range(4000)]
    data += [("copy", "w x y z", "small", "")] * 2  # other ids, the same text
    got = [(r.epoch, r.doc_id) for r in mix_sources(docs_of(spark, data), max_repeats=2.0).collect()]
    places = defaultdict(list)
    for place, (_, doc_id) in enumerate(got):
        places[doc_id].append(place)
    apart = [b - a for a, b in (p for p in places.values() if len(p) == 2)]
    assert len(apart) > 900 and sum(d > 50 for d in apart) > 0.95 * len(apart)


def test_odd_rows(spark):
    docs = docs_of(spark, [("a", None, None, ""), ("b", "", "s", ""), ("c", "x", "t", ""), ("d", "x", "t", "")])
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == [0, 1, 2, 3]
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text is null")).count() == 1
