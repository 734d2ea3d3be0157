"""Held-out accuracy of the text classifiers, and their odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.llm import bytenet, toxicity
from lapse.llm.samples import hold_out, labelled_sample


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def shares(scored, labels, label):
    """Share of held-out documents predicted 1, by their true label."""
    rows = scored.where(hold_out(4, 2)).join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("p"))
    return {r[0]: r.p for r in rows.collect()}


def test_toxicity_of_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels, hold_out(4, 2))
    assert len(model.weights) < 20_000  # sparse
    found = shares(toxicity.score_toxicity(docs, model), labels, "toxic")
    # Some texts of these tables are labelled toxic without any toxic word.
    assert found[1] > 0.8 and found[0] < 0.01


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    net = bytenet.fit_quality(docs, labels, hold_out(4, 2))
    found = shares(bytenet.score_quality(docs, net), labels, "quality")
    assert found[1] > 0.98 and found[0] < 0.25


def test_slopes_match_differences():
    """The network's gradient against small changes of single weights."""
    rng = np.random.default_rng(0)
    net = bytenet.fit_network(["a"], np.array([1]))
    net = bytenet.ByteNet(*[p.astype(np.float64) for p in net.parts()])
    net.out[:] = rng.normal(size=len(net.out))
    docs = [bytenet.byte_chunks(t) for t in ("some text " * 60, "ÄÖ", "")]
    labels = np.array([1, 0, 1])

    def loss():
        total = []
        for d, y in zip(docs, labels):
            p = 1 / (1 + np.exp(-(bytenet._pooled(net, d)[0].mean(0) @ net.out + net.offset[0])))
            total.append(-np.log(p if y else 1 - p))
        return np.mean(total)

    for part, slope in zip(net.parts(), bytenet._slopes(net, docs, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), part.shape)
        part[at] += 1e-6
        more = loss()
        part[at] -= 2e-6
        assert (more - loss()) / 2e-6 == pytest.approx(slope[at], rel=1e-3)
        part[at] += 1e-6


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "x" * 300_000), (3, "x" * 300_000), (None, "word")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, score string")
    schema = "doc_id long, quality int, toxic int"
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (3, 0, 1), (9, 1, 1)], schema)
    for known in (labels, labels.limit(0)):
        model = toxicity.fit_toxicity(docs, known, hold_out(4, 7))
        net = bytenet.fit_quality(docs, known, hold_out(4, 7))
        for scored in (toxicity.score_toxicity(docs, model), bytenet.score_quality(docs, net)):
            got = scored.collect()
            assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
            assert all(r.predicted == (r.score >= 0.3) for r in got)
            assert scored.limit(0).count() == 0
    assert bytenet.keep_quality(docs, net).columns == docs.columns
    sample = labelled_sample(docs, labels, "quality", hold_out(4, 7), 10)
    assert sorted(map(tuple, sample.values)) == [("", 1), ("x" * 300_000, 0)]


def test_samples_are_bounded_and_stay_the_same(spark):
    rows = [(i % 40, f"{i} " * (i % 7)) for i in range(200)]  # repeated ids with different texts
    labels = spark.createDataFrame([(i % 50, i % 2) for i in range(100)], "doc_id long, quality int")
    take = lambda parts, chars: labelled_sample(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(parts), labels, "quality", hold_out(4, 7), 30, chars
    ).values.tolist()
    assert len(take(1, 10**6)) == 30 and take(1, 10**6) == take(7, 10**6)
    assert 100 <= sum(len(text) for text, _ in take(3, 100)) < 130
