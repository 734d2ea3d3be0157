"""All passwords and keys here are made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pytest

from lapse.llm import secrets

HEX = "0123456789abcdef" * 3
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)


def by_pattern(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.KINDS[k], a, b) for a, k, b in sorted(out)]


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    words = ["the", "of", "and", "version", "12", "Ort", "über", "2020", ",", "."]
    texts = []
    for _ in range(200):
        text = rng.choices(words, k=60)
        text.insert(rng.randrange(60), f'token = "{"".join(rng.choices(HEX, k=40))}"')
        texts.append(" ".join(text))
    return secrets.fit_field(texts)


def test_rules_stay_and_match_patterns(field):
    rng = random.Random(2)
    parts = ["password", "API_KEY", "apikey", "ToKen", "ſecret", '"', "'", " ", ":", "=", "é", "ab12", "hunter2x", "\n"]
    parts += ["AKIA" + "ABCD1234" * 2, "AKIA", HEX[:23], HEX[:24], "G", "😀"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        spans = secrets.secret_spans(text, field)
        assert [s for s in spans if s[0] != "tagged"] == by_pattern(text), text


def test_tags_what_no_rule_matches(field):
    text = 'the über pwd = "' + "9f3a7c1e5b2d8f4a6c0e" + '" and the version 12 of 2020'
    assert [text[a:b] for _, a, b in secrets.secret_spans(text, field)] == ["9f3a7c1e5b2d8f4a6c0e"]
    assert secrets.secret_spans("the version 12 of 2020, and über the Ort.", field) == []


def test_viterbi_matches_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores, steps = rng.normal(0, 4, (rng.integers(1, 7), 3)), rng.normal(0, 1, (3, 3))
        worth = lambda tags: sum(scores[range(len(tags)), tags]) + sum(steps[a, b] for a, b in zip(tags, tags[1:]))
        best = max(product(range(3), repeat=len(scores)), key=lambda t: worth(list(t)))
        assert secrets.viterbi(scores, steps).tolist() == [*best]


def test_finds_kinds_it_never_saw_and_little_else(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    field = secrets.fit_secrets(docs)
    rng = random.Random(7)
    mixed = lambda n: "a1" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=n - 2))
    kinds = {
        "pwd": lambda: f"the pwd: {mixed(14)} works",
        "platform key": lambda: f"log in with ghp_{mixed(36)} today",
        "bearer": lambda: f"Authorization: Bearer {mixed(40)} was sent",
        "shop key": lambda: f"use sk_live_{mixed(24)} for the shop",
        "private key": lambda: f"private key MII{mixed(30)} end",
    }
    found = {k: sum(bool(secrets.secret_spans(make(), field)) for _ in range(100)) for k, make in kinds.items()}
    assert min(found.values()) >= 80 and sum(found.values()) >= 450, found
    clean = ["See https://example.org/docs/2020/intro-page2 and report_final_2021.pdf.", "Version v2.10.3 of 2024-05-17T10:22:00, order AB-2024-00017."]
    texts = [r.text or "" for r in docs.collect()] + clean
    alarms = [t[a:b] for t in texts for kind, a, b in secrets.secret_spans(t, field) if kind == "tagged"]
    assert len(alarms) <= len(texts) / 200, alarms


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "secret: abcdef1"), (3, "secret: abcdef1"), (None, "x"), (4, "a1 " * 200_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    assert [(r.doc_id, len(r.spans)) for r in found.collect()] == [(1, 0), (2, 0), (3, 1), (3, 1), (None, 0), (4, 0)]
    assert secrets.find_secrets(docs.limit(0), secrets.fit_secrets(docs.limit(0))).count() == 0
