"""Secrets in texts, tagged by a linear-chain conditional random field.

Tokens are runs of letters and digits, or single signs.  Each gets one of the
tags outside, begin or inside, from its shape, its neighbours' words and what
kind of file it stands in, and the best tag sequence is decoded by Viterbi.
The field learns from a bounded sample of texts, in which three plain rules
match some secrets.  Made-up secrets of many shapes are planted there too, some
after random names and some alone, beside look-alikes such as dates, versions
and file names.  So it learns what secrets look like rather than the rules'
keywords, and tags those that the rules miss.

Tokens matched by a rule are tagged by that rule:

========  ================================================================
assign    ``password``, ``passwd``, ``secret``, ``token`` or ``api_key``, then
          ``:`` or ``=`` and a value of 6 characters or more
access    ``AKIA`` and at least 16 more capitals or digits
hex       24 or more lower-case hex digits
========  ================================================================
"""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import hashed_sample, sampled_texts
from lapse.llm.tables import stored

RULES = {
    "assign": (
        re.compile(
            r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
            r"(?P<value>[A-Za-z0-9+/_.=-]+)"
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
#: Finds texts to learn from.
LIKELY = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}"
KINDS = (*RULES, "tagged")
SPANS = "array<struct<kind:string,start:int,end:int>>"
OUTSIDE, BEGIN, INSIDE = range(3)
#: The field's own findings have as many characters at least.
SHORTEST = 12

WORD_BUCKETS = 4096
#: Feature tables: characters, length, switches between letters and digits, gap
#: before the token, file kind, then the words at these distances.
NEIGHBOURS = (-3, -2, -1, 1)
TABLES = (136, 8, 8, 2, 8, *[WORD_BUCKETS] * len(NEIGHBOURS))
#: Share of features hidden in each pass of the fit, so that every feature
#: learns to tell a secret without the others.
HIDDEN = 0.4

_SPACE, _SIGN, _LOWER, _UPPER, _DIGIT = range(5)
_CLASS = np.full(256, _SIGN, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[ord("a") : ord("z") + 1] = _LOWER
_CLASS[128:] = _LOWER
_CLASS[ord("A") : ord("Z") + 1] = _UPPER
_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_POWERS = np.cumprod(np.full(64, 2654435761, np.uint32), dtype=np.uint32)


def rule_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value start)`` by start, then kind as in RULES."""
    found = []
    for order, (kind, (pattern, least)) in enumerate(RULES.items()):
        found += [
            (m.start(), order, kind, m.end(), m.start("value"))
            for m in pattern.finditer(text)
            if m.end() - m.start("value") >= least
        ]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


@dataclass
class Tokens:
    """Byte offsets of a text's tokens and their features, one row per table."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


def tokenize(raw: bytes) -> Tokens:
    data = np.frombuffer(raw, np.uint8)
    kinds = _CLASS[data]
    word = kinds >= _LOWER
    before = np.concatenate(([False], word[:-1]))
    first = (word & ~before) | (kinds == _SIGN)
    starts = np.flatnonzero(first)
    if not len(starts):
        return Tokens(starts, starts, np.zeros((len(TABLES), 0), np.int32))
    last = np.flatnonzero((word & ~np.concatenate((word[1:], [False]))) | (kinds == _SIGN))
    ends, sizes = last + 1, last + 1 - starts
    inner = np.minimum(_places(len(data), starts), 63)
    hashed = np.where(kinds == _SPACE, 0, (_FOLD[data] + 1) * _POWERS[inner]).astype(np.uint32)
    words = (np.add.reduceat(hashed, starts, dtype=np.uint32) >> np.uint32(20)).astype(np.int32)

    flags = np.bitwise_or.reduceat((1 << kinds >> _LOWER).astype(np.uint8), starts) & 7
    length = np.searchsorted([2, 4, 7, 10, 14, 20], sizes, "right")
    signs_used = np.where(word[starts], flags, 8 + np.minimum(data[starts], 127))
    switch = np.concatenate(([False], (kinds[1:] == _DIGIT) != (kinds[:-1] == _DIGIT))) & word & before
    switches = np.minimum(np.add.reduceat(switch.astype(np.int32), starts), 7)
    glued = np.concatenate(([0], (starts[1:] == ends[:-1]).astype(np.int32)))
    signs = np.searchsorted([0.03, 0.1, 0.3], (kinds == _SIGN).mean())
    numbers = (kinds == _DIGIT).mean() > 0.05
    padded = np.concatenate(([0] * 3, words, [0]))
    near = [padded[3 + d : 3 + d + len(words)] for d in NEIGHBOURS]
    file_kind = np.full(len(words), 2 * signs + numbers)
    return Tokens(starts, ends, np.stack([signs_used, length, switches, glued, file_kind, *near]).astype(np.int32))


def _places(size: int, starts: np.ndarray) -> np.ndarray:
    """Distance of each byte from the token it belongs to."""
    own = np.zeros(size, np.int64)
    own[starts] = starts
    return np.arange(size) - np.maximum.accumulate(own)


@dataclass
class SecretField:
    """Weights (table, value, tag) laid end to end, and tag transitions."""

    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros((features.shape[1], 3))
        for offset, column in zip(_offsets(), features):
            total += self.weights[offset + column]
        return total


def _offsets() -> np.ndarray:
    return np.cumsum((0, *TABLES[:-1]))


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best tag sequence of one chain.

    A token whose lead for "outside" exceeds whatever two transitions could
    win back is outside on every best path, so only the stretches between
    such tokens need decoding.
    """
    swing = 2 * (steps.max() - steps.min())
    tags = np.zeros(len(scores), np.int8)
    open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(1) <= swing)
    if not len(open_):
        return tags
    for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
        first, last = run[0], run[-1]
        best = scores[first] + (steps[OUTSIDE] if first else 0)
        back = []
        for at in range(first + 1, last + 1):
            ways = best[:, None] + steps
            back.append(ways.argmax(0))
            best = ways.max(0) + scores[at]
        tag = int((best + (steps[:, OUTSIDE] if last + 1 < len(scores) else 0)).argmax())
        for at in range(last, first - 1, -1):
            tags[at] = tag
            if at > first:
                tag = int(back[at - first - 1][tag])
    return tags


#: Characters that planted secrets are drawn from.
ALPHABETS = (
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "!$%&*-_",
    "0123456789abcdef",
)


def _made_up_secret(rng: random.Random) -> str:
    """12 to 48 random characters with a letter and a digit, some after a short prefix."""
    value = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(10, 40)))
    prefix = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 4))) + rng.choice("_-") if rng.random() < 0.3 else ""
    ends = rng.choice(string.ascii_letters), rng.choice(string.digits)
    return prefix + ends[0] + value + ends[1]


def _look_alike(rng: random.Random) -> str:
    """Something with letters and digits that is no secret."""
    word = lambda least, most: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(least, most)))
    number = lambda digits: "".join(rng.choices(string.digits, k=digits))
    return rng.choice(
        (
            lambda: f"20{number(2)}-0{rng.randint(1, 9)}-1{number(1)}T1{number(1)}:{number(2)}:00",
            lambda: f"v{number(1)}.{number(2)}.{number(1)}-{word(3, 5)}{number(1)}",
            lambda: f"{word(4, 9)}_{word(3, 9)}_{number(4)}.{word(3, 3)}",
            lambda: f"{word(3, 8)}.{word(3, 8)}{number(2)}@{word(4, 9)}.{word(2, 3)}",
            lambda: f"https://{word(4, 9)}.{word(2, 3)}/{word(3, 9)}/{number(3)}/{word(3, 9)}-{word(3, 9)}",
            lambda: f"{word(2, 3).upper()}-{number(4)}-{number(5)}",
            lambda: f"{word(12, 20)}{number(1)}",
            lambda: f"{word(3, 8)}{word(4, 9).capitalize()}{number(1)}",
            lambda: "-".join(word(3, 9) for _ in range(4)),
            lambda: number(rng.randint(5, 18)),
        )
    )()


def plant(text: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with made-up secrets and look-alikes between its words, about
    one for every 500 characters, and where the secrets stand."""
    gaps = [m.end() for m in re.finditer(r"\s", text)] or [len(text)]
    parts, places, size, last = [], [], 0, 0
    for gap in sorted(rng.choices(gaps, k=1 + len(text) // 500)):
        name = "".join(rng.choices(string.ascii_letters + "_", k=rng.randint(3, 12)))
        quote = rng.choice(("", "", '"', "'"))
        before = rng.choice(("", "", *(name + sign for sign in ("=", ": ", " = ", ":", " ")))) + quote
        secret = rng.random() < 0.5
        value = _made_up_secret(rng) if secret else _look_alike(rng)
        parts += [text[last:gap], before, value, quote + " "]
        start = size + gap - last + len(before)
        if secret:
            places.append((start, start + len(value)))
        size, last = start + len(value) + len(quote) + 1, gap
    return "".join(parts) + text[last:], places


def _tags(text: str, tokens: Tokens, places: list[tuple[int, int]]) -> np.ndarray:
    """Tags of the tokens in the given places."""
    tags = np.zeros(len(tokens.starts), np.int64)
    for start, end in places:
        a = len(text[:start].encode())
        inside = slice(*np.searchsorted(tokens.starts, [a, a + len(text[start:end].encode())]))
        tags[inside] = INSIDE
        if inside.start < inside.stop:
            tags[inside.start] = BEGIN
    return tags


def fit_field(texts: list[str], passes: int = 40, length: int = 64, penalty: float = 1.0) -> SecretField:
    """Maximise the penalised likelihood of the rules' and the planted tags, by Adam.

    Texts are cut into chains of ``length`` tokens; forward-backward runs over
    all chains at once.
    """
    columns, tags = [np.zeros((len(TABLES), 0), np.int32)], [np.zeros(0, np.int64)]
    planting = random.Random(9)
    for text in texts:
        text, places = plant(text, planting)
        tokens = tokenize(text.encode())
        columns.append(tokens.features)
        tags.append(_tags(text, tokens, places + [(value, end) for _, _, end, value in rule_spans(text)]))
    features, gold = np.concatenate(columns, 1), np.concatenate(tags)
    count = features.shape[1] // length
    field = SecretField(np.zeros((sum(TABLES), 3)), np.zeros((3, 3)))
    if not count or not gold.any():
        field.weights[: TABLES[0], OUTSIDE] = 100  # nothing to learn from: all outside
        return field
    features, gold = features[:, : count * length], gold[: count * length]
    rng = np.random.default_rng(5)
    flat = [offset + column for offset, column in zip(_offsets(), features)]
    truth = np.eye(3)[gold]
    chains = gold.reshape(count, length)
    pairs = np.bincount((chains[:, :-1] * 3 + chains[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    moments = [np.zeros_like(field.weights), np.zeros_like(field.weights), np.zeros((3, 3)), np.zeros((3, 3))]
    for step in range(1, passes + 1):
        shown = [np.flatnonzero(rng.random(len(gold)) >= HIDDEN) for _ in flat]
        scores = np.zeros((len(gold), 3))
        for rows, seen in zip(flat, shown):
            scores[seen] += field.weights[rows[seen]]
        scores = scores.reshape(count, length, 3)
        scores = np.exp(scores - scores.max(2, keepdims=True))
        moves = np.exp(field.steps)
        forward, backward = np.empty_like(scores), np.ones_like(scores)
        now = scores[:, 0]
        for at in range(length):
            now = (now @ moves) * scores[:, at] if at else now
            now = now / now.sum(1, keepdims=True)
            forward[:, at] = now
        expected = np.zeros((3, 3))
        for at in range(length - 2, -1, -1):
            later = scores[:, at + 1] * backward[:, at + 1]
            joint = forward[:, at, :, None] * moves * later[:, None, :]
            expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            back = later @ moves.T
            backward[:, at] = back / back.sum(1, keepdims=True)
        belief = forward * backward
        belief = (belief / belief.sum(2, keepdims=True)).reshape(-1, 3)
        slope = np.zeros_like(field.weights)
        for tag in range(3):
            missing = truth[:, tag] - belief[:, tag]
            for rows, seen in zip(flat, shown):
                slope[:, tag] += np.bincount(rows[seen], missing[seen], len(slope))
        for part, gain, m, v in (
            (field.weights, slope - penalty * field.weights, *moments[:2]),
            (field.steps, pairs - expected - penalty * field.steps, *moments[2:]),
        ):
            m += 0.1 * (gain - m)
            v += 0.02 * (gain * gain - v)
            part += 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
    return field


def secret_spans(text: str | None, field: SecretField) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start, then kind as in KINDS.

    The field's own findings have kind ``tagged``; they hold SHORTEST
    characters or more, a digit and a letter, and touch no rule's match.
    """
    text = text or ""
    rules = rule_spans(text)
    tokens = tokenize(raw := text.encode())
    tags = viterbi(field.emissions(tokens.features), field.steps)
    found = [(start, KINDS.index(kind), end) for kind, start, end, _ in rules]
    covered = np.zeros(len(text), bool)
    for _, start, end, _ in rules:
        covered[start:end] = True
    points = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)  # characters up to each byte
    at, marked = 0, np.flatnonzero(tags)
    while at < len(marked):
        first = last = marked[at]
        at += 1
        while at < len(marked) and marked[at] == last + 1 and tags[marked[at]] == INSIDE and tokens.starts[last + 1] == tokens.ends[last]:
            last, at = marked[at], at + 1
        value = raw[tokens.starts[first] : tokens.ends[last]].decode()
        if len(value) < SHORTEST or not re.search("[0-9]", value) or not re.search("[A-Za-z]", value):
            continue
        start = int(points[tokens.starts[first]]) - 1
        end = start + len(value)
        if not covered[start:end].any():
            found.append((start, len(RULES), end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def fit_secrets(docs: DataFrame, max_rows: int = 500, max_chars: int = 3_000_000) -> SecretField:
    """Fit on at most ``max_rows`` texts with an assignment and as many without,
    the first by a hash of their id, of up to ``max_chars`` characters together."""
    cue = F.coalesce(F.col("text").rlike(LIKELY), F.lit(False))
    marked = stored(docs.select("doc_id", cue.alias("cue")), "likely-secrets")
    chosen = [hashed_sample(marked.where(F.col("cue") == has), max_rows) for has in (True, False)]
    ids = chosen[0].union(chosen[1]).select("doc_id").distinct()  # 2 * max_rows at most
    return fit_field(sampled_texts(docs, ids, 2 * max_rows, max_chars)["text"].tolist())


def find_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """``(doc_id, spans)`` of every row, from its whole text.

    ``spans`` lists each finding's kind and place, by start, then kind.  Null
    and empty texts have an empty list.  Only ``doc_id`` and ``text`` are
    read; repeated rows give repeated results.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in secret_spans(t, field)] for t in texts], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))
