"""All addresses and numbers here are made up for the tests."""

import random
import re

from lapse.llm.personal_data import find_personal_data, personal_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d) - 9 if d > "4" else 2 * int(d))
    return total % 10 == 0


def by_pattern(text):
    """The plain patterns over the whole text."""
    size = lambda m: len(re.sub("[^0-9]", "", m[0]))
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [
        ("card", *m.span())
        for m in CARD.finditer(text)
        if 13 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))
    ]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= size(m) <= 15]


def test_same_as_patterns_on_random_texts():
    rng = random.Random(1)
    parts = ["@", ".", "..", "+", "-", " ", "  ", "a", "b.c", "é", "\n", "0", "12", "255", "256", "4111111111111111"]
    parts += ["x@y.z", "1.2.3.4", "+1 (555) 123-4567", "_", "%", "()", "😀", "٣", "10.0.0.1.7"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        base = [s for s in personal_spans(text) if s[0] in ("email", "ip", "card", "phone")]
        assert base == by_pattern(text), text


def test_logins_and_accounts():
    text = "see ftp://ann:pw@host.example/x, IBAN: GB82 WEST 1234 5698 7654 32, SSN 123-45-6789, my account of 2019"
    got = [(k, text[a:b]) for k, a, b in personal_spans(text) if k in ("login", "account")]
    assert got == [
        ("login", "ftp://ann:pw@host.example"),
        ("account", "GB82 WEST 1234 5698 7654 32"),
        ("account", "123-45-6789"),
    ]


def test_cues_in_any_letter_case():
    text = "İ Social Security Number: 123-45-6789; ACCOUNT number 1234567890, Account Number: 1234567890; iban: DE89370400440532013000."
    got = [text[a:b] for k, a, b in personal_spans(text) if k == "account"]
    assert got == ["123-45-6789", "1234567890", "1234567890", "DE89370400440532013000"]
    for date in ("2019-12-31", "31-12-2019", "2019 12 31"):
        assert not personal_spans(f"my account {date}")


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.cd"), (3, "a@b.cd"), (None, "a@b.cd"), (4, "1" * 300_000 + "a@b.cd ")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, spans int, kind string")
    got = find_personal_data(docs)
    assert got.columns == ["doc_id", "spans"]
    sizes = [(r.doc_id, len(r.spans)) for r in got.collect()]
    assert sizes == [(1, 0), (2, 0), (3, 1), (3, 1), (None, 1), (4, 1)]
    assert find_personal_data(docs.limit(0)).count() == 0
