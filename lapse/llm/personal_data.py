"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits,
``://`` and identifier cues such as "IBAN".  From each anchor a small parser
expands the boundaries and validates what it finds.

=========  ==========================================================
email      address around an at-sign, with a dotted domain
ip         four dotted numbers of at most 255
card       13 to 19 digits, singly spaced or hyphened, that pass Luhn
phone      plus sign and 9 to 15 digits
login      web address that holds a user name (``scheme://user@host``)
account    IBAN, social security, passport or account number after its cue,
           in any letter case; dates are none
=========  ==========================================================

Matches of one kind never overlap, and the leftmost one counts; a candidate
that fails its validation is dropped whole.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+")
_NUMBER = re.compile(r"(?i: ?(?:number|no\.?|nr\.?|#))?[ :=]{1,3}([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
_SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
_DATE = re.compile(r"(?:[12][0-9]{3}[ -][0-9]{1,2}|[0-9]{1,2}[ -][0-9]{1,2}[ -][12][0-9]{3})(?:[ -][0-9]+)*")
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_ACCOUNT_CUES = ("iban", "ssn", "social security", "passport", "account", "konto")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in _ACCOUNT_CUES:
        automaton.add_word(cue, cue)
    for sign in ("@", "+", "://", *"0123456789"):
        automaton.add_word(sign, "0" if sign.isdigit() else sign)
    automaton.make_automaton()
    return automaton


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_account(cue: str, value: str) -> bool:
    if cue in ("ssn", "social security"):
        return _SSN.fullmatch(value) is not None
    plain = re.sub("[ -]", "", value)
    if cue == "iban":
        moved = plain[4:] + plain[:4]
        return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    return 6 <= len(_digits(plain)) and len(plain) <= 18 and not _DATE.fullmatch(value)


def _lowered(text: str) -> str:
    """The text in lower case, each character in its old place."""
    low = text.lower()  # a few letters become two characters
    return low if len(low) == len(text) else text.translate(_CAPITALS)


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind as in KINDS, then start."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the last match of a kind ended

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for at, cue in _anchors().iter(_lowered(text or "")):
        if cue == "0":
            if at >= free["ip"]:
                if m := _IP.match(text, at):
                    parts = [p.lstrip("0") or "0" for p in m.groups()]
                    take("ip", at, m.end(), all(len(p) <= 3 and int(p) <= 255 for p in parts))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                m = _CARD.match(text, at)
                number = _digits(m[0]) if 13 <= m.end() - at <= 37 else ""
                take("card", at, m.end(), 13 <= len(number) <= 19 and _luhn(number))
        elif cue == "@":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif cue == "+":
            if m := _PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif cue == "://":
            start = at - 2
            while start > free["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at - 2 and (m := _LOGIN.match(text, at - 2)):
                take("login", start, m.end(), True)
        else:
            start = at + 1 - len(cue)
            alone = start == 0 or not text[start - 1].isalnum()
            if alone and at >= free["account"] and (m := _NUMBER.match(text, at + 1)):
                if _is_account(cue, m[1]):
                    take("account", m.start(1), m.end(1), True)
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of every row, from its whole text.

    ``spans`` lists each finding's kind and place, by kind, then start.  Null
    and empty texts have an empty list.  Only ``doc_id`` and ``text`` are
    read; repeated rows give repeated results.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in personal_spans(t)] for t in texts], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))
