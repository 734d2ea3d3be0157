"""Conversation repair against a search by rising cost.  All messages are made up."""

import hashlib
import random
import re
from heapq import heappop, heappush

from lapse.llm.conversations import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _cheapest(rows):
    """Try edits in order of cost, then audit, until the roles are sound."""
    work = [(0, "", 0, "", [])]
    while True:
        cost, audit, at, roles, lines = heappop(work)
        if at > len(rows):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            heappush(work, (cost, audit, at + 1, roles, lines))
        if not audit.endswith("II"):
            for new in ("user", "assistant"):
                heappush(work, (cost + 2, audit + "I", at, roles + new[0], [*lines, f"{new}:"]))
        if at < len(rows):
            role, text, fault = rows[at]
            heappush(work, (cost + 3, audit + "D", at + 1, roles, lines))
            if fault in (None, "truncated"):
                more = cost + (fault == "truncated")
                heappush(work, (more, audit + "K", at + 1, roles + (role[:1] or "?"), [*lines, f"{role}:{text}"]))
                for new in ("user", "assistant"):
                    heappush(work, (more + 2, audit + "R", at + 1, roles + new[0], [*lines, f"{new}:{text}"]))


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, judged = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    count = lambda kind: sum(f == kind for _, _, f in judged)
    initials = [r[:1] for r, _, _ in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, *_cheapest(judged))


def test_repairs_equal_a_search_by_cost(spark):
    rng = random.Random(4)
    conversations = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")], 1: [(5, None, None), (None, "user", "A?")]}
    for conv_id in range(2, 40):
        conversations[conv_id] = [
            (rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(["One.", "Two", "Three!", "", " \n", "Is it?", "Vier.\n"]))
            for _ in range(rng.randint(1, 4))
        ]
    rows = [(c, *row) for c, turns in conversations.items() for row in turns]
    rng.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {c: _expected(turns) for c, turns in conversations.items()}


def test_conversations_without_messages_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id bigint")
    got = repair_conversations(none, ids).collect()
    assert {tuple(r) for r in got} == {(i, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for i in (1, None)}


def test_a_long_conversation_and_clashing_columns(spark):
    rows = [(7, t, "user" if t % 2 else "assistant", f"Message {t}." * 20, t) for t in range(5000)]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA + ", repeated long")).first()
    # The first message is the assistant's and the last the user's.
    assert (got["cost"], got["audit"]) == (4, "I" + "K" * 5000 + "I")
