"""Conversation repair against a plain search through all cheap edits. All turns here are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import conversations
from quarry.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit long"


def searched(rows):
    """Cheapest edits of (role, text, must go, truncated) rows by trying them in order of cost, then alphabet."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        # What matters of the roles so far: whether any, and the last two.
        if (at, roles[-1:], len(roles) > 0) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:], len(roles) > 0))
        for r in "ua":
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + r))
        if at < len(rows):
            role, gone, cut = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles))
            if not gone:
                heapq.heappush(heap, (cost + 3 * cut, edits + "K", at + 1, roles + (role[:1] or "?")))
                for r in "ua":
                    heapq.heappush(heap, (cost + 3 + 3 * cut, edits + "R", at + 1, roles + r))
    raise AssertionError


def judged(rows):
    """Faults of rows in order: (role, text) -> counts and what the search needs."""
    seen, out, counts = set(), [], [0, 0, 0]
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        out.append((role, fault in (0, 1), fault == 2))
    return counts, out


@pytest.mark.parametrize("piece", [3, 4096])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(monkeypatch, piece):
    monkeypatch.setattr(conversations, "ROWS_AT_ONCE", piece)
    cheapest_edits.cache_clear()
    rng = random.Random(piece)
    for _ in range(1500):
        kinds = [rng.choice([0, 1, 1, 2, 2, 2, 3, 3, 3]) + rng.choice([0, 0, 0, 4, 8]) for _ in range(rng.randint(0, 9))]
        rows = [("xsua"[k & 3], k >= 8, 4 <= k < 8) for k in kinds]
        assert cheapest_edits(bytes(kinds)) == searched(rows)[:2]
    cheapest_edits.cache_clear()


def test_a_very_long_conversation_is_repaired_in_pieces():
    cost, audit = cheapest_edits(bytes([2, 3] * 10_000 + [2]))
    assert (cost, audit) == (3, "K" * 20_001 + "I")


def test_rows_come_out_repaired(spark):
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        turn = 0
        for _ in range(rng.randint(1, 9)):
            turn += rng.choice([0, 1, 1, 1, 3])
            rows.append((conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No", "Why? \n", "", None, " \t", "Go on!", f"{turn}.", "é" * 50_000 + "."]), "extra", 5))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = audit_conversations(df)
    got = {r["conv_id"]: r for r in audits.collect()}
    repaired = defaultdict(list)
    for r in repair_conversations(df, audits).collect():
        repaired[r["conv_id"]].append((r["position"], r["role"], r["text"], r["edit"]))
    assert set(got) == set(range(60))
    for conv in range(60):
        mine = sorted(((t is not None, t or 0, r or (" " if r is None else ""), hashlib.sha256((x if x is not None else " ").encode()).digest(), x if x is not None else " ")
                       for c, t, r, x, *_ in rows if c == conv), key=lambda r: r[:4])
        counts, plain = judged([(r[2], r[4]) for r in mine])
        cost, edits, roles = searched(plain)
        turns = {r[1] for r in mine if r[0]}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        assert tuple(got[conv]) == (conv, gaps, *counts, illegal, cost, edits)
        out = sorted(repaired[conv])
        assert [r[0] for r in out] == list(range(1, len(out) + 1))
        assert "".join(r[1][0] for r in out) == roles
        assert "".join(r[3] for r in out) == edits.replace("D", "")
        assert [r[2] for r in out if r[3] != "I"] == [row[4] for row, e in zip(mine, edits.replace("I", "")) if e != "D"]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(none)
    assert audits.count() == 0 and repair_conversations(none, audits).count() == 0
