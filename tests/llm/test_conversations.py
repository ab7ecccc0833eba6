"""Conversation repair against a search over all edits; the chats are made up for the test, faults included."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np

from lakeferry.llm import conversations as repair

AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COLUMNS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def cheapest(rows: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, tuple[str, ...]]:
    """The first (cost, letters) that a search over all edits reaches."""
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, i, state, lines = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in (0, 3):
            return cost, letters, lines
        steps = [("I", 5, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, state, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                steps += [("K", extra, i + 1, role, text)] + [("R", 1 + extra, i + 1, r, text) for r in ("user", "assistant")]
        for letter, price, after, role, text in steps:
            if (state, role[:1]) in AFTER:
                heapq.heappush(heap, (cost + price, letters + letter, after, AFTER[state, role[:1]], (*lines, f"{role}:{text}")))


def by_hand(rows: list[tuple]) -> set[tuple]:
    chats, found = defaultdict(list), set()
    for conv, turn, role, text in rows:
        chats[conv].append((turn, role or " ", " " if text is None else text))
    for conv, chat in chats.items():
        chat.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        turns, seen, faults = {t for t, _, _ in chat} - {None}, set(), []
        for _, role, text in chat:
            shown = text.strip(repair.WHITE)
            faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, letters, lines = cheapest([r[1:] for r in chat], faults)
        found.add((
            conv, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(chat, chat[1:])),
            cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        ))
    return found


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(3)
    texts = ["Hi.", "Well?", "cut off", "", " \t\n", None, "Yes!  ", "é."]
    roles = ["user", "assistant", "system", "tool", None]
    rows = [
        (conv if conv else None, draw.choice([None, *range(9)]), draw.choices(roles, [8, 8, 2, 1, 1])[0], draw.choice(texts) or None)
        for conv in range(150) for _ in range(draw.randint(1, 9))
    ]
    rows += [(500, 0, "user", "Same."), (500, 0, "user", "Same."), (501, 2**40, "assistant", "x" * 300_000), (501, -5, "user", "Hi.")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, Audit int")
    found = repair.repaired_conversations(frame)
    assert found.columns == list(COLUMNS)
    assert {tuple(r) for r in found.collect()} == by_hand(rows)
    assert repair.repaired_conversations(frame.limit(0)).collect() == []


def test_long_conversations_are_repaired_in_pieces(monkeypatch):
    draw = np.random.default_rng(1)
    codes = draw.integers(0, 16, 3000)
    first = np.array([0, 1, 40, 2100])
    whole = repair.least_edits(codes, first, repair.Costs())
    for piece in (7, 50, 2060):
        monkeypatch.setattr(repair, "PIECE", piece)
        assert repair.least_edits(codes, first, repair.Costs()) == whole
