"""The repair of conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from flowlane.llm import conversations
from flowlane.llm.conversations import (
    conversation_digests,
    plan_repairs,
    repair_reports,
    repaired_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string, block int"


def plain_repair(rows: list[tuple]) -> dict:
    """Faults and cheapest edits of one conversation, by trying every edit of every turn."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x, _ in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i: int, end: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(rows) and end in ("", "a") else []

        def add(cost: int, letter: str, line: tuple, rest: tuple | None) -> None:
            if rest:
                ways.append((cost + rest[0], letter + rest[1], line + rest[2]))

        role = "assistant" if end == "u" else "user"
        if inserted < 2:
            add(5, "I", (f"{role}:",), best(i, role[0], inserted + 1))
        if i < len(rows):
            add(2, "D", (), best(i + 1, end, inserted))
            if faults[i] in (None, "truncated"):
                _, was, text = rows[i]
                more = 5 * (faults[i] == "truncated")
                if was[:1] == role[0] or (was[:1] == "s" and end == ""):
                    add(more, "K", (f"{was}:{text}",), best(i + 1, was[0], inserted))
                add(more + 1, "R", (f"{role}:{text}",), best(i + 1, role[0], inserted))
        return min(ways, default=None)

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired_sha256": sha256("\n".join(lines).encode()).hexdigest() if lines else None}


def invented(conversations: int, longest: int) -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for conv in range(conversations):
        roles = ["user", "assistant"] * longest
        for i in range(draw.randint(1, longest)):
            role = draw.choice(["user", "assistant", "system", None, "tool"]) if draw.random() < 0.3 else roles[i]
            text = draw.choice(["Yes.", "No!\n", "Why?", "", " \n", "cut off", None, f"Number {i}.", f"é {i}?"])
            rows.append((conv, draw.choice([i, i, i, i, i + 1, None]), role, text, i))
    return rows + rows[::7]


@pytest.mark.parametrize("block_turns", [16, 3])
def test_repairs_equal_a_full_search(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    rows = invented(300, 9)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = plan_repairs(turns)
    digests = {r.conv: r.repaired_sha256 for r in
               conversation_digests(repaired_turns(turns, repairs)).collect()}
    got = {r.conv: r.asDict() | {"repaired_sha256": digests.get(r.conv)}
           for r in repair_reports(repairs).collect()}
    assert len(got) == 300
    for conv, found in got.items():
        own = [row for row in rows if row[0] == conv]
        # Ties of turn and role are in order of their texts, which these short texts show whole.
        assert found == {"conv": conv} | plain_repair(own), own


def test_one_long_conversation_is_cut_and_joined_again(spark):
    rows = [(None, i, ("user", "assistant")[i % 2], f"Turn {i}.", 0) for i in range(5000) if i % 97]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = plan_repairs(turns)
    report = repair_reports(repairs).collect()[0]
    kept = repaired_turns(turns, repairs).orderBy("place").collect()
    assert repairs.count() > 300 and len(report.audit) == len(rows) and report.gaps == 51
    assert re.fullmatch("(ua)+", "".join(row.role[0] for row in kept))
    assert [row.place for row in kept] == list(range(len(kept)))
    # Every missing turn leaves two of one role in a row, and dropping or re-roling one costs least.
    assert report.cost == plain_cost([row[2][0] for row in rows])


def plain_cost(roles: list[str]) -> int:
    costs = {"": 0}
    for role in roles:
        new = {end: cost + 2 for end, cost in costs.items()}
        for end, cost in costs.items():
            wanted = "a" if end == "u" else "u"
            new[wanted] = min(new.get(wanted, 10**9), cost + (role != wanted))
        costs = new
    return min(costs.get("", 10**9), costs.get("a", 10**9))


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = plan_repairs(turns)
    assert repair_reports(repairs).count() == repaired_turns(turns, repairs).count() == 0
