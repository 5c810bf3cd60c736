"""Conversation repair against a search over all audits."""

from __future__ import annotations

import functools
import hashlib
import random
import re
import sys

import pytest

from moodstream.llm.conversations import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def repaired(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and lines of the cheapest repair, ties by the audit; ``rows`` are (role, text) in order."""

    @functools.cache
    def best(i: int, state: str, added: int) -> tuple[int, str, tuple[str, ...]]:
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if added < 2:
            cost, audit, lines = best(i, NEXT[state], added + 1)
            ways.append((cost + 3, "I" + audit, (NAMES[NEXT[state]] + ":", *lines)))
        if i < len(rows):
            role, text = rows[i]
            cost, audit, lines = best(i + 1, state, 0)
            ways.append((cost + 4, "D" + audit, lines))
            if text.strip(" \t\n\v\f\r") and rows[i] not in rows[:i]:
                more = 0 if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else 3
                first = role[:1]
                if first == NEXT[state] or (state == "" and first == "s"):
                    cost, audit, lines = best(i + 1, first, 0)
                    ways.append((cost + more, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, NEXT[state], 0)
                ways.append((cost + more + 3, "R" + audit, (f"{NAMES[NEXT[state]]}:{text}", *lines)))
        return min(ways, key=lambda x: x[:2], default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    return cost, audit, list(lines)


def expected(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    cost, audit, lines = repaired(rows)
    known = [x for x in turns if x is not None]
    blank = [not re.search(r"[^\x20\x09-\x0D]", text) for _, text in rows]
    duplicate = [not b and x in rows[:i] for i, (x, b) in enumerate(zip(rows, blank, strict=True))]
    cut = [not b and not d and x[1].rstrip()[-1] not in ".!?" for x, b, d in zip(rows, blank, duplicate, strict=True)]
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return gaps, sum(blank), sum(duplicate), sum(cut), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Conversations made up for this test, with every fault; turns differ, but for exact repeats."""
    choose = random.Random(11)
    found = {}
    for conversation in range(300):
        rows, turn = [], choose.randint(-2, 3)
        for i in range(choose.choice([1, 2, 3, 4, 5, 6, 9, 14])):
            role = choose.choices(["user", "assistant", "system", "tool", ""], [9, 9, 3, 1, 1])[0]
            text = choose.choice(["", " \n", "yes", "yes.", "No! ", f"w{i}", f"w{i}.", f"w{i}?", f"w{i}."])
            turn += choose.choice([1, 1, 1, 2, 5])
            rows += [(turn if i or conversation % 7 else None, role, text)] * choose.choice([1, 1, 1, 1, 2, 3])
        found[conversation] = rows
    return found


@pytest.mark.parametrize("part_rows", [50_000, 40])
def test_repairs_equal_a_search_over_all_audits(spark, conversations, part_rows):
    rows = [(c, *x, "extra column") for c, messages in conversations.items() for x in messages]
    random.Random(1).shuffle(rows)
    found = {x["conv_id"]: tuple(x)[1:] for x in repair_report(spark.createDataFrame(rows, SCHEMA), part_rows).collect()}
    assert len(found) == len(conversations)
    for c, messages in conversations.items():
        assert found[c] == expected([x[0] for x in messages], [x[1:] for x in messages]), messages


def test_a_conversation_over_many_parts_is_repaired_as_one(spark):
    choose = random.Random(5)
    roles = choose.choices(["user", "assistant", "system"], [5, 5, 1], k=700)
    messages = [(i, role, choose.choice(["so", "so on.", f"w{i}", f"w{i}.", f"w{i}!"])) for i, role in enumerate(roles)]
    report = repair_report(spark.createDataFrame([(1, *x, None) for x in messages], SCHEMA), part_rows=20).collect()
    sys.setrecursionlimit(20_000)
    assert tuple(report[0])[1:] == expected([*range(700)], [x[1:] for x in messages])


def test_odd_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 1, "user", "no conversation.", ""), (1, None, None, None, ""), (2, 0, "user", "x" * 3_000_000 + ".", ""), (2, 1, None, "no role.", "")]
    found = {x["conv_id"]: x for x in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["cost"], found[1]["audit"]) == (0, 1, 4, "D")
    assert found[1]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[2]["audit"] == "KR"
