"""Conversation repair against a plain search that spells out every edit."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from shopscope.llm.conversation_repair import repair, summarize

BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")


def plain_repair(turns: list[tuple]) -> tuple:
    """Faults, cheapest edits (of these the first in ASCII order) and the repaired lines."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    faults, seen = [], set()
    for _, role, text in turns:
        said = BLANK.sub("", text) if not BLANK.match(text) else ""
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said.rstrip(" \t\n\r\f\v")[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        if fault:
            counts[fault] += 1

    @lru_cache(None)
    def best(i: int, last: str, budget: int) -> tuple | None:
        """(cost, audit, lines) from turn ``i`` on, after a turn with this initial; ``budget`` bounds added turns."""
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def then(cost, letter, line, j, initial, left):
            rest = best(j, initial, left)
            if rest:
                options.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        follows = "assistant" if last == "u" else "user"
        if budget:
            then(5, "I", f"{follows}:", i, follows[0], budget - 1)
        if i < len(turns):
            _, role, text = turns[i]
            then(2, "D", None, i + 1, last, 2)
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                then(1 + extra, "R", f"{follows}:{text}", i + 1, follows[0], 2)
                if role[:1] == follows[0] or (role[:1] == "s" and last == ""):
                    then(extra, "K", f"{role}:{text}", i + 1, role[:1], 2)
        return min(options, default=None)

    cost, audit, lines = best(0, "", 2)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


# Made-up turns: odd roles and nulls, with texts that are whole, cut short, blank or said before.
ROLES = ["system", "user", "assistant", "assistant", "user", "tool", "", None]
TEXTS = ["Yes.", "No!", "Is it?  ", "cut off", "", "  \n", None, "é.", "Well. And"]


def conversations() -> dict:
    chance = random.Random(3)
    found = {i: [(t, chance.choice(ROLES), f"{chance.choice(['', *'abcdefg'])}{x}" if (x := chance.choice(TEXTS)) else x) for t in sorted(chance.sample(range(30), chance.randint(1, 12)))] for i in range(150)}
    found[None] = [(None, "user", "Hello."), (2, "assistant", "Hello.")]
    # Long stretches of nothing to keep, of cut turns and of sound pairs.
    found[900] = [*((t, "user", "") for t in range(20)), *((t, "user", f"cut {t}") for t in range(20, 45)), *((t, "ua"[t % 2] + "ser", f"Yes {t}.") for t in range(45, 80))]
    found[901] = [(t, ("user", "assistant")[t % 2], f"No {t}.") for t in range(61)]
    return found


@pytest.mark.parametrize("size", [4, 8192])
def test_repair_equals_plain_search(spark, size):
    wanted = conversations()
    rows = [(i, t, role, text, "x") for i, turns in wanted.items() for t, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in summarize(repair(turns, size)).collect()}
    assert found == {i: plain_repair(turns) for i, turns in wanted.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize(repair(none)).count() == 0
