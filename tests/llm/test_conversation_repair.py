"""Conversation repair against a search over all edits; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from txnflow.llm import conversation_repair
from txnflow.llm.conversation_repair import repair_conversations
from txnflow.llm.turn_edits import cheapest_edits

SPACES = " \t\n\x0b\x0c\r"


def best_edits(turns: list[tuple[str, str]], faults: str) -> tuple[int, str, str]:
    """Least (cost, audit) and its lines, by a search over (turns read, roles so far)."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        key = (at, roles[-1:])
        if key in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(key)
        for initial, role in (("u", "user"), ("a", "assistant")):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + initial, (*lines, f"{role}:")))
            if at < len(turns) and faults[at] not in "bd":
                heapq.heappush(queue, (cost + 2 + (faults[at] == "t"), audit + "R", at + 1, roles + initial, (*lines, f"{role}:{turns[at][1]}")))
        if at < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] not in "bd":
                role, text = turns[at]
                heapq.heappush(queue, (cost + (faults[at] == "t"), audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
    raise AssertionError


def first_faults(turns: list[tuple[str, str]]) -> str:
    out = ""
    for n, (role, text) in enumerate(turns):
        told = text.rstrip(SPACES)
        out += "b" if not told else "d" if (role, text) in turns[:n] else "-" if told[-1] in ".!?" else "t"
    return out


def test_edits_of_every_short_conversation():
    names = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    for length in range(6):
        for symbols in itertools.product("xsuaoUA", repeat=length):
            turns = [(names[s.lower()], "") for s in symbols]
            faults = "".join("b" if s == "x" else "t" if s.isupper() else "-" for s in symbols)
            cost, edits, _, added = cheapest_edits("".join(symbols))
            assert (cost, "".join(edits) + added) == best_edits(turns, faults)[:2], symbols


@pytest.mark.parametrize("bits", [1, 10])
def test_repaired_conversations(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "SLICE_BITS", bits)
    rng, rows = random.Random(5), []
    for conv_id in range(60):
        for _ in range(rng.choice([1, 2, 5, 9, 30])):
            rows.append((conv_id, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "tool", "", None]),
                         rng.choice(["Yes.", "No", "", " \n", "Why? ", "é!", None, "one\ntwo."])))
    rows += rows[:40] + [(None, 1, "user", "Hi.")]
    expected = {}
    for conv_id in {r[0] for r in rows}:
        own = sorted(((r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows if r[0] == conv_id))
        turns, numbers = [(r[2], r[3]) for r in own], {r[1] for r in own if r[0]}
        faults = first_faults(turns)
        cost, audit, text = best_edits(turns, faults)
        expected[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, place int").repartition(4)
    assert {r[0]: tuple(r)[1:] for r in repair_conversations(table).collect()} == expected
    assert repair_conversations(table.limit(0)).collect() == []
