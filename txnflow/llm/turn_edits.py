"""Cheapest edits that turn a conversation's roles into `s?(ua)+` or nothing, by precomputed blocks.

The state is the last role kept (none, system, user, assistant), and a vector
holds what each state still has to pay. Less their minimum, only some dozen
different vectors occur. So what a block of turns does to a vector is looked up
instead of worked out: the end costs run backward over whole blocks, and only
the blocks' inner vectors are worked out again to read the edits forward.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a role that may follow, by current state; None where it may not.
FOLLOWS = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "o": (None,) * 4}
# The only role that an edit can put next: user, or assistant after user.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# A turn that must go, then one per role with its text whole, then the same with truncated text.
SYMBOLS = "xsuaoSUAO"
BLOCK = 4
AT_END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def turn_costs(symbol: str, after: Vector) -> Vector:
    """Costs before a turn from the costs after it."""
    costs = [DELETE + after[q] for q in range(4)]
    if symbol != "x":
        more = TRUNCATED * symbol.isupper()
        for q, kept in enumerate(FOLLOWS[symbol.lower()]):
            costs[q] = min([costs[q], REROLE + more + after[NEXT[q]]] + ([more + after[kept]] if kept is not None else []))
    return tuple(min(costs[q], INSERT + costs[NEXT[q]], 2 * INSERT + costs[NEXT[NEXT[q]]]) for q in range(4))


class BlockTables:
    """All vectors that can occur, and for each block of turns the vector and cost it leads to."""

    def __init__(self) -> None:
        self.vectors = [AT_END]
        number, rows = {AT_END: 0}, []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in SYMBOLS:
                costs = turn_costs(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append((number[costs], least))
            rows.append(row)
        self.turn_vector, self.turn_cost = np.array(rows).transpose(2, 1, 0)
        vector, cost = self.turn_vector, self.turn_cost
        for _ in range(BLOCK - 1):  # one more turn in front of every block
            vector, cost = (self.turn_vector[:, vector].reshape(-1, len(self.vectors)),
                            (self.turn_cost[:, vector] + cost).reshape(-1, len(self.vectors)))
        self.block_vector, self.block_cost = vector.tolist(), cost.tolist()


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


@lru_cache(maxsize=200_000)
def trace(block: str, right: int, state: int) -> tuple[tuple[str, ...], tuple[int, ...]]:
    """The edits at each turn of a block, the least letters first among equal costs, and the state after each turn."""
    after = [tables().vectors[right]]
    for symbol in reversed(block):
        after.append(turn_costs(symbol, after[-1]))
    edits, states = [], []
    for symbol in block:
        before, rest, edit = after.pop(), after[-1], ""
        while not edit or edit[-1] == "I":
            due, more = before[state], TRUNCATED * symbol.isupper()
            kept = FOLLOWS[symbol.lower()][state] if symbol != "x" else None
            if due == DELETE + rest[state]:
                edit += "D"
            elif due == INSERT + before[NEXT[state]]:
                edit, state = edit + "I", NEXT[state]
            elif kept is not None and due == more + rest[kept]:
                edit, state = edit + "K", kept
            else:
                edit, state = edit + "R", NEXT[state]
        edits.append(edit)
        states.append(state)
    return tuple(edits), tuple(states)


def cheapest_edits(symbols: str) -> tuple[int, list[str], list[int], str]:
    """Total cost, the edits at each turn (insertions before it first), the state after each, and insertions at the end."""
    known, vector, total = tables(), 0, 0
    blocks = [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    rights = []
    for block in reversed(blocks):
        rights.append(vector)
        if len(block) == BLOCK:
            at = reduce(lambda n, symbol: n * len(SYMBOLS) + SYMBOLS.index(symbol), block, 0)
            vector, cost = known.block_vector[at][vector], known.block_cost[at][vector]
            total += cost
        else:
            for symbol in reversed(block):
                at = SYMBOLS.index(symbol)
                total += int(known.turn_cost[at, vector])
                vector = int(known.turn_vector[at, vector])
    total += known.vectors[vector][START]
    edits, states, state = [], [], START
    for block in blocks:
        found, passed = trace(block, rights.pop(), state)
        edits += found
        states += passed
        state = passed[-1]
    return total, edits, states, "I" * (AT_END[state] // INSERT)
