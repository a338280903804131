"""The cheapest edits that bring the turns of a conversation into a legal order.

A legal conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Four states follow from that: nothing said yet, and
the system, the user or the assistant spoke last. The edits are found by
Hirschberg's divide and conquer: costs from the start and from the end meet in
the middle as vectors of four states, the best crossing splits the conversation,
and both halves are solved alike. Memory grows with the conversation by one
letter a turn.

Turns are letters: ``s``, ``u`` or ``a`` for the role, ``o`` for any other,
a capital if the text breaks off, and ``x`` if the turn has to go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Cost of a turn that stays although its text breaks off.
BROKEN = 3

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: State after a turn that an edit gives a role, and that role.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
MAY_FOLLOW = {("s", NOTHING), ("u", NOTHING), ("u", SYSTEM), ("u", ASSISTANT), ("a", USER)}
#: Turns missing at the end, by state.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


@lru_cache
def moves(turn: str) -> list[tuple[int, str, int, int]]:
    """All ways past one turn: state before, edits (insertions first), state after, cost."""
    found = []
    for before in range(4):
        state = before
        for inserted in range(3):
            edits, cost = INSERT * inserted, COSTS[INSERT] * inserted
            found.append((before, edits + DELETE, state, cost + COSTS[DELETE]))
            if turn != "x":
                cost += BROKEN * turn.isupper()
                if (turn.lower(), state) in MAY_FOLLOW:
                    found.append((before, edits + KEEP, SPEAKERS[turn.lower()], cost))
                found.append((before, edits + REROLE, NEXT[state], cost + COSTS[REROLE]))
            state = NEXT[state]
    return found


@lru_cache(maxsize=100_000)
def forward(vector: tuple, turn: str) -> tuple:
    """Costs after one more turn. A state has its cost above the least and the rank of its edits in ASCII order.

    The edits to each state end with the same turn, so none is the start of
    another's, and their order never changes again.
    """
    best: dict[int, tuple] = {}
    for before, edits, after, cost in moves(turn):
        if vector[before]:
            way = (vector[before][0] + cost, vector[before][1], edits)
            best[after] = min(way, best.get(after, way))
    least = min(way[0] for way in best.values())
    order = sorted(way[1:] for way in best.values())
    return tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else None for s in range(4))


@lru_cache(maxsize=100_000)
def backward(vector: tuple, turn: str) -> tuple:
    """Costs from before one more turn to the end, above the least of them."""
    costs = [float("inf")] * 4
    for before, _, after, cost in moves(turn):
        costs[before] = min(costs[before], cost + vector[after])
    return tuple(c - min(costs) for c in costs)


def _from(state: int) -> tuple:
    return tuple((0, 0) if s == state else None for s in range(4))


def _between(turns: str, start: int, end: int) -> Iterator[str]:
    """The cheapest edits from one state to another, the least in ASCII order."""
    if len(turns) == 1:
        yield min((cost, edits) for before, edits, after, cost in moves(turns) if (before, after) == (start, end))[1]
    elif turns:
        left, right = turns[: len(turns) // 2], turns[len(turns) // 2 :]
        so_far = reduce(forward, left, _from(start))
        to_go = reduce(backward, reversed(right), tuple(0 if s == end else float("inf") for s in range(4)))
        crossing = min((so_far[s][0] + to_go[s], so_far[s][1], s) for s in range(4) if so_far[s])[2]
        yield from _between(left, start, crossing)
        yield from _between(right, crossing, end)


def cheapest_edits(turns: str) -> str:
    """One letter for each edit, in order: delete, insert, keep or rerole."""
    ends = reduce(forward, turns, _from(NOTHING))
    last = min((ends[s][0] + COSTS[INSERT] * MISSING[s], ends[s][1], s) for s in range(4) if ends[s])[2]
    return "".join(_between(turns, NOTHING, last)) + INSERT * MISSING[last]


def edits_cost(turns: str, edits: str) -> int:
    kept = zip(turns, edits.replace(INSERT, ""))
    return sum(COSTS[e] for e in edits) + BROKEN * sum(t.isupper() and e != DELETE for t, e in kept)


def edited(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; inserted turns have no text."""
    state, turns = NOTHING, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            state = SPEAKERS[role[0]]
        elif edit != DELETE:
            state = NEXT[state]
            role = ROLES[state]
        if edit != DELETE:
            yield role, text
