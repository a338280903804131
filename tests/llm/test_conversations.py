"""Conversation repair against searches that try every edit."""

import hashlib
import itertools
import random
import re

import pytest

from tracelens.llm.conversations import RepairedConversations
from tracelens.llm.turn_edits import cheapest_edits, edits_cost

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """Cost, edits and roles of every way to edit a few turns, up to two insertions at each place."""
    inserted = [("I" * n, roles) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    ways = [(0, "", "")]
    for turn in turns:
        options = [(4, "D", "")]
        if turn != "x":
            broken = 3 * turn.isupper()
            options += [(broken, "K", turn.lower()), (3 + broken, "R", "u"), (3 + broken, "R", "a")]
        ways = [
            (cost + 3 * len(i) + c, edits + i + e, roles + "".join(r) + now)
            for cost, edits, roles in ways for i, r in inserted for c, e, now in options
        ]
    return [(cost + 3 * len(i), edits + i) for cost, edits, roles in ways for i, r in inserted if LEGAL.fullmatch(roles + "".join(r))]


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_least_of_all(length):
    rng = random.Random(length)
    cases = list(itertools.product("suaoSUAOx", repeat=length))
    for turns in rng.sample(cases, min(len(cases), 12 if length == 3 else 81)):
        turns = "".join(turns)
        edits = cheapest_edits(turns)
        assert (edits_cost(turns, edits), edits) == min(every_repair(turns)), turns


def step_by_step(turns):
    """The same by a table that keeps the whole edits to every state."""
    ends = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    best = {"": (0, "")}

    def insert(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                after = "a" if state == "u" else "u"
                best[after] = min(best.get(after, (1e9, "")), (cost + 3, edits + "I"))
        return best

    for turn in turns:
        new = {}
        for state, (cost, edits) in insert(best).items():
            after = "a" if state == "u" else "u"
            options = [(state, 4, "D")]
            if turn != "x":
                broken = 3 * turn.isupper()
                options.append((after, 3 + broken, "R"))
                if turn.lower() in ends[state]:
                    options.append((turn.lower(), broken, "K"))
            for to, c, e in options:
                new[to] = min(new.get(to, (1e9, "")), (cost + c, edits + e))
        best = new
    return min(way for state, way in insert(best).items() if state in ("", "a"))


def test_long_conversations_meet_in_the_middle():
    rng = random.Random(1)
    for length in [5, 17, 64] * 20 + [301]:
        turns = "".join(rng.choices("suaoSUAOx", [1, 9, 9, 1, 1, 2, 2, 1, 2], k=length))
        edits = cheapest_edits(turns)
        assert (edits_cost(turns, edits), edits) == step_by_step(turns)
    assert cheapest_edits("ua" * 20_000) == "K" * 40_000


def test_reports_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! "), (1, 5, "assistant", "Hi! "), (1, 6, "user", "cut of"),
        (2, None, None, None), (2, None, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."),
        (None, 1, "tool", "x."), (None, 2, "assistant", "Yes.\n"), (3, 7, "user", ""),
    ]
    frame = spark.createDataFrame([(*r, "extra", "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string, conv string")
    repaired = RepairedConversations(frame)
    found = {r.conv_id: r[1:] for r in repaired.reports().collect()}

    def digest(*turns):
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD", digest("system:Be kind.", "user:Hello?", "assistant:Hi! ")),
        2: (0, 1, 1, 0, 3, 11, "DKRD", digest("user:One.", "assistant:Two.")),
        None: (0, 0, 0, 0, 1, 3, "RK", digest("user:x.", "assistant:Yes.\n")),
        3: (0, 1, 0, 0, 0, 4, "D", digest()),
    }
    turns = sorted(tuple(r) for r in repaired.turns_after().where("conv_id = 2").collect())
    assert turns == [(2, 0, "user", "One."), (2, 1, "assistant", "Two.")]


def test_no_conversations(spark):
    repaired = RepairedConversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert repaired.reports().count() == 0 == repaired.turns_after().count()


def test_inserted_turns_are_empty(spark):
    frame = spark.createDataFrame([("a", 0, "assistant", "Made up."), ("a", 1, "user", "Really?"), ("a", 2, "assistant", "Yes.")], "conv_id string, turn int, role string, text string")
    repaired = RepairedConversations(frame)
    assert repaired.reports().first().audit == "IKKK"
    assert [tuple(r)[1:] for r in repaired.turns_after().orderBy("place").collect()][:2] == [(0, "user", ""), (1, "assistant", "Made up.")]
