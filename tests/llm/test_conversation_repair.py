"""Conversation repair against an exhaustive search over short conversations."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from heatwise.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, id long, rows string, fault string"


def searched_edits(turns):
    """Cheapest edits by a search that always takes up the least (cost, letters) and keeps the written roles."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (at, roles if roles in ("", "s") else roles[-1])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        options = [("I", 2, at, roles + r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", 3, at + 1, roles))
            if turn != "x":
                options.append(("K", int(turn.isupper()), at + 1, roles + turn.lower()))
                options += [("R", 2 + turn.isupper(), at + 1, roles + r) for r in "ua"]
        for letter, more, to, written in options:
            heapq.heappush(heap, (cost + more, letters + letter, to, written))


def test_every_short_conversation():
    for length in range(5):
        for turns in map("".join, itertools.product("suaoxUA", repeat=length)):
            assert conversation_repair.cheapest_edits(turns) == searched_edits(turns), turns


def test_conversations_over_several_blocks():
    rng = random.Random(3)
    for _ in range(60):
        turns = "".join(rng.choices("suaoxSUAO", [1, 9, 9, 1, 2, 1, 2, 2, 1], k=rng.randint(15, 120)))
        assert conversation_repair.cheapest_edits(turns) == searched_edits(turns), turns


def test_very_long_conversation():
    cost, edits = conversation_repair.cheapest_edits("uax" * 5000)
    assert (cost, edits) == (15000, "KKD" * 5000)


def test_repaired_turns(spark):
    # made-up turns: null and repeated turn numbers, nulls, copies, cut texts, an unknown role
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello"), (1, 5, "user", " \n"), (1, 5, "user", "Hi?"),
        (2, 3, "assistant", "Yes."), (2, None, "user", "So?"),
        (3, 1, None, None),
        (4, 1, "robot", "Beep!"), (4, 2, "assistant", "Done. \n"),
        (5, 1, "user", "One?"), (5, 2, "user", "Two?"),
        (6, 1, "user", "cut"), (6, 1, "user", "cut"), (6, 2, "assistant", "Yes."),
    ]
    docs = spark.createDataFrame([(*r, 7, "x", "y") for r in rows], SCHEMA).repartition(4)
    found = {r.conv_id: tuple(r)[1:8] + ([tuple(t) for t in r.turns],) for r in conversation_repair.repair(docs).collect()}
    assert found == {
        1: (2, 1, 1, 1, 1, 7, "KKKDD", [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello")]),
        2: (0, 0, 0, 0, 0, 0, "KK", [("user", "So?"), ("assistant", "Yes.")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (0, 0, 0, 0, 1, 2, "RK", [("user", "Beep!"), ("assistant", "Done. \n")]),
        5: (0, 0, 0, 0, 1, 2, "KR", [("user", "One?"), ("assistant", "Two?")]),
        6: (0, 0, 1, 1, 1, 4, "KDK", [("user", "cut"), ("assistant", "Yes.")]),
    }


def test_empty_table(spark):
    assert conversation_repair.repair(spark.createDataFrame([], SCHEMA)).count() == 0
