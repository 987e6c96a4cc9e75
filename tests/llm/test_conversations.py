from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tickgate.llm import conversation_repair
from tickgate.llm.conversation_repair import Repair, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, repeated string"


def plain_repair(turns):
    """Cheapest edits over (role initial, fault) by exhaustive search in the order of (cost, names)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, names, place, said = heapq.heappop(heap)
        state = (place, said[-1:])
        if place == len(turns) and said[-1:] in ("", "a"):
            return cost, names
        if state in done:
            continue
        done.add(state)
        following = "a" if said[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 3, names + "I", place, said + following))
        if place == len(turns):
            continue
        role, fault = turns[place]
        heapq.heappush(heap, (cost + 4, names + "D", place + 1, said))
        if fault in ".t":
            extra = 3 * (fault == "t")
            if role == following or (role == "s" and not said):
                heapq.heappush(heap, (cost + extra, names + "K", place + 1, said + role))
            heapq.heappush(heap, (cost + 3 + extra, names + "R", place + 1, said + following))
    return None


def made_up_turns(rnd, count):
    return tuple(
        (("ua"[place % 2] if rnd.random() < 0.8 else rnd.choice("sua ")) + rnd.choices(".tdb", [8, 1, 1, 1])[0]) for place in range(count)
    )


def test_search_finds_the_first_of_the_cheapest_repairs():
    rnd = random.Random(1)
    for _ in range(1500):
        turns = made_up_turns(rnd, rnd.randrange(25))
        assert cheapest_edits(turns) == plain_repair(turns)


@pytest.mark.parametrize("block", [3, 20])
def test_blocks_of_a_long_conversation_give_the_same_repair(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    rnd = random.Random(2)
    texts = {".": "Said.", "t": "cut of", "d": "Said.", "b": " \t"}
    for _ in range(150):
        turns = made_up_turns(rnd, rnd.randrange(120))
        repair, most = Repair(), 0
        for place, (role, fault) in enumerate(turns):
            repair.read(place, role.strip(), texts[fault], fault == "d")
            most = max(most, len(repair.waiting))
        assert repair.result()[5:7] == plain_repair(turns)
        assert most <= 4 * block + 20


def test_conversations_are_repaired(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Hi!"),
        (2, 0, "system", "Be kind."),
        (2, 2, "assistant", "What is it?"),
        (2, 3, "user", "It is "),
        (2, 3, "user", "It is "),
        (3, None, None, None),
        (4, 5, "assistant", "Alone."),
        (None, 0, "user", "Lost?"),
        (None, None, "user", "Lost?"),
        (5, 0, "user", "É " * 300_000 + "."),
    ]
    found = repair_conversations(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    got = {row["conv_id"]: tuple(row)[1:8] for row in found}
    assert len(found) == 6
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 1, 2, 11, "KIKDD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
        None: (0, 0, 1, 0, 1, 7, "KDI"),
        5: (0, 0, 0, 0, 0, 3, "KI"),
    }
    hashes = {row["conv_id"]: row["repaired_sha256"] for row in found}
    assert hashes[2] == hashlib.sha256(b"system:Be kind.\nuser:\nassistant:What is it?").hexdigest()
    assert hashes[3] == hashlib.sha256(b"").hexdigest()


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
