"""Repair of conversations: the cheapest edits that restore the order of speakers.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Blank turns and repeated ones have to go; cut
off ones may stay at a price. Which turns to keep, relabel, delete or insert is
found by iterative-deepening A*.

Rows stream through the search in the order of their turns. A long conversation
is searched in blocks: the edits that all promising ways through a block have in
common are settled, and their rows are let go. So memory depends on the block,
not on the conversation.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation that are searched at once, and blocks whose repair a worker remembers.
BLOCK = 128
REMEMBERED = 50_000

DELETE, INSERT, KEEP, RELABEL = "DIKR"
DELETE_COST, INSERT_COST, RELABEL_COST, TRUNCATED_COST = 4, 3, 3, 3

# What has been said last: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Who speaks next in each state; only at the start a system turn may stand instead.
NEXT = (USER, USER, ASSISTANT, USER)
# Extra cost at which one state can do whatever another can.
BRIDGES = {(ASSISTANT, START): 4, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 3, (USER, ASSISTANT): 3}

SOUND, TRUNCATED, DUPLICATE, BLANK = ".tdb"
WHITE_SPACE = "\x20\t\n\x0b\x0c\r"
NEVER = 1 << 60

RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at a turn, in ASCII order: name, cost, turns used up, state after it.

    A turn is its role's initial and its fault, or empty behind the last one.
    """
    insert = (INSERT, INSERT_COST, 0, NEXT[state])
    if not turn:
        return [insert]
    found = [(DELETE, DELETE_COST, 1, state), insert]
    if turn[1] in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if turn[1] == TRUNCATED else 0
        said = INITIALS.get(turn[0])
        if said == NEXT[state] or (said == SYSTEM and state == START):
            found.append((KEEP, extra, 1, said))
        found.append((RELABEL, RELABEL_COST + extra, 1, NEXT[state]))
    return found


EDITS = {(role + fault, state): _edits(role + fault, state) for role in "sua " for fault in ".tdb" for state in STATES}
EDITS |= {("", state): _edits("", state) for state in STATES}


def _least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    return min(cost for state in STATES for _name, cost, used, _after in EDITS[turn, state] if used)


@lru_cache(REMEMBERED)
def cheapest_edits(turns: tuple[str, ...], state: int = START, goal: int | None = None) -> tuple[int, str]:
    """Cost and names of the cheapest edits from a state on; of equally cheap ones, the first in ASCII order.

    They end in a complete conversation or, with a goal, in that state right
    after the last turn; the goal must be one of `_goals`. Depth-first searches run under rising
    cost bounds. `least` is the table of failed states: it holds what each needs
    at least, and a search enters a state only with that much left.
    """
    end, ahead = len(turns), 0
    least = {(end, s): 0 if goal in (None, s) else NEVER for s in STATES}
    for place in range(end - 1, -1, -1):
        ahead += _least_cost(turns[place])
        least |= {(place, s): ahead for s in STATES}
    accepting = {(end, goal)} if goal is not None else {(end, START), (end, ASSISTANT)}
    read = (*turns, "")

    def search(place: int, state: int, left: int) -> str | None:
        if (place, state) in accepting:
            return ""
        needed = NEVER
        for name, cost, used, after in EDITS[read[place], state]:
            child = (place + used, after)
            if cost + least[child] <= left:
                rest = search(*child, left - cost)
                if rest is not None:
                    return name + rest
            needed = min(needed, cost + least[child])
        least[place, state] = needed
        return None

    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * end + 1000))
    while True:
        bound = least[0, state]
        found = search(0, state, bound)
        if found is not None:
            return bound, found


def _goals(turns: tuple[str, ...], state: int) -> set[int]:
    """States that edits of these turns can end in."""
    opened = {SYSTEM} if state == START and {"s" + SOUND, "s" + TRUNCATED} & set(turns) else set()
    return {state, USER, ASSISTANT} | opened


def settled_edits(turns: tuple[str, ...], state: int) -> str:
    """The edits with which every cheapest repair starts, whatever turns follow."""
    ways = {goal: cheapest_edits(turns, state, goal) for goal in _goals(turns, state)}
    beaten = {b for (a, b), extra in BRIDGES.items() if a in ways and b in ways and ways[a][0] + extra < ways[b][0]}
    return commonprefix([names for goal, (_cost, names) in ways.items() if goal not in beaten])


class Repair:
    """Reads the turns of one conversation in order and repairs them."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.distinct_turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.said_any = hashlib.sha256(), False
        self.waiting: list[tuple[str, str, str]] = []
        self.state, self.search_at = START, BLOCK

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.distinct_turns += 1
        initial = role[:1] or " "
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = initial
        ending = text.rstrip(WHITE_SPACE)[-1:]
        fault = BLANK if not ending else DUPLICATE if repeated else SOUND if ending in ".!?" else TRUNCATED
        if fault != SOUND:
            self.faults[fault] += 1
        self.waiting.append(((initial if initial in INITIALS else " ") + fault, role, text))
        if len(self.waiting) > self.search_at:
            self._apply(settled_edits(self._marks(), self.state))
            self.search_at = len(self.waiting) + BLOCK

    def _marks(self) -> tuple[str, ...]:
        return tuple(mark for mark, _role, _text in self.waiting)

    def _apply(self, names: str) -> None:
        self.audit.append(names)
        place = 0
        for name in names:
            mark, role, text = self.waiting[place] if place < len(self.waiting) else ("", "", "")
            _name, cost, used, state = next(edit for edit in EDITS[mark, self.state] if edit[0] == name)
            if name != DELETE:
                said = f"{role if name == KEEP else ROLES[state]}:{'' if name == INSERT else text}"
                self.digest.update((("\n" if self.said_any else "") + said).encode())
                self.said_any = True
            self.cost, self.state, place = self.cost + cost, state, place + used
        del self.waiting[:place]

    def result(self) -> tuple:
        self._apply(cheapest_edits(self._marks(), self.state)[1])
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with the same conv_id."""
    current, repair, done = None, None, []
    for batch in batches:
        for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conversation != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = conversation, Repair()
            repair.read(*turn)
        yield _as_batch(done, schema)
        done = []
    if repair is not None:
        yield _as_batch([(current, *repair.result())], schema)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, its faults and its cheapest repair.

    Takes conv_id, turn, role and text, and reads a conversation's rows by turn
    (nulls first; rows of one turn by role and text). A row has one fault at most:
    blank, duplicate (its role and text stood before), or truncated (it does not
    end in . ! or ?). Keeping a turn is free, giving it the other role costs 3,
    deleting it 4, inserting an empty one 3, and not deleting a truncated one 3 more.

    Returns conv_id, gaps (turn numbers missing between the lowest and highest),
    blank, duplicate, truncated, illegal (neighbours whose roles do not follow each
    other), cost, audit (initials of the edits: Delete, Insert, Keep, Relabel) and
    repaired_sha256, a hash of the repaired `role:text` lines.

    A null role or text counts as one space, so such a role never stays. Rows with a null conv_id form
    one conversation. Repeated rows are duplicates of the first. An empty table
    gives an empty result; other columns are ignored.
    """
    spaced = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    in_order = F.asc_nulls_first("turn")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(in_order)
    rows = (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *spaced)
        .repartition("conv_id")
        .withColumn("repeated", F.row_number().over(alike) > 1)
        .sortWithinPartitions("conv_id", in_order, "role", "text", "repeated")
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}"
    names = [part.split() for part in schema.split(", ")]
    types = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in names])
    return rows.mapInArrow(lambda batches: _repaired(batches, arrow), schema)
