"""Repair of conversations whose turns were lost, repeated, emptied or cut short.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn, told apart by the first letter of their roles.  Edits
make any conversation sound: keep a row (K), give it the other role (R, costs
2), delete it (D, 3) or insert an empty user or assistant turn (I, 2).  Blank
rows and repetitions must go, and a truncated row that stays costs 1.

The cheapest edits come from an iterative-deepening A* search.  A depth-first
search tries edits in ASCII order (D, I, K, R) and gives up where the cost so
far and the least that the remaining rows must cost exceed the bound; the
bound then grows by one, as costs are whole numbers.  States that failed are
kept with the budget they had, so no state is searched twice with as little.
The first path that ends a sound conversation within the least bound is the
cheapest, and of equally cheap ones that whose edits come first in ASCII
order.

Long conversations are searched in parts.  Within a run of flawless turns,
every cheapest path keeps the turns that lie at least ``_MARGIN`` turns from
both ends of the run: falling out of step costs 2 a turn, getting back in step
at most 7.  Such a turn fixes the state, and the search starts anew behind it.
Conversations therefore stream through a task and are not held whole; the time
for a part without such a turn grows with its length times its surplus cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_MARGIN = 4
_WHITE = " \t\n\x0b\x0c\r"
#: Whose turn it is: nobody has spoken, the system has, the user has, the assistant has.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NEXT = {OPEN: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_NAMES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def cheapest_edits(rows: list[tuple[str, str | None]], start: int = OPEN, goals: tuple[int, ...] = (OPEN, ASSISTANT)) -> tuple[int, str]:
    """Cost and initials of the edits that lead ``rows`` (role initial, fault) from state ``start`` to one of ``goals``."""
    least = [0]  # what the last i rows cost at least
    for _, fault in reversed(rows):
        least.append(least[-1] + (3 if fault in (BLANK, DUPLICATE) else fault == TRUNCATED))
    least.reverse()

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in ASCII order with their cost and the state they lead to."""
        turn = _NEXT[state][-1]
        if at < len(rows):
            yield "D", 3, at + 1, state
        yield "I", 2, at, _AFTER[turn]
        if at < len(rows) and rows[at][1] not in (BLANK, DUPLICATE):
            role, extra = rows[at][0], int(rows[at][1] == TRUNCATED)
            if role and role in _NEXT[state]:
                yield "K", extra, at + 1, _AFTER[role]
            yield "R", 2 + extra, at + 1, _AFTER[turn]

    failed: dict[tuple[int, int], int] = {}  # the largest budget with which a state has failed
    bound = least[0]
    while True:
        path = [("", 0, 0, start, edits(0, start))]  # edit, cost so far, row, state, edits left to try
        while path:
            _, cost, at, state, left = path[-1]
            if at == len(rows) and state in goals:
                return cost, "".join(step[0] for step in path)
            for name, price, row, then in left:
                budget = bound - cost - price
                if least[row] <= budget and failed.get((row, then), -1) < budget:
                    path.append((name, cost + price, row, then, edits(row, then)))
                    break
            else:
                failed[at, state] = max(bound - cost, failed.get((at, state), -1))
                path.pop()
        bound += 1


class _Conversation:
    """One conversation while its rows pass by."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.count = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal"), 0)
        self.turns = [None, None, 0]  # first, last, how many different ones
        self.rows: list[tuple[str, str | None, str, str]] = []  # initial, fault, role, text: not yet repaired
        self.sound = 0  # length of the flawless run that ends here
        self.last, self.state, self.cost = None, OPEN, 0
        self.audit: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        bare = text.rstrip(_WHITE)
        fault = BLANK if not bare else DUPLICATE if repeated else TRUNCATED if bare[-1] not in ".!?" else None
        if fault:
            self.count[fault] += 1
        initial = role[:1]
        in_step = self.last is not None and self.last + initial in _LEGAL
        self.count["illegal"] += self.last is not None and not in_step
        self.sound = 0 if fault or initial not in ("u", "a") else self.sound + 1 if in_step else 1
        self.last = initial
        self.rows.append((initial, fault, role, text))
        if self.sound > 2 * _MARGIN:
            self._repair(len(self.rows) - _MARGIN, final=False)

    def _repair(self, many: int, final: bool) -> None:
        rows, self.rows = self.rows[:many], self.rows[many:]
        goals = (OPEN, ASSISTANT) if final else (_AFTER[rows[-1][0]],)
        cost, audit = cheapest_edits([r[:2] for r in rows], self.state, goals)
        self.cost += cost
        self.audit.append(audit)
        given = iter(rows)
        for edit in audit:
            turn = _NEXT[self.state][-1]
            initial, _, role, text = (turn, None, _NAMES[turn], "") if edit == "I" else next(given)
            if edit == "D":
                continue
            if edit == "R":
                initial, role = turn, _NAMES[turn]
            self.state = _AFTER[initial]
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def result(self) -> dict:
        self._repair(len(self.rows), final=True)
        first, last, different = self.turns
        return {
            "conv_id": self.conv_id,
            "gaps": 0 if first is None else last - first + 1 - different,
            **self.count,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Rows are taken by turn, null first, then by role and text.  ``gaps``
    counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the rows with that fault (the first that applies), ``illegal`` the
    neighbours whose roles must not follow each other.  ``audit`` holds the
    initials of the edits and ``repaired_sha256`` digests the repaired
    ``role:text`` lines.

    A null role or text counts as one space.  Conversations of
    ``conversations`` (conv_id) without any row in ``turns`` come out empty,
    rows without ``conv_id`` are one conversation, and empty tables give no
    rows.
    """
    filled = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = filled.withColumn("nth", F.row_number().over(same))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("bigint")).distinct()
        rows = rows.unionByName(known.withColumn("nth", F.lit(0)), allowMissingColumns=True)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in _SCHEMA.split(", ")])
        now: _Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, nth in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(conv_id)
                if nth:
                    now.add(turn, role, text, repeated=nth > 1)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([now.result()], schema)

    ordered = rows.select("conv_id", "turn", "role", "text", "nth").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    return ordered.mapInArrow(repair, _SCHEMA)
