"""Repaired conversations against a search over all edits, on small made-up chats."""

import hashlib
import heapq
import random
import re

from spark_topology.llm.turn_repair import ASSISTANT, OPEN, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, nth int"
SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(rows):
    """The cheapest edits by uniform-cost search over (cost, edits) with whole role strings, no states."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit
        key = (at, roles[-1:], roles[-2:-1] == "" and roles)
        if key in seen:
            continue
        seen.add(key)
        steps = [(2, "I", at, "u"), (2, "I", at, "a")]
        if at < len(rows):
            role, fault = rows[at]
            steps.append((3, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                steps += [(extra, "K", at + 1, role), (2 + extra, "R", at + 1, "u"), (2 + extra, "R", at + 1, "a")]
        for price, name, row, role in steps:
            if re.fullmatch(r"(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + price, audit + name, row, (roles + role)[-20:] if len(roles) < 20 else roles[-18:] + role))
    raise AssertionError


def made(rng, n, clean=0.4):
    faults = [None] * 6 + ["blank", "duplicate", "truncated"]
    rows = []
    while len(rows) < n:
        if rng.random() < clean:
            rows += [("ua"[(k + rng.randrange(2)) % 2 if k == 0 else k % 2], None) for k in range(rng.randrange(4, 16))]
        rows.append((rng.choice("uuaas x"), rng.choice(faults)))
    return rows[:n]


def test_cheapest_edits():
    rng = random.Random(5)
    for _ in range(800):
        rows = made(rng, rng.randrange(0, 9), clean=0.1)
        assert cheapest_edits(rows) == all_edits(rows), rows


def plain(conv_id, rows):
    """Counts and repair of one whole conversation, searched in one piece."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, audit = cheapest_edits([(r[:1], f) for (_, r, _), f in zip(rows, faults)], OPEN, (OPEN, ASSISTANT))
    roles, out, left = "", [], iter(rows)
    for edit in audit:
        turn = "a" if roles.endswith("u") else "u"
        if edit != "I":
            _, role, text = next(left)
        if edit in "IR":
            role, text = {"u": "user", "a": "assistant"}[turn], "" if edit == "I" else text
        if edit != "D":
            out.append(f"{role}:{text}")
            roles += role[0]
    assert SOUND.fullmatch(roles)
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(out).encode()).hexdigest(),
    )


def test_conversations(spark):
    rng = random.Random(8)
    given = {}
    for conv_id in range(60):
        rows, turn = [], 0
        for role, fault in made(rng, rng.choice([1, 3, 8, 40, 300]), clean=0.6):
            turn += rng.choice([1, 1, 1, 2])
            text = {"blank": rng.choice([None, "", " \n"]), "truncated": f"cut {turn} "}.get(fault, f"said {turn}.\n")
            name = {"u": "user", "a": "assistant", "s": "system", " ": None}.get(role, role)
            rows.append((rng.choice([turn] * 9 + [None]), name, text))
            if fault == "duplicate":
                rows.append(rows[-1])
        given[conv_id] = rows
    table = spark.createDataFrame([(c, *r, "x", 1) for c, rows in given.items() for r in rows], SCHEMA).repartition(5)
    known = spark.createDataFrame([(c, "x") for c in [*given, 99, 99]], "conv_id long, text string")
    got = sorted(map(tuple, repair_conversations(table, known).collect()))
    assert got == [plain(c, given.get(c, [])) for c in [*given, 99]]
    assert got[-1] == (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
