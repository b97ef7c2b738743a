"""Repair of conversations against a search through all edits.  All conversations here are made up."""

import hashlib
import heapq
import random
import re

import pytest

from trafficlens.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows):
    """(cost, audit, repaired turns) by trying all edits, the cheapest first; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, found = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(found)
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(2, "I", i, "user", ""), (2, "I", i, "assistant", "")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, found))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps += [(extra, "K", i + 1, role, text), (2 + extra, "R", i + 1, "user", text), (2 + extra, "R", i + 1, "assistant", text)]
        for more, edit, at, role, text in steps:
            if (last, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, audit + edit, at, role[:1], (*found, (role, text))))


def expected(turns):
    """Report and repaired turns of one conversation's (turn, role, text)."""
    rows, seen = [], set()
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda q: (q[0] is not None, q[0] or 0, q[1], hashlib.sha256(q[2].encode()).hexdigest()))
    for _, role, text in turns:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, repaired = cheapest(rows)
    return (gaps, *[sum(f == kind for _, _, f in rows) for kind in ("blank", "duplicate", "truncated")], illegal, cost, audit), repaired


@pytest.fixture(scope="module")
def conversations():
    rng, made = random.Random(8), {}
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "x. ", "a\\b.", "Fine. \t", None]
    roles = ["user", "assistant", "system", "tool", "User", None, ""]
    for conv in range(120):
        made[conv] = [(rng.choice([None, *range(9)]), rng.choices(roles, [9, 9, 3, 1, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randrange(1, 9))]
    made[None] = [(0, "user", "Without an id."), (1, "user", "Still here.")]
    made[500] = [(3, "user", "Again."), (4, "assistant", "Once.")] + [(3, "user", "Again.")] * 700
    made[501] = [(t, rng.choice(["user", "assistant"]), f"Turn {t}{rng.choice(['.', ''])}") for t in range(900)]
    return made


@pytest.mark.parametrize("block", [256, 2])
def test_repair_matches_a_search_through_all_edits(spark, conversations, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK_ROWS", block)
    rows = [(c, *turn, "taken") for c, turns in conversations.items() for turn in turns]
    repaired, report = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    want = {c: expected(turns) for c, turns in conversations.items()}
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert got == {c: w[0] for c, w in want.items()}
    left = {c: [] for c in conversations}
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.nth)):
        left[r.conv_id].append((r.role, r.text))
    assert left == {c: w[1] for c, w in want.items()}


def test_digests_and_conversations_without_turns(spark, conversations):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Alone.")], "conv_id long, turn long, role string, text string")
    asked = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_digests(turns, asked).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello.")), 2: (0, 0, 0, 0, 0, 2, "KI", sha("user:Alone.\nassistant:")),
                   3: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert turn_repair.repair_digests(turns.limit(0), asked.limit(0)).count() == 0
