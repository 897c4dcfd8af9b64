"""Repairs equal the cheapest edits that a search of all edits finds."""

import heapq
import random
import re

from moodlens.llm import conversation_repair
from moodlens.llm.conversation_repair import cheapest_edits, repair, routes

SCHEMA = "conv_id long, turn long, role string, text string, row string, position int"
SOUND = re.compile("(s?(ua)+)?").fullmatch


def plain_edits(turns):
    """Cost and audit by taking the cheapest, first-sorting edits again and again."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND(roles):
            return cost, audit
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        steps = [(2, "I", 0, r) for r in following if r != "s"]
        if at < len(turns):
            steps.append((3, "D", 1, ""))
            if turns[at] != "-":
                cut = turns[at].isupper()
                same = turns[at].lower()
                steps += [(cut, "K", 1, r) if r == same else (2 + cut, "R", 1, r) for r in following if r in (same, "u", "a")]
        for extra, edit, move, role in steps:
            heapq.heappush(heap, (cost + extra, audit + edit, at + move, roles + role))


def test_cheapest_edits():
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choices("uasoUAS-", (9, 9, 2, 1, 2, 2, 1, 2), k=rng.randrange(10)))
        assert cheapest_edits(turns) == plain_edits(turns)


def test_parts_give_the_same_edits(monkeypatch):
    rng = random.Random(2)
    cases = ["".join(rng.choices("uasUA-", (9, 9, 1, 1, 1, 1), k=rng.randrange(5, 60))) for _ in range(150)]
    whole = [cheapest_edits(turns) for turns in cases]
    monkeypatch.setattr(conversation_repair, "PART", 4)
    assert [cheapest_edits(turns) for turns in cases] == whole
    assert routes("ua" * 5000, ("start",))["start", "paired"] == (0, "K" * 10_000)


def test_conversations(spark):
    # Made-up turns with faults of every kind.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 4, "user", " \n"),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 1, "assistant", "Two."), (2, None, "user", "Zero."),
        (3, 5, None, None), (3, 5, None, None),
        (None, 1, "robot", "Beep."), (None, 2, "assistant", "x." * 100_000),
    ]
    report, turns = repair(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (1, 1, 0, 1, 0, 4, "KKKD"),
        2: (0, 0, 1, 0, 2, 5, "KIKDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 1, 2, "RK"),
    }
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append((r.position, r.role, r.text))
    assert lines[1] == [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello")]
    assert lines[None] == [(0, "user", "Beep."), (1, "assistant", "x." * 100_000)]
    assert 3 not in lines


def test_empty_table(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == 0
