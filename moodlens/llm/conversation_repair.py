"""Repair of conversations with missing, repeated, empty or cut-off turns.

The roles of a sound conversation read ``(s?(ua)+)?`` by their initials: perhaps a
system turn, then users and assistants in turn.  For every length that such a string
can have there is one target, and the turns of a conversation are aligned with it by
edit distance.  The lowest cost found so far bounds both the lengths that are still
worth a look and the band of the table that is filled.  Of the cheapest edits the
audit that sorts first wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

#: What an edit costs.  An edit's initial stands for it in audits.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: How far a string of roles has come: nothing yet, a system turn, a user waiting
#: for an answer, or whole pairs.  Each is listed with those that can follow.
START, OPENED, WAITING, PAIRED = "start", "opened", "waiting", "paired"
FOLLOWING = {
    START: (START, OPENED, WAITING, PAIRED),
    OPENED: (OPENED, WAITING, PAIRED),
    WAITING: (WAITING, PAIRED),
    PAIRED: (WAITING, PAIRED),
}
#: Turns aligned at a time.  Longer conversations are aligned in parts, for all
#: states between them, so that the work grows with the number of turns.
PART = 64
#: Conversations handed on at a time.
BATCH = 1000

_WHITE = r"\x20\x09-\x0D"


def target(entry: str, end: str, length: int) -> str | None:
    """The role initials that lead from ``entry`` to ``end`` in ``length`` turns."""
    for opening in ("", "s") if entry == START and length else ("",):
        pairs = "au" if entry == WAITING else "ua"
        letters = opening + (pairs * length)[: length - len(opening)]
        reached = {"": entry, "s": OPENED, "u": WAITING, "a": PAIRED}[letters[-1:]]
        if reached == end:
            return letters
    return None


def align(turns: str, letters: str, limit: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits from ``turns`` to ``letters``.

    A turn is its role's initial, in capitals if its text is cut off, or ``-`` if
    it has to go.  Returns None if the cost is above ``limit``.
    """
    rows, columns = len(turns), len(letters)
    shift = columns - rows
    # Each step outside the corner-to-corner band takes a deletion and an insertion.
    spare = (limit - (INSERT * shift if shift > 0 else -DELETE * shift)) // (DELETE + INSERT)
    if spare < 0:
        return None
    never = limit + 1
    table = [[never] * (columns + 2) for _ in range(rows + 2)]
    table[rows][columns] = 0

    def steps(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """The edits possible at turn ``i`` and letter ``j``, by initial."""
        if i < rows:
            yield table[i + 1][j] + DELETE, "D", i + 1, j
        if j < columns and letters[j] != "s":
            yield table[i][j + 1] + INSERT, "I", i, j + 1
        if i < rows and j < columns and turns[i] != "-":
            onward = table[i + 1][j + 1] + (CUT_OFF if turns[i].isupper() else 0)
            if turns[i].lower() == letters[j]:
                yield onward, "K", i + 1, j + 1
            elif letters[j] != "s":
                yield onward + REROLE, "R", i + 1, j + 1

    for i in range(rows, -1, -1):
        for j in range(min(columns, i + max(shift, 0) + spare), max(-1, i + min(shift, 0) - spare - 1), -1):
            table[i][j] = min((step[0] for step in steps(i, j)), default=never) if (i, j) != (rows, columns) else 0
    if table[0][0] > limit:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (rows, columns):
        _, edit, i, j = next(step for step in steps(i, j) if step[0] == table[i][j])
        audit.append(edit)
    return table[0][0], "".join(audit)


@lru_cache(1 << 16)
def route(turns: str, entry: str, end: str) -> tuple[float, str]:
    """The cheapest edits of ``turns`` that lead from ``entry`` to ``end``, over
    targets of every length."""
    # No more than deleting every turn and inserting one pair.
    best, limit, distance = None, DELETE * len(turns) + 2 * INSERT, 0
    while min(DELETE, INSERT) * distance <= limit:
        for length in {len(turns) - distance, len(turns) + distance}:
            letters = target(entry, end, length) if length >= 0 else None
            found = None if letters is None else align(turns, letters, limit)
            if found is not None:
                best = found if best is None else min(best, found)
                limit = best[0]
        distance += 1
    # Only a system turn leads to the state after one, and none can be inserted.
    return best or (math.inf, "")


def routes(turns: str, entries: tuple[str, ...]) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest edits from each of ``entries`` to every state that can follow.

    Two audits between the same states are never one the start of the other, so the
    best edits of a whole are made of the best edits of its parts.
    """
    if len(turns) <= PART:
        return {(entry, end): route(turns, entry, end) for entry in entries for end in FOLLOWING[entry]}
    middle = len(turns) // 2
    head, tail = routes(turns[:middle], entries), routes(turns[middle:], tuple(FOLLOWING))
    best: dict[tuple[str, str], tuple[int, str]] = {}
    for (entry, between), (cost, audit) in head.items():
        for end in FOLLOWING[between]:
            more, rest = tail[between, end]
            whole = cost + more, audit + rest
            best[entry, end] = min(best.get((entry, end), whole), whole)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the edits that make a whole conversation sound."""
    if len(turns) <= PART:
        return min(route(turns, START, START), route(turns, START, PAIRED))
    found = routes(turns, (START,))
    return min(found[START, START], found[START, PAIRED])


def _edited(numbers: tuple[int, ...], audit: str) -> list[tuple[int | None, str | None]]:
    """Each turn after the edits: its row, or None if it is new, and its new role,
    or None if it keeps its own."""
    length = len(audit) - audit.count("D")
    roles = iter(target(START, PAIRED if length else START, length))
    rows = iter(numbers)
    turns = []
    for edit in audit:
        row = None if edit == "I" else next(rows)
        if edit != "D":
            role = ROLES[next(roles)]
            turns.append((row, None if edit == "K" else role))
    return turns


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())])))]
)
_REPORT_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, turns array<struct<row: long, role: string>>"
)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The report of each conversation, whose turns come in order."""
    turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, group in groupby(turns, itemgetter(0)):
        _, numbers, rows, initials, faults = zip(*group)
        known = [n for n in numbers if n is not None]
        marks = [
            "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            for initial, fault in zip(initials, faults)
        ]
        cost, audit = cheapest_edits("".join(marks))
        yield {
            "conv_id": conversation,
            "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost,
            "audit": audit,
            "turns": [{"row": row, "role": role} for row, role in _edited(rows, audit)],
        }


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reports = _reports(batches)
    while some := list(islice(reports, BATCH)):
        yield pa.RecordBatch.from_pylist(some, REPORT)


def _with_faults(rows: DataFrame) -> DataFrame:
    """Each turn's number, role initial and first fault, without its text."""
    text = F.coalesce("text", F.lit(""))
    turns = rows.select(
        "conv_id", "turn", "row", "role",
        F.sha2(text.cast("binary"), 256).alias("digest"),
        (~text.rlike(f"[^{_WHITE}]")).alias("blank"),
        (~text.rlike(rf"[.!?][{_WHITE}]*\z")).alias("truncated"),
    )
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "row")).alias("first"))
    marked = turns.join(first.select(F.col("first.row").alias("row"), F.lit(True).alias("new")), "row", "left")
    initial = F.substring("role", 1, 1)
    return marked.select(
        "conv_id", "turn", "row",
        F.when(initial.isin(*ROLES), initial).otherwise("o").alias("initial"),
        F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("truncated"), "truncated")
        .alias("fault"),
    )


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of conversations and the cheapest edits that mend them.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    taken by number, those without one first; equal numbers keep their order.  A
    turn's first fault counts: ``blank`` (no text but ASCII white space),
    ``duplicate`` (role and text came earlier) or ``truncated`` (the last character
    is none of ``.!?``).  Null texts are blank, and a null or unknown role fits
    nowhere.  Turns without ``conv_id`` form one conversation.  Texts count whole,
    whatever their length.  Other columns are ignored.

    Returns the report, one row for each conversation: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), the number of each fault,
    ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and
    ``audit``, the initials of the edits: keep, rerole, delete, insert.  And the
    repaired turns: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    Only a few bytes of each turn meet in one task; texts stay apart until the
    edits are known, and are then joined by row.
    """
    rows = written(
        conversations.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row")), "turns"
    )
    ordered = _with_faults(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "row"
    )
    plans = written(ordered.mapInArrow(_plan, _REPORT_DDL), "repairs")
    turns = plans.select("conv_id", F.posexplode("turns").alias("position", "new")).select("conv_id", "position", "new.*")
    texts = rows.select("row", F.col("role").alias("old_role"), "text")
    kept = turns.join(texts, "row").select(
        "conv_id", "position", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    inserted = turns.where(F.col("row").isNull()).select("conv_id", "position", "role", F.lit("").alias("text"))
    return plans.drop("turns"), kept.union(inserted)
