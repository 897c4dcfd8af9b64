"""Periodic runs equal those that a search of all periods finds."""

import random

import numpy as np
from helpers_llm import SCHEMA

from moodlens.llm.repetitions import PRIME, collapse_runs, find_runs, inverse_transform, mismatch_sums, transform


def plain_runs(words):
    """All runs by trying every period, smallest first."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = (start, end + period - start, period)
            smaller = any(s <= start and s + n >= end + period and period % p == 0 for s, n, p in found)
            if run[1] >= max(24, 3 * period) and not smaller:
                found.add(run)
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic(rng, size):
    """Made-up numbers, partly random and partly periodic, with nested periods."""
    words = []
    while len(words) < size:
        unit = [rng.randrange(rng.choice((2, 3, 50))) for _ in range(rng.choice((1, 2, 3, 7, 15, 16, 17, 31, 40)))]
        words += (unit * rng.randrange(2, 9))[: rng.randrange(1, 200)] * rng.choice((1, 1, 3))
    return words[:size]


def test_transforms_are_exact():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, PRIME, (3, 64))
    assert (inverse_transform(transform(rows)) == rows).all()
    windows = rng.integers(-1, 1 << 31, (4, 48))
    sums = mismatch_sums(windows[:, :16], windows)
    for window, row in zip(windows.tolist(), sums.tolist()):
        assert row == [sum((a - b) ** 2 for a, b in zip(window[:16], window[d:])) % PRIME for d in range(32)]


def test_runs():
    rng = random.Random(2)
    for size in [0, 1, 23, 24, 25] + [rng.randrange(24, 700) for _ in range(150)]:
        words = periodic(rng, size)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)
    assert find_runs(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_documents(spark):
    rng = random.Random(3)
    texts = [rng.choice((" ", "\n\t")).join(f"é{w}" for w in periodic(rng, rng.randrange(1, 400))) for _ in range(60)]
    texts += [None, "", " \n", "a", "x " * 30_000, " ".join(map(str, range(30_000)))]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = collapse_runs(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        words = (texts[row.doc_id] or "").split()
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == plain_runs(words)
        dropped = {i for start, length, period in row.runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert {r.doc_id: r.collapsed for r in got}[64] == "x"


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
