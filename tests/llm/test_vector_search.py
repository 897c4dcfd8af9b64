"""Vector searches against every product computed in plain Python."""

import math

import numpy as np
import pytest

from moodlens.llm.approximate_search import hadamard, nearest
from moodlens.llm.vectors import usable

SCHEMA = "vec_id long, embedding array<float>, vector string"


def made_up_vectors(n=400, width=12, seed=4):
    """Invented vectors of many lengths with copies, ties and unusable rows."""
    rng = np.random.default_rng(seed)
    values = (rng.normal(size=(n, width)) * rng.pareto(2, size=(n, 1))).astype(np.float32)
    values[100:200:3] = values[100]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    bad = [None, [0.0] * width, [math.nan] + [1.0] * (width - 1), [math.inf] * width, [None] + [1.0] * (width - 1)]
    rows += [(n + 10 * i, v, "x") for i, v in enumerate(bad)] + [(None, [1.0] * width, "x"), rows[7], rows[20]]
    return rows


def good(rows, change=lambda x: x):
    kept = {i: v for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    return {i: [change(x) for x in v] for i, v in kept.items()}


def brute_force(vectors, step, k):
    out = []
    for q in (i for i in vectors if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_approximate_search(spark, monkeypatch):
    monkeypatch.setattr("moodlens.llm.approximate_search.CELL_VECTORS", 20)
    rows = made_up_vectors()
    vectors = usable(spark.createDataFrame(rows, SCHEMA))
    found = nearest(vectors, vectors.where("vec_id % 10 = 0"), 8).collect()
    every = {i: v for i, v in good(rows).items() if any(v)}
    expected = brute_force(every, 10, 8)
    for r in found:
        assert r.query_id != r.vec_id
        assert math.isclose(r.score, sum(a * b for a, b in zip(every[r.query_id], every[r.vec_id])), rel_tol=1e-12, abs_tol=1e-12)
    pairs = {(r.query_id, r.vec_id) for r in found}
    assert len(pairs) == len(found) == len(expected)
    assert len(pairs & {(q, i) for q, _, i, _ in expected}) >= 0.9 * len(expected)


def test_wide_vectors_far_apart(spark, monkeypatch):
    monkeypatch.setattr("moodlens.llm.approximate_search.CELL_VECTORS", 4)
    monkeypatch.setattr("moodlens.llm.approximate_search.CELL_QUERIES", 3)
    # Invented vectors, too few for every query to find 20 near its axes.
    values = np.random.default_rng(6).normal(size=(10, 64)).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    vectors = usable(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.query_id, r["rank"], r.vec_id) for r in nearest(vectors, vectors, 20).collect())
    assert got == [r[:3] for r in brute_force(good(rows), 1, 20)] and len(got) == 90


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(hadamard(hadamard(rows)), rows)
