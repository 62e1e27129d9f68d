"""The neighbour search against a full comparison, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ballotlens.llm import neighbours
from ballotlens.llm.neighbours import chi_square_bound, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, query string, cell int"


def expected(rows, size, every=20, k=20):
    usable = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v is not None and len(v) == size
              and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = np.array([i for i, _ in usable])
    vectors = np.array([v for _, v in usable], dtype=np.float32).astype(float)
    out = {}
    for q in {i for i in ids.tolist() if i % every == 0}:
        best = {}
        for mine in vectors[ids == q]:
            for i, s in zip(ids.tolist(), (vectors * mine).sum(axis=1).tolist()):
                if i != q:
                    best[i] = max(s, best.get(i, -math.inf))
        out[q] = [(i, s) for s, i in sorted((-s, i) for i, s in best.items())[:k]]
    return {q: [(i, -s) for i, s in found] for q, found in out.items()}


def result(df):
    found = {}
    for r in sorted(df.collect()):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def made_up(n, size, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, size))
    return [(k, (centres[k % 12] + draw.normal(size=size) * draw.choice([0.3, 1])).tolist(), "x", 1) for k in range(n)]


def test_scores_ties_and_odd_rows(spark):
    rows = made_up(300, 5, 1)
    rows += [(1000 + k, rows[0][1], "x", 1) for k in range(150)] + [rows[20]] * 30 + [(40, rows[7][1], "x", 1)]
    rows += [(None, rows[0][1], "x", 1), (2000, None, None, None), (2020, [], "x", 1), (2040, [0.0] * 5, "x", 1), (2060, [1.0] * 6, "x", 1),
             (2080, [math.nan] + [1.0] * 4, "x", 1), (2100, [None] + [1.0] * 4, "x", 1), (2120, [math.inf] * 5, "x", 1), (2140, [-30.0] * 5, "x", 1)]
    found, want = result(nearest_neighbours(spark.createDataFrame(rows, SCHEMA))), expected(rows, 5)
    assert found.keys() == want.keys()
    share = np.mean([len(set(found[q]) & set(want[q])) / len(want[q]) for q in want])
    assert share > 0.95
    # Of 151 equal vectors, the smallest ids come first.
    assert [i for i, _ in found[1100]] == [i for i, _ in want[1100]]


@pytest.mark.parametrize("n", [1, 2, 15])
def test_few_vectors_are_all_found(spark, n):
    rows = made_up(n, 4, 2)
    found = result(nearest_neighbours(spark.createDataFrame(rows, SCHEMA)))
    assert found == {q: w for q, w in expected(rows, 4).items() if w}


def test_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 32)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 10)
    rows = made_up(4000, 16, 3)
    found, want = result(nearest_neighbours(spark.createDataFrame(rows, SCHEMA))), expected(rows, 16)
    assert found.keys() == want.keys() and all(len(f) == 20 for f in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.9


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chi_square_bound():
    draw = np.random.default_rng(1).normal(size=(200_000, 8))
    assert abs(((draw ** 2).sum(axis=1) < chi_square_bound(0.9, 8)).mean() - 0.9) < 0.005
