"""The search against all inner products.  The vectors built here are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adtide.llm import nearest as nn
from tests.conftest import data_dir


def brute_force(rows, every, top):
    """``(query, rank, id, score)`` from every pair."""
    whole = {i: [math.floor(64 * float(x)) for x in v] for i, v in rows}
    out = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:top], 1)]
    return sorted(out)


def search(spark, rows, every, top=20):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    vectors = nn.whole_vectors(table)
    return sorted(tuple(r) for r in nn.nearest(vectors, vectors.where(f"vec_id % {every} = 0"), top).collect())


def test_embeddings(spark):
    d = data_dir("sf0.01")
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{d}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in nn.nearest_vectors(spark, d).collect()) == brute_force(rows, 20, 20)


@pytest.mark.parametrize("block", [8192, 7])
def test_clusters_lengths_and_copies(spark, monkeypatch, block):
    monkeypatch.setattr(nn, "QUERIES_PER_BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = np.concatenate([centres[rng.integers(6, size=500)] + rng.normal(size=(500, 8)) * .05, np.tile(centres[0], (60, 1)),
                              rng.normal(size=(40, 8)) * 9])
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    assert search(spark, rows, 25, 15) == brute_force(rows, 25, 15)


def test_bounds_spare_most_of_a_clustered_table(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 8))[rng.integers(20, size=4000)] + rng.normal(size=(4000, 8)) * .02
    vectors = np.floor(64 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
    length2 = (vectors ** 2).sum(axis=1).max()
    last = lambda rows: np.sqrt(np.maximum(length2 - (rows ** 2).sum(axis=1), 0))
    pivots = nn._far_apart(vectors[:500], 12)
    state = nn.Search(np.arange(5), vectors[:5], pivots, last(pivots), length2, 10)
    seen, keep = [], nn.Search._keep
    monkeypatch.setattr(nn.Search, "_keep", lambda s, q, ids, rows: (seen.append(len(ids)), keep(s, q, ids, rows)))
    state.look(np.arange(4000), vectors, np.ascontiguousarray(nn._distances(vectors, last(vectors), pivots, last(pivots)).T))
    assert sum(seen) < 0.3 * 5 * 4000


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf")]), (5, [1.0]), (6, []),
            (7, [1.0, 2.0, 3.0]), (None, [1.0]), (8, [-0.01, 0.0]), (8, [5.0, 5.0])]
    used = [(0, [1.0, 2.0]), (5, [1.0, 0, 0]), (6, [0, 0, 0]), (7, [1.0, 2.0, 3.0]), (8, [-0.01, 0.0])]
    assert search(spark, rows, 5) == brute_force(used, 5, 20)
    assert search(spark, [(3, [1.0]), (4, [2.0])], 5) == [] and search(spark, [(5, [1.0])], 5) == []
    assert search(spark, [(1, None)], 5) == []
