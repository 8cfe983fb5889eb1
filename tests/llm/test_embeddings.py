"""Neighbour search and near-duplicate vectors against brute force. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from adfacts.llm.embedding_duplicates import embedding_duplicates, nearest, shortest
from adfacts.llm.neighbours import hilbert, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def clustered(seed: int, rows: int, size: int = 32) -> np.ndarray:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(rows // 10, size))
    return (centres[draw.integers(0, len(centres), rows)] + draw.normal(0, 0.12, (rows, size))).astype(np.float32)


def frame(spark, x, labels=None):
    return spark.createDataFrame([(i, v.tolist(), int(labels[i]) if labels is not None else 0, "x") for i, v in enumerate(x)], SCHEMA)


def test_links_equal_brute_force(spark):
    x, labels = clustered(1, 600), np.arange(600) % 2
    out = {r.vec_id: r for r in embedding_duplicates(frame(spark, x, labels), block=20).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    assert linked.sum() > 1000
    assert [out[i].n_links for i in range(600)] == linked.sum(axis=1).tolist()
    least = np.arange(600)
    for _ in range(600):
        least = np.minimum(least, np.where(linked, least, 600).min(axis=1))
    assert [out[i].component_id for i in range(600)] == least.tolist()


def test_neighbours_recall_and_order(spark):
    x = clustered(2, 3000) * np.random.default_rng(3).uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors = frame(spark, x)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 10, block=100).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = x.astype(float) @ x[query].astype(float)
        assert np.allclose(own.sort_values("rank").score, score[own.sort_values("rank").vec_id], rtol=1e-12)
        score[query] = -np.inf
        hits += len(set(np.argsort(-score, kind="stable")[:10]) & set(own.vec_id))
    assert hits / 600 >= 0.9


def test_odd_vectors(spark):
    good = [1.0, 2.0]
    rows = [(1, good), (2, good), (2, good), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, good), (8, [1.0]), (20, good)]
    vectors = spark.createDataFrame([(i, v, 1, None) for i, v in rows], SCHEMA)
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(vectors).collect()}
    assert out[20] == (3, 1, False) and out[1] == (3, 1, True)
    assert all(out[i] == (0, i, True) for i in (3, 4, 5, 6, 7, 8)) and out[None] == (0, None, True)
    found = nearest_neighbours(vectors, vectors.where("vec_id = 20")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 5.0), (2, 2, 5.0)]
    empty = vectors.limit(0)
    assert embedding_duplicates(empty).count() == nearest_neighbours(empty, empty).count() == 0


def test_vectors_of_other_lengths_stay_apart(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0, 0.0]), (4, [2.0, 4.0, 0.0]), (5, [1.0] * 500)]
    vectors = spark.createDataFrame([(i, v, 1, None) for i, v in rows], SCHEMA)
    out = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(vectors).collect()}
    assert out == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5)}
    found = {(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(vectors, vectors).collect()}
    assert found == {(1, 1, 2), (2, 1, 1), (3, 1, 4), (4, 1, 3)}


def test_lattice_and_curve():
    assert len(shortest()) == 240 and (nearest(shortest()) == shortest()).all()
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[np.argsort(hilbert(grid, 3))], axis=0)).sum(axis=1)
    assert (steps == 1).all() and sorted(hilbert(grid, 3)) == list(range(512))
