"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest
from courtline.llm import near_vectors as module
from courtline.llm.near_vectors import near_vectors

ROWS = "vec_id long, embedding array<float>, n_links string"


def all_pairs(rows, cosine=0.95):
    """Number of links and smallest reachable id of each row, from every pair."""
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / norms[:, None] / norms >= cosine
    component = np.array([i for i, _ in rows])
    while (changed := np.where(linked, component, component.max()).min(axis=1)).tolist() != component.tolist():
        component = changed
    return {i: (int(n) - 1, int(c)) for (i, _), n, c in zip(rows, linked.sum(axis=1), component)}


def clustered(seed, count=1500, length=24):
    """Pairs and groups at cosines from 0.9 to 1, a dense group, exact copies, and lone vectors."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(count, length)) + 0.5
    centres[count // 2:count // 2 + 300] = centres[0]
    noise = np.where(np.arange(count) % 3 == 0, 0.08, 0.22)[:, None]
    other = centres[draw.integers(0, count, count)] + noise * draw.normal(size=(count, length))
    vectors = np.concatenate([centres[:count // 2], centres[count // 2:] + 0.1 * draw.normal(size=(count - count // 2, length)), other, other[:200]])
    return [(int(i), v.astype(np.float32).tolist()) for i, v in zip(draw.permutation(len(vectors)), vectors)]


@pytest.mark.parametrize(("cell_rows", "shard_rows"), [(2048, 32768), (100, 150)])
def test_links_match_all_pairs(spark, monkeypatch, cell_rows, shard_rows):
    monkeypatch.setattr(module, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    rows = clustered(3)
    want = all_pairs(rows)
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(*r, "x") for r in rows], ROWS).repartition(5)).collect()}
    assert sorted(got) == sorted(want)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())  # nothing below the threshold
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(r.n_links for r in got.values()) % 2 == 0  # every link counts on both sides
    same = sum(got[i].component_id == c for i, (_, c) in want.items())
    assert same >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_borders_halve_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(module, "CELL_ROWS", 2500)
    rows = np.random.default_rng(5).normal(size=(20000, 8)) + np.linspace(0, 1, 8)
    classes = spark.createDataFrame([(v.tolist(),) for v in rows], "vector array<double>").repartition(5)
    projector = module.calibrated(classes, 8, 0.95, 0.99)
    beyond = rows / np.linalg.norm(rows, axis=1, keepdims=True) @ projector.axes > projector.borders
    assert beyond.shape == (20000, 3) and np.abs(beyond.mean(axis=0) - 0.5).max() < 0.003
    again = module.calibrated(classes.repartition(2), 8, 0.95, 0.99)
    assert (again.least, again.reach, again.borders.tolist()) == (projector.least, projector.reach, projector.borders.tolist())


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (9, [1.0, 0.0]), (4, [0.0, 1.0]), (4, [0.0, 1.0]), (None, [0.0, -1.0]),
            (1, None), (2, [0.0, 0.0]), (6, [nan, 0.0]), (7, [None, 0.0]), (8, [1.0])]
    got = near_vectors(spark.createDataFrame([(*r, "x") for r in rows], ROWS)).collect()
    alone = [(i, 0, i, True) for i in (1, 2, 6, 7, 8)]
    want = [(5, 2, 3, False), (3, 2, 3, True), (9, 2, 3, False), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)] + alone
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, "x")], ROWS)
    assert near_vectors(table.limit(0)).collect() == []
    assert [tuple(r) for r in near_vectors(table).collect()] == [(1, 0, 1, True)]
