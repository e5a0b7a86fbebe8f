"""Nearest neighbours against brute force on random vectors."""

import numpy as np
from pyspark.sql import functions as F

from courtline.llm.neighbours import nearest_neighbours

ROWS = "vec_id long, embedding array<float>, score string"


def test_recall_scores_and_odd_vectors(spark):
    vectors = np.random.default_rng(10).normal(size=(3000, 48)).astype(np.float32)
    vectors[1000:1400] = vectors[100]  # one very common vector
    odd = [(5000, None), (5050, [0.0] * 48), (5100, [float("nan")] * 48), (5150, [1.0]), (5200, [None] * 48), (None, [1.0] * 48)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in odd]
    found = nearest_neighbours(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 50 == 0).collect()
    v = vectors.astype(float)
    norms = np.linalg.norm(v, axis=1)
    got = {}
    for r in found:
        assert abs(r.score - v[r.query_id] @ v[r.vec_id] / norms[r.query_id] / norms[r.vec_id]) < 1e-12
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert sorted(got) == list(range(0, 3000, 50)) and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    hits = 0
    for q, near in got.items():
        scores = v @ v[q] / norms / norms[q]
        scores[q] = -9
        hits += len(set(near.values()) & set(np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert [got[100][k] for k in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]  # ties by id


def test_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (2, [-1.0, 0.0], "x")], ROWS)
    assert [(r["rank"], r.vec_id) for r in nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0
