"""Nearest vectors: recall and exact scores against all inner products."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import neighbours


def slow(vectors, query, k):
    own = dict(vectors)[query]
    scored = [(-float(np.dot(np.float64(np.float32(own)), np.float64(np.float32(v)))), i) for i, v in vectors if i != query]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_recall_on_random_vectors_of_many_lengths(spark):
    rng = np.random.default_rng(2)
    made = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors = [(i, v.tolist()) for i, v in enumerate(made)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 100 == 0, 10).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for q in range(0, 3000, 100):
        want = dict(slow(vectors, q, 10))
        assert len(got[q]) == 10
        assert all(math.isclose(s, want[i], rel_tol=1e-9) for i, s in got[q].items() if i in want)
        hits += len(want.keys() & got[q].keys())
    assert hits >= 0.9 * 300


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [-1.0, 0.5]), (9, [1.0, 2.0, 3.0]), (10, []), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, query int")
    got = sorted(tuple(r) for r in neighbours.nearest(frame, F.col("vec_id").isin(0, 3, 9), 20).collect())
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, -1.0)]
    assert neighbours.nearest(frame.limit(0), F.lit(True), 5).collect() == []
