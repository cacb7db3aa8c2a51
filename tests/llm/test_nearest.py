"""Nearest neighbours against a full search over small vectors made up for the test."""

from __future__ import annotations

import numpy as np

from quayside.llm.nearest import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_neighbours(spark):
    own = np.random.default_rng(1)
    centres = own.standard_normal((8, 16))
    vectors = (centres[own.integers(0, 8, 3000)] + 0.4 * own.standard_normal((3000, 16))).astype(np.float32)
    vectors[500:1300] = vectors[500]  # one vector that over a quarter of the rows repeat
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(3000, None, 0), (3020, [0.0] * 16, 0), (3040, [float("nan")] * 16, 0), (3060, [None] * 16, 0), (3080, [float("inf")] * 16, 0), (None, [1.0] * 16, 0)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame([*rows, *odd, rows[0]], SCHEMA), tree_rows=400, block_queries=30).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    exact, found = vectors.astype(np.float64), 0
    for query, rows in got.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        rows.sort()
        assert [rank for rank, _, _ in rows] == list(range(1, 21))
        assert np.allclose([s for _, _, s in rows], scores[[v for _, v, _ in rows]], rtol=1e-12)
        found += len({v for _, v, _ in rows} & set(best.tolist()))
    assert found >= 0.95 * 20 * len(got)


def test_few_or_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [2.0, 1.0], 0), (2, [2.0, 0.0], 0)], SCHEMA)
    assert [(r["rank"], r.vec_id, r.score) for r in nearest_neighbours(few).orderBy("rank").collect()] == [(1, 1, 2.0), (2, 2, 2.0)]
