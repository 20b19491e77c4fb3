"""Neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from precinct.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(4)
    for n in (12, 50):
        vectors = rng.standard_normal((n, 8))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
        found = nearest.nearest(rows, F.col("vec_id") % 5 == 0).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {q: min(20, n - 1) for q in range(0, n, 5)}


def test_recall_scores_and_copies(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 400)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((900, 12)).astype(np.float32) * rng.uniform(0.5, 2, (900, 1)).astype(np.float32)
    vectors[500:600] = vectors[0]  # one vector with a hundred copies
    odd = [(1000, None, "x"), (1020, [0.0] * 12, "x"), (1040, [float("nan")] * 12, "x"), (1060, [None] * 12, "x"),
           (1080, [], "x"), (1100, [1.0, 2.0], "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd
    found = nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == list(range(0, 900, 20))
    exact, hits = vectors.astype(float), 0
    for q, neighbours in by_query.items():
        scores = exact @ exact[q]
        assert [r["rank"] for r in neighbours] == list(range(1, 11))
        assert np.allclose([r.score for r in neighbours], scores[[r.vec_id for r in neighbours]], rtol=1e-12)
        order = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:10]
        hits += len({r.vec_id for r in neighbours} & set(order))
    assert hits / (10 * len(by_query)) > 0.9
    assert nearest.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
