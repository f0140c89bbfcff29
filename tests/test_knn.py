"""Exact nearest neighbours against brute force, with distance ties broken by id."""

from __future__ import annotations

import numpy as np

from assayframe.operators.models import exact_knn, knn_label_shares


def test_exact_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Values on a coarse grid so that equal distances occur.
    train = [(f"t{i:03d}", [float(v) for v in rng.integers(-2, 3, size=3)]) for i in range(50)]
    queries = [(f"q{i:02d}", [float(v) for v in rng.integers(-2, 3, size=3)]) for i in range(12)]
    k, w = 5, [1.0, 2.0, 0.5]
    tdf = spark.createDataFrame(train, "sig_id string, x array<double>")
    qdf = spark.createDataFrame(queries, "sig_id string, x array<double>")
    got = {}
    for r in exact_knn(tdf, qdf, k, w, chunk_rows=5, train_rows=20).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["sig_id"]))
    for qid, qx in queries:
        d = sorted((sum(wi * (a - b) ** 2 for wi, a, b in zip(w, qx, tx)), tid) for tid, tx in train)
        want = [tid for _, tid in d[:k]]
        assert [s for _, s in sorted(got[qid])] == want, qid


def test_rows_are_not_copied_for_every_block(spark):
    rows = spark.range(40).selectExpr("cast(id as string) sig_id", "array(double(id), 1d) x")
    plan = exact_knn(rows, rows, 2, chunk_rows=5, train_rows=10)._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "Join Cross" in plan


def test_label_shares_are_smoothed(spark):
    nn = spark.createDataFrame([("q", "a"), ("q", "b"), ("q", "c")], "query_id string, sig_id string")
    labels = spark.createDataFrame([("a", "m", 1), ("b", "m", 0), ("c", "m", 1)], "sig_id string, label string, y int")
    p = knn_label_shares(nn, labels, 3).first()["p"]
    assert abs(p - (2 + 1) / (3 + 2)) < 1e-12
