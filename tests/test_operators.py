"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from assayframe.operators import ensemble as E
from assayframe.operators import folds as FO

PRED_SCHEMA = "sig_id string, label string, p double"
LABEL_SCHEMA = "sig_id string, label string, y int"


def _preds_and_labels(seed=7, n=40, labels=("a", "b", "c", "one_class")):
    rng = random.Random(seed)
    preds, ys = [], []
    for i in range(n):
        for lab in labels:
            y = 0 if lab == "one_class" else int(rng.random() < 0.3)
            # Scores on a coarse grid so that ties occur.
            p = round(rng.random(), 1) if lab != "c" else 0.5
            preds.append((f"id_{i:03d}", lab, p))
            ys.append((f"id_{i:03d}", lab, y))
    return preds, ys


def _brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    if not pos or not neg:
        return None
    score = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return score / (len(pos) * len(neg))


@pytest.mark.parametrize("n,k", [(17, 5), (5, 5), (3, 5), (40, 4)])
def test_kfold_sizes_and_order(spark, n, k):
    # Ids repeat on purpose: the fold is per distinct id.
    ids = [(f"id_{i:03d}",) for i in range(n)] + [("id_000",)]
    rows = FO.kfold(spark.createDataFrame(ids, "sig_id string"), k).orderBy("sig_id").collect()
    size, extra = divmod(n, k)
    want = [f for f in range(k) for _ in range(size + (1 if f < extra else 0))]
    assert [r["fold"] for r in rows] == want


def test_holdout_takes_a_quarter(spark):
    ids = spark.createDataFrame([(f"id_{i}",) for i in range(101)], "sig_id string")
    got = FO.holdout_split(ids, 0.25, seed=1)
    assert got.filter("holdout").count() == math.ceil(0.25 * 101)
    again = FO.holdout_split(ids, 0.25, seed=1)
    assert sorted(got.collect()) == sorted(again.collect())


def test_stratified_kfold_balances_each_class(spark):
    rng = random.Random(11)
    rows = [(f"id_{i:03d}", int(rng.random() < 0.2)) for i in range(103)]
    labels = spark.createDataFrame(rows, "sig_id string, moa int")
    folds = {r["sig_id"]: r["fold"] for r in FO.stratified_kfold(labels, "moa", 5, seed=2).collect()}
    assert len(folds) == 103
    for cls in (0, 1):
        counts = [sum(1 for s, y in rows if y == cls and folds[s] == f) for f in range(5)]
        assert max(counts) - min(counts) <= 1


def test_group_folds_keep_regular_groups_whole(spark):
    rng = random.Random(4)
    rows, groups = [], []
    n = 0
    # Regular groups of 6 and 12 samples, an irregular group of 7, and a few samples alone.
    for g, size in [("d1", 6), ("d2", 12), ("d3", 6), ("d4", 7), ("d5", 6), ("d6", 12)]:
        y = [int(rng.random() < 0.4), int(rng.random() < 0.4)]
        for _ in range(size):
            rows.append((f"id_{n:03d}", *y))
            groups.append((f"id_{n:03d}", g))
            n += 1
    for _ in range(9):
        rows.append((f"id_{n:03d}", int(rng.random() < 0.3), 0))
        groups.append((f"id_{n:03d}", f"single_{n}"))
        n += 1
    labels = spark.createDataFrame(rows, "sig_id string, l1 int, l2 int")
    drug = spark.createDataFrame(groups, "sig_id string, drug_id string")
    folds = {r["sig_id"]: r["fold"] for r in FO.group_multilabel_kfold(labels, drug, 5, seed=0).collect()}
    assert len(folds) == n
    by_group = {}
    for s, g in groups:
        by_group.setdefault(g, set()).add(folds[s])
    for g in ("d1", "d2", "d3", "d5", "d6"):
        assert len(by_group[g]) == 1, g
    per_label = FO.group_stratified_kfold(labels, drug, 5, seed=0, min_positives=1).collect()
    for lab in ("l1", "l2"):
        f = {r["sig_id"]: r["fold"] for r in per_label if r["label"] == lab}
        if not f:
            continue
        for g in ("d1", "d2", "d3", "d5", "d6"):
            assert len({f[s] for s, g2 in groups if g2 == g}) == 1


def test_clip_snap_and_nulls(spark):
    df = spark.createDataFrame([(0.0,), (1e-7,), (0.3,), (1.0,), (None,)], "p double")
    out = df.select(E.clip_probabilities(F.col("p"), 0.001).alias("c"),
                    E.snap_probabilities(F.col("p"), 1e-5).alias("s")).collect()
    assert [r["c"] for r in out] == [0.001, 0.001, 0.3, 0.999, None]
    assert [r["s"] for r in out] == [0.0, 0.0, 0.3, 1.0, None]


def test_complete_predictions_fills_zero(spark):
    template = spark.createDataFrame([("t1", 0.5, 0.5), ("t2", 0.5, 0.5)], "sig_id string, a double, b double")
    preds = spark.createDataFrame([("t1", "a", 0.2), ("t9", "a", 0.9)], PRED_SCHEMA)
    got = sorted(tuple(r) for r in E.complete_predictions(template, preds).collect())
    assert got == [("t1", "a", 0.2), ("t1", "b", 0.0), ("t2", "a", 0.0), ("t2", "b", 0.0)]


def test_blend_mean_and_weights(spark):
    rows = [(m, "s", "a", p) for m, p in [(0, 0.1), (1, 0.4), (2, 0.7)]]
    preds = spark.createDataFrame(rows, "model int, sig_id string, label string, p double")
    assert E.blend(preds).first()["p"] == pytest.approx(0.4)
    assert E.blend(preds, {0: 0.5, 2: 1.0}).first()["p"] == pytest.approx(0.05 + 0.7)


def test_post_process_order(spark):
    preds = spark.createDataFrame([("ctl", "a", 0.9), ("trt", "a", 0.9), ("trt", "rare", 0.9), ("trt", "b", 1.0)],
                                  PRED_SCHEMA)
    rare = spark.createDataFrame([("rare",)], "label string")
    controls = spark.createDataFrame([("ctl",)], "sig_id string")
    got = {(r["sig_id"], r["label"]): r["p"] for r in E.post_process(preds, rare, controls, 0.0005, 0.000012).collect()}
    assert got == {("ctl", "a"): 0.0, ("trt", "a"): 0.9, ("trt", "rare"): 0.000012, ("trt", "b"): 0.9995}


def test_cooccurrence_pairs_brute_force(spark):
    from assayframe.operators.labels import label_cooccurrence
    rng = random.Random(9)
    names = ["x", "y", "z"]
    rows = [(f"id_{i}", *[int(rng.random() < 0.4) for _ in names]) for i in range(30)]
    df = spark.createDataFrame(rows, "sig_id string, x int, y int, z int")
    got = {(r["label_a"], r["label_b"]): r["count"] for r in label_cooccurrence(df).collect()}
    for (i, a), (j, b) in itertools.product(enumerate(names), repeat=2):
        want = sum(1 for r in rows if r[1 + i] == 1 and r[1 + j] == 1)
        assert got.get((a, b), got.get((b, a), 0)) == want
