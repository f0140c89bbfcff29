"""Bounds of folds that are balanced on many labels."""

import os

import numpy as np
import pandas as pd
import pytest

from assayframe.functions.columns import ID
from assayframe.operators.folds import deal_label_sets, multilabel_kfold


def check_bounds(positives: np.ndarray, sizes: np.ndarray, k: int) -> None:
    """``positives`` has a row per label and a column per fold."""
    assert np.ptp(sizes) <= 0.01 * sizes.sum() + 1
    total = positives.sum(axis=1)
    for counts, p in zip(positives, total):
        assert p < k or (p // k - 1 <= counts.min() and counts.max() <= -(-p // k) + 1)


@pytest.mark.parametrize("seed", range(6))
def test_label_sets_are_dealt_within_bounds(seed):
    rng = np.random.default_rng(seed)
    n, labels, k = 1500, 60, 5
    share = rng.choice([0.001, 0.005, 0.02, 0.2], labels) * (1 + seed % 2)
    y = rng.random((n, labels)) < share
    sets, sizes = np.unique(y, axis=0, return_counts=True)
    dealt = deal_label_sets([np.flatnonzero(s) for s in sets], sizes, k, seed)
    assert (dealt.sum(axis=1) == sizes).all() and (dealt >= 0).all()
    check_bounds(sets.T.astype(int) @ dealt, dealt.sum(axis=0), k)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_every_label_keeps_its_bounds(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "train_targets_scored.parquet")
    labels = pd.read_parquet(path).set_index(ID)
    table = spark.read.parquet(path)
    for seed in (0, 1) if scale == "sf0.1" else (0,):
        folds = multilabel_kfold(table, 5, seed).toPandas().set_index(ID)["fold"]
        assert folds.index.is_unique and set(folds.index) == set(labels.index)
        positives = labels.groupby(folds).sum()
        check_bounds(positives.to_numpy().T, folds.value_counts().to_numpy(), 5)
    again = multilabel_kfold(table.repartition(3), 5, seed).toPandas().set_index(ID)["fold"]
    assert again.sort_index().equals(folds.sort_index())


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([("a", 1, None), ("b", 0, 0), ("c", 1, 1)], f"{ID} string, x int, y int")
    assert sorted(r["fold"] for r in multilabel_kfold(table, 3).collect()) == [0, 1, 2]
    assert multilabel_kfold(table.limit(0)).isEmpty()
