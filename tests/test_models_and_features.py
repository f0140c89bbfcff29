"""Row coverage, saved state and value laws of the model, ensemble and feature jobs."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.operators import augment, features
from assayframe.operators.ensemble import apply_calibrators
from assayframe.plans import models
from assayframe.plans.features import train_blocks


def test_labels_without_model_keep_their_predictions(spark):
    preds = spark.createDataFrame([("a", "fitted", 0.2), ("b", "fitted", 0.4), ("a", "rare", 0.7)], f"{ID} string, label string, p double")
    folds = spark.createDataFrame([("a", "fitted", 0), ("b", "fitted", 1)], f"{ID} string, label string, fold int")
    coefs = spark.createDataFrame([("fitted", 0, 0.0, 0.0)], "label string, model int, a double, b double")
    found = {(r[ID], r["label"]): r["p_cal"] for r in apply_calibrators(preds, coefs, folds).collect()}
    assert found == {("a", "fitted"): 0.5, ("b", "fitted"): 0.4, ("a", "rare"): 0.7}


def test_training_keeps_treated_samples_of_any_spelling(spark, odd_dir):
    raw = pd.read_parquet(f"{odd_dir}/train_features.parquet", columns=[ID, "cp_type"])
    labelled = set(pd.read_parquet(f"{odd_dir}/train_targets_scored.parquet", columns=[ID])[ID])
    treated = set(raw[raw["cp_type"] != "ctl_vehicle"][ID]) & labelled
    assert {r[ID] for r in models.ModelInputs(spark, odd_dir).train.select(ID).collect()} == treated


def test_every_training_sample_has_out_of_fold_predictions(spark, small_dir):
    rows = models.cross_val_predict(spark, small_dir).filter("kind = 'oof'")
    samples = pd.read_parquet(f"{small_dir}/train_features.parquet", columns=[ID, "cp_type"]).drop_duplicates()
    counts = rows.groupBy(ID).agg(F.count("*").alias("n"), F.countDistinct("seed", "label").alias("cells"), F.max("p").alias("p")).collect()
    assert {r[ID] for r in counts} == set(samples[ID])
    assert {(r["n"], r["cells"]) for r in counts} == {(412, 412)}
    controls = set(samples[samples["cp_type"] == "ctl_vehicle"][ID])
    assert all((r["p"] == 0) == (r[ID] in controls) for r in counts)


def test_a_search_resumes_from_its_trial_table(spark, small_dir, tmp_path, monkeypatch):
    first = models.parameter_search(spark, small_dir, n_trials=1, run_dir=str(tmp_path)).collect()
    calls = []
    real = models._cv
    monkeypatch.setattr(models, "_cv", lambda *a, **k: calls.append(a) or real(*a, **k))
    again = models.parameter_search(spark, small_dir, n_trials=2, run_dir=str(tmp_path)).collect()
    assert len(first) == 1 and len(again) == 2 and set(first) <= set(again) and len(calls) == 1


def test_a_constant_row_has_no_skew(spark):
    rows = spark.createDataFrame([("a", [0.1] * 772, [0.3] * 100)], f"{ID} string, g array<double>, c array<double>")
    found = {r["block"]: (r["skew"], r["kurt"]) for r in features.row_moments(rows).collect()}
    assert found["g"] == found["c"] == (0.0, 0.0)


@pytest.mark.parametrize("alpha", [0.2, 1.0])
def test_mixing_weights_average_one_half(alpha):
    for batches in (1, 2, 5, 44):
        weights = [augment.batch_weight(b, batches, alpha, 3) for b in range(batches)]
        assert abs(np.mean(weights) - 0.5) <= 0.05 and all(0 <= w <= 1 for w in weights)


@pytest.mark.parametrize("stage", [features.PCAFeatures, features.ClusterFeatures])
def test_saved_components_and_clusters_give_the_same_features(spark, small_dir, tmp_path, stage):
    df, names = train_blocks(spark, small_dir)
    sizes = {"g": 3, "c": 2}
    fitted = stage(sizes).fit(df, names)
    fitted.save(spark, f"{tmp_path}/state")
    loaded = stage().load(spark, f"{tmp_path}/state")
    new = ["pca_g", "pca_c"] if stage is features.PCAFeatures else ["cluster_g", "cluster_c"]
    a, b = (s.transform(df, names)[0].select(ID, *new).orderBy(ID).collect() for s in (fitted, loaded))
    assert a == b and len(a[0][new[0]]) == 3


def test_normal_scores_of_a_block(spark):
    """Ties lie in the middle of their run; absent values, rows and landmarks give no score."""
    rows = spark.createDataFrame([(1, [2.0, 0.5, 1.0]), (2, [9.0, None, 1.0]), (3, None), (4, [0.5])], "id int, x array<double>")
    scores = features.rank_gauss_scores([[0.0, 2.0, 2.0, 2.0, 4.0], [0.0, 1.0, 2.0, 3.0, 4.0], None])
    found = {row["id"]: row["u"] for row in rows.select("id", scores(F.col("x")).alias("u")).collect()}
    score = NormalDist().inv_cdf
    assert found[1] == [0.0, pytest.approx(score(0.125)), None] and found[2] == [pytest.approx(score(1 - 1e-7)), None, None]
    assert found[3] is None and found[4] == [pytest.approx(score(0.0625))]
