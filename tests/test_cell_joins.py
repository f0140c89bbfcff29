"""Tables with a value per sample and label are never broadcast, however small their files are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assayframe.operators import augment, ensemble
from assayframe.plans import scoring
from assayframe.sources.tables import labels_array, labels_long

LABELS = [f"label_{n}" for n in range(60)]


@pytest.fixture
def truth(spark, tmp_path):
    """Sparse labels of 2,000 samples in a small file; broadcast tables may have 4 MB at most."""
    rows = spark.range(2000).select(F.format_string("id_%09d", "id").alias("sig_id"), *[
        (F.col("id") % 60 == n).cast("int").alias(name) for n, name in enumerate(LABELS)])
    rows.write.parquet(str(tmp_path / "labels"))
    before = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4MB")
    yield spark.read.parquet(str(tmp_path / "labels"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", before)


def predictions(truth):
    """The label's share for every cell, from one model."""
    return labels_long(truth).select(F.lit(0).alias("model"), F.lit(0).alias("seed"), F.lit(0).alias("fold"),
                                     "sig_id", "label", F.lit(1 / 60).alias("p"))


def test_complete_predictions(truth):
    template = truth.select("sig_id", *[F.lit(0.5).alias(name) for name in LABELS])
    found = ensemble.complete_predictions(template, predictions(truth).filter(F.col("label") != "label_0"))
    assert found.agg(F.count("*"), F.sum((F.col("p") == 0).cast("int"))).first()[:] == (120_000, 2000)


def test_fit_label_weights(truth):
    found = ensemble.fit_label_weights(predictions(truth).withColumn("p", F.lit(0.5)), labels_long(truth), [0]).collect()
    assert [row["weight"] for row in found] == pytest.approx([1 / 30] * 60, abs=2e-3)


def test_fit_blend_weights(truth):
    weights, _ = ensemble.fit_blend_weights(predictions(truth).withColumn("p", F.lit(0.5)), labels_long(truth), [0])
    assert weights[0] == pytest.approx(1 / 30, abs=1e-4)


@pytest.mark.parametrize("mode", ["mixup", "cutmix"])
def test_mix(truth, mode):
    rows = labels_array(truth, LABELS).select("sig_id", F.array_repeat(F.length("sig_id") / 12, 800).alias("x"), F.col("y").cast("array<double>"))
    mixed = augment.mix(rows, augment.pair_rows(rows), mode)
    assert mixed.agg(F.count("*"), F.min(F.array_min("x"))).first()[:] == (2000, 1.0)


def test_fit_calibrators(truth):
    kept = labels_long(truth).filter(F.col("sig_id") < "id_000001980")
    preds = predictions(truth).withColumn("p", F.pmod(F.xxhash64("sig_id", "label"), F.lit(1000)) / 1000)
    folds = kept.select("sig_id", "label", F.lit(-99).alias("fold"))
    found = ensemble.fit_calibrators(preds, kept, folds, k=0).collect()
    assert len(found) == 60 and all(row["ll"] > -33 * 5.2 for row in found)


def test_compound_leakage(spark, truth, tmp_path):
    ids = truth.select("sig_id")
    runs = spark.range(10).select(F.lit("net").alias("model"), F.col("id").alias("seed"), F.lit(0).alias("fold"))
    tables = {"train_targets_scored": truth, "train_features": ids.withColumn("cp_type", F.lit("trt_cp")),
              "train_drug": ids.withColumn("drug_id", F.substring("sig_id", 10, 2)),
              "oof_predictions": ids.crossJoin(runs).select("*", *[F.lit(1 / 60).alias(name) for name in LABELS])}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = scoring.compound_leakage(spark, str(tmp_path)).collect()
    assert {(row["seed"], row["seen"], row["n_samples"]) for row in found} == {(seed, False, 2000) for seed in range(10)}
