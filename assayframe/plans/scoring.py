"""Jobs that score samples with saved models and saved predictions."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayframe.functions.columns import CONTROL, GROUP, ID, clean, label_columns, q
from assayframe.operators.metrics import loss_by_exposure
from assayframe.operators.saved_runs import SavedRun, is_saved, save_run
from assayframe.plans import models
from assayframe.session import work_dir
from assayframe.sources.submission import write_wide
from assayframe.sources.tables import (DRUGS, SCORED, TEMPLATE, TEST_FEATURES, TRAIN_FEATURES, distinct_samples, labels_array,
                                       read_table, scored_label_names, with_blocks)

OOF_PREDICTIONS = "oof_predictions"
TEST_PREDICTIONS = "test_predictions"
RUN = ["model", "seed", "fold"]


def train_run(spark: SparkSession, base: str, path: str, seeds: tuple[int, ...] = (0,), k: int = 5) -> None:
    """Train a linear model per seed, group-aware fold and scored label and save them all below ``path``."""
    inputs = models.ModelInputs(spark, base)
    predictions, nets = models._cv(inputs, seeds, k, models.LINEAR)
    runs = {seed * k + fold: (seed, fold) for seed in seeds for fold in range(k)}
    folds = [inputs.folds(seed, k).withColumn("seed", F.lit(seed)) for seed in seeds]
    for more in folds[1:]:
        folds[0] = folds[0].unionByName(more)
    save_run(path, nets, runs, inputs.label_names, inputs.matrix, folds[0], predictions.filter("kind = 'oof'"))


def score_run(spark: SparkSession, base: str, path: str) -> DataFrame:
    """``(kind, sig_id, label, p)`` from the models saved below ``path``, without training.

    ``oof``: each training sample by the models that held it out, averaged over
    seeds.  ``test``: each test sample, averaged over all models.  Controls get 0.
    """
    run = SavedRun(spark, path)

    def scored(table: str, kind: str) -> DataFrame:
        samples = distinct_samples(with_blocks(read_table(spark, base, table)))
        controls = samples.filter(F.col("cp_type") == CONTROL)
        predicted = (run.predict(samples.filter(~F.col("cp_type").eqNullSafe(CONTROL)).select(ID, F.concat("g", "c").alias("x")), kind == "oof")
                     .groupBy(ID, "label").agg(F.avg("p").alias("p")))
        zeros = controls.select(ID, F.explode(F.array(*map(F.lit, run.labels))).alias("label"), F.lit(0.0).alias("p"))
        return predicted.unionByName(zeros).select(F.lit(kind).alias("kind"), ID, "label", "p")

    return scored(TRAIN_FEATURES, "oof").unionByName(scored(TEST_FEATURES, "test"))


def batch_inference(spark: SparkSession, base: str, run_dir: str | None = None) -> DataFrame:
    """Predictions of an earlier training run's saved models for all training and test samples.

    Without ``run_dir`` the run lies below the checkpoint folder, apart for each
    ``base``; it is trained only if there is none yet.
    """
    path = run_dir or work_dir(spark, "runs", hashlib.sha256(base.encode()).hexdigest()[:16])
    if not is_saved(spark, path):
        train_run(spark, base, path)
    return score_run(spark, base, path)


def ensemble_submission(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The mean of all saved runs' test predictions, as ``(sig_id, label, p)`` and as a submission file.

    Folds weigh the same within a seed, seeds within a model, and models among
    each other.  Where a run has no row or value, the mean of its model's held-out
    predictions for the label stands in.  Controls get 0.  The file, one CSV with the
    template's columns, is written below ``path`` or the checkpoint folder.
    """
    template = read_table(spark, base, TEMPLATE)
    labels = label_columns(template)
    tests, oof = read_table(spark, base, TEST_PREDICTIONS), read_table(spark, base, OOF_PREDICTIONS)

    def controls(table: str) -> DataFrame:
        return read_table(spark, base, table).filter(F.col("cp_type") == CONTROL).select(ID, F.lit(True).alias("_control")).distinct()

    def values(table: DataFrame) -> list:
        return [clean(q(name)) if name in table.columns else F.lit(None).cast("double") for name in labels]

    held_out = oof.dropDuplicates([ID, *RUN]).join(controls(TRAIN_FEATURES), ID, "left")
    means = held_out.groupBy("model").agg(F.array(*[
        F.coalesce(F.avg(F.when(value.isNotNull() & F.col("_control"), 0.0).otherwise(value)), F.lit(0.0))
        for value in values(oof)]).alias("_means"))
    # the windows run over one row per saved run
    share = 1 / (F.count("*").over(Window.partitionBy("model", "seed")) * F.col("_seeds") * F.col("_models"))
    runs = tests.select(RUN).distinct()
    weights = (runs.join(runs.groupBy("model").agg(F.countDistinct("seed").alias("_seeds")), "model")
               .join(runs.agg(F.countDistinct("model").alias("_models")))
               .join(means, "model", "left").withColumn("_weight", share)
               .withColumn("_means", F.coalesce("_means", F.array_repeat(F.lit(0.0), len(labels)))).checkpoint())
    fallback = weights.agg(F.array(*[F.sum(F.col("_weight") * F.get("_means", F.lit(n))) for n in range(len(labels))]).alias("_fallback"))
    gains = (tests.dropDuplicates([ID, *RUN]).join(template.select(ID), ID, "left_semi").join(weights, RUN)
             .groupBy(ID).agg(F.array(*[F.sum(F.col("_weight") * (value - F.get("_means", F.lit(n))))
                                        for n, value in enumerate(values(tests))]).alias("_gains")))
    order = template.select(ID, F.monotonically_increasing_id().alias("_place"))
    wide = (order.join(fallback).join(gains, ID, "left").join(controls(TEST_FEATURES), ID, "left")
            .select("_place", ID, *[F.when(F.col("_control"), 0.0).otherwise(
                F.coalesce(F.get("_fallback", F.lit(n)), F.lit(0.0)) + F.coalesce(F.get("_gains", F.lit(n)), F.lit(0.0))).alias(name)
                for n, name in enumerate(labels)]).checkpoint())
    write_wide(wide.orderBy("_place").drop("_place"), path or work_dir(spark, "submissions", uuid.uuid4().hex))
    return wide.unpivot([ID], labels, "label", "p")


def compound_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Validation loss of every saved run, apart for compounds that its models saw in training and new ones.

    A lower loss on seen compounds tells that the run's score is better than it
    will be on new compounds.  Controls take no part.
    """
    names = scored_label_names(spark, base)
    # Spark sizes an array by one element and would broadcast all predictions.
    held_out = (read_table(spark, base, OOF_PREDICTIONS).dropDuplicates([ID, *RUN])
                .select(ID, *RUN, F.array(*[clean(q(name)) for name in names]).alias("p")).hint("merge"))
    treated = (distinct_samples(read_table(spark, base, TRAIN_FEATURES).select(ID, "cp_type"))
               .filter(~F.col("cp_type").eqNullSafe(CONTROL)).select(ID))
    samples = (labels_array(read_table(spark, base, SCORED), names).join(treated, ID)
               .join(read_table(spark, base, DRUGS).select(ID, GROUP), ID))
    return loss_by_exposure(held_out.join(samples, ID), ["model", "seed"], GROUP).withColumnRenamed("n_groups", "n_compounds")
