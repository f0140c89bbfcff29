"""Saving the models of a training run one by one, and scoring samples with them later.

A run's folder holds a manifest that lists every model by seed, fold and label,
the models' parameters in one folder per seed and fold, the fitted scaler, the
folds of the training samples and each label's mean held-out prediction.  A
later session scores with what it finds: models that are in the manifest but
whose parameters are gone contribute their label's mean.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import ID, clean
from assayframe.operators import nets as N
from assayframe.operators.features import StandardScaler
from assayframe.operators.models import FeatureMatrix

MODEL = ["seed", "fold", "label"]
#: Stands for the layers that all labels of a network share.
SHARED = ""


def save_run(path: str, nets: N.TrainedNets, runs: dict[int, tuple[int, int]], labels: Sequence[str],
             matrix: FeatureMatrix, folds: DataFrame, held_out: DataFrame) -> None:
    """Save ``nets``, whose models are the seeds and folds in ``runs``, below ``path``.

    ``folds(sig_id, seed, fold)`` tells which fold held a sample out, and
    ``held_out(label, p)`` are the predictions made then.
    """
    spark = folds.sparkSession
    rows = []
    for model, (seed, fold) in runs.items():
        *shared, weights, bias = N.unflatten(nets.spec, nets.params[model])
        if shared:
            rows.append((seed, fold, SHARED, np.concatenate([p.ravel() for p in shared]).tolist()))
        rows += [(seed, fold, label, [*weights[:, n].tolist(), float(bias[n])]) for n, label in enumerate(labels)]
    about = json.dumps({"spec": asdict(nets.spec), "labels": list(labels), "features": matrix.names})
    models = spark.createDataFrame(rows, "seed int, fold int, label string, params array<double>")
    models.repartition("seed", "fold").write.mode("overwrite").partitionBy("seed", "fold").parquet(f"{path}/models")
    matrix.scaler.save(spark, f"{path}/scaler")
    folds.select(ID, "seed", "fold").write.mode("overwrite").parquet(f"{path}/folds")
    held_out.groupBy("label").agg(F.avg("p").alias("mean")).write.mode("overwrite").parquet(f"{path}/means")
    # the manifest comes last, so a run that has one is complete
    manifest = spark.createDataFrame([row[:3] for row in rows], "seed int, fold int, label string")
    manifest.withColumn("about", F.lit(about)).write.mode("overwrite").parquet(f"{path}/manifest")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete run."""
    try:
        return not spark.read.parquet(f"{path}/manifest").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


class SavedRun:
    """A run read back from its folder; nothing is fitted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.manifest = spark.read.parquet(f"{path}/manifest")
        self.models = spark.read.schema("label string, params array<double>, seed int, fold int").parquet(f"{path}/models")
        self.folds = spark.read.parquet(f"{path}/folds")
        self.means = spark.read.parquet(f"{path}/means")
        about = json.loads(self.manifest.first()["about"])
        self.spec = N.NetSpec(**(about["spec"] | {"hidden": tuple(about["spec"]["hidden"])}))
        self.labels: list[str] = about["labels"]
        self.matrix = FeatureMatrix(about["features"])
        self.matrix.scaler = StandardScaler(blocks=("x",)).load(spark, f"{path}/scaler")

    def absent(self) -> DataFrame:
        """``(seed, fold, label)`` of the models whose parameters are gone; all labels of a network without shared layers."""
        gone = self.manifest.join(self.models, MODEL, "left_anti").select(MODEL)
        broken = gone.filter(F.col("label") == SHARED).select("seed", "fold")
        return (gone.unionByName(self.manifest.join(broken, ["seed", "fold"]).select(MODEL))
                .filter(F.col("label") != SHARED).distinct())

    def networks(self) -> tuple[N.TrainedNets, dict[tuple[int, int], int]]:
        """One network per seed and fold of the manifest, with NaN for absent parameters, and their numbers."""
        runs = {tuple(r): n for n, r in enumerate(self.manifest.select("seed", "fold").distinct().sort("seed", "fold").collect())}
        place = {label: n for n, label in enumerate(self.labels)}
        params = {n: np.full(self.spec.size(), np.nan) for n in runs.values()}
        outputs = self.spec.shapes()[-2]  # the weights of the last layer; its bias follows
        for row in self.models.toLocalIterator():
            flat = params[runs[row["seed"], row["fold"]]]
            if row["label"] == SHARED:
                flat[:len(row["params"])] = row["params"]
            else:
                last = flat[-(outputs[0] + 1) * outputs[1]:].reshape(outputs[0] + 1, outputs[1])  # a view
                last[:, place[row["label"]]] = row["params"]
        return N.TrainedNets(self.spec, params), runs

    def predict(self, samples: DataFrame, held_out: bool = False) -> DataFrame:
        """``(seed, fold, sig_id, label, p)`` of ``samples(sig_id, x)`` with raw readings.

        Every model predicts every sample; with ``held_out``, each sample is predicted
        only by the models of its own fold, which have not seen it.
        """
        nets, runs = self.networks()
        table = samples.sparkSession.createDataFrame([(*run, n) for run, n in runs.items()], "seed int, fold int, _model int")
        x = self.matrix.transform(samples.select(ID, "x"))
        if held_out:
            mine = self.folds.join(F.broadcast(table), ["seed", "fold"]).groupBy(ID).agg(F.collect_list("_model").alias("model"))
            x = x.join(mine, ID)
        else:
            x = x.withColumn("model", F.array(*map(F.lit, nets.params)))
        return (N.score_nets(x, nets, self.labels).join(F.broadcast(table), F.col("model") == F.col("_model"))
                .join(F.broadcast(self.means), "label", "left")  # one row per label
                .select("seed", "fold", ID, "label", F.coalesce(clean("p"), "mean", F.lit(0.0)).alias("p")))
