"""Jobs that train, cross-validate, reload and tune multi-label models."""

from __future__ import annotations

import functools
import hashlib
import json
import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import ID, feature_columns, label_columns
from assayframe.operators import ensemble as E
from assayframe.operators import metrics as X
from assayframe.operators import models as M
from assayframe.operators import nets as N
from assayframe.operators.folds import group_multilabel_kfold
from assayframe.operators.prepare import is_control
from assayframe.operators.transfer import fit_transfer
from assayframe.plans.features import train_blocks
from assayframe.session import work_dir
from assayframe.sources.tables import (DRUGS, NONSCORED, SCORED, TEST_FEATURES, TRAIN_FEATURES,
                                       TRIALS, distinct_samples, labels_array, labels_long, read_table,
                                       with_blocks)

LINEAR = dict(hidden=(), l2=1e-3, lr=1e-2, rounds=15, local_epochs=2, batch_size=64)
NEURAL = dict(hidden=(128,), l2=1e-4, lr=2e-3, rounds=20, local_epochs=2, batch_size=64)
TRANSFER = dict(NEURAL, rounds=10)


class ModelInputs:
    """Standardised feature arrays of distinct training and test samples, and labels."""

    def __init__(self, spark: SparkSession, base: str, treated_only: bool = True, smoothing: float = 0.0,
                 label_table: str = SCORED):
        raw = read_table(spark, base, TRAIN_FEATURES)
        train, names = train_blocks(spark, base)
        if treated_only:
            train = train.filter(~is_control())
        labels = read_table(spark, base, label_table)
        self.label_names = [c for c in labels.columns if c != ID]
        self.feature_names = names["g"] + names["c"]
        y = labels_array(labels, self.label_names).withColumn(
            "y", F.transform("y", lambda v: v.cast("double") * (1 - smoothing) + smoothing / 2))
        x_train = train.select(ID, "cp_type", F.concat("g", "c").alias("x"))
        self.matrix = M.FeatureMatrix(self.feature_names).fit(x_train)
        self.train = self.matrix.transform(x_train).join(y, ID).checkpoint()
        test = distinct_samples(with_blocks(read_table(spark, base, TEST_FEATURES)))
        self.test = self.matrix.transform(test.select(ID, "cp_type", F.concat("g", "c").alias("x")))
        self.labels_long = labels_long(labels)
        self.prior = M.label_prevalence(self.train.select(ID, F.transform("y", lambda v: F.round(v)).alias("y")),
                                        len(self.label_names))
        self.spark = spark
        self.base = base
        self._folds: dict[tuple[int, int], DataFrame] = {}

    def spec(self, seed: int = 0, **kw) -> N.NetSpec:
        return N.NetSpec(n_in=len(self.feature_names), n_out=len(self.label_names), seed=seed, **kw)

    def folds(self, seed: int, k: int = 5) -> DataFrame:
        """Group-aware folds, dealt once for each ``seed`` and ``k``."""
        if (seed, k) not in self._folds:
            scored, drugs = (read_table(self.spark, self.base, table) for table in (SCORED, DRUGS))
            self._folds[seed, k] = group_multilabel_kfold(scored, drugs, k, seed).checkpoint()
        return self._folds[seed, k]


def prior_baseline(spark: SparkSession, base: str, strategy: str = "prior") -> DataFrame:
    """Feature-blind predictions for every test sample: each label's training prevalence."""
    return M.prior_baseline(labels_long(read_table(spark, base, SCORED)),
                            read_table(spark, base, TEST_FEATURES).select(ID), strategy)


def prior_baseline_cv_loss(spark: SparkSession, base: str, p_min: float = 0.0005) -> DataFrame:
    """Per-label log loss of the feature-blind baseline under group-aware cross-validation.

    Folds keep regular drugs whole; each sample is predicted by the label
    means of the other folds, clipped, with control samples set to 0.
    """
    scored = read_table(spark, base, SCORED)
    long = labels_long(scored)
    folds = group_multilabel_kfold(scored, read_table(spark, base, DRUGS), 5, 0)
    oof = M.cv_prior_predictions(long, folds)
    controls = read_table(spark, base, TRAIN_FEATURES).filter(F.col("cp_type") == "ctl_vehicle").select(ID)
    post = E.zero_controls(oof.withColumn("p", E.clip_probabilities(F.col("p"), p_min)), controls)
    per_label = X.per_label_log_loss(post, long)
    positives = long.groupBy("label").agg(F.sum("y").cast("long").alias("positives"))
    return per_label.join(positives, "label").select("label", "positives", F.col("n_samples").cast("long"), "loss")


def _cv(inputs: ModelInputs, seeds=(0, 1), k: int = 5, params: dict = LINEAR, init=None, average: bool = False):
    """Fit k fold models per seed in one training pass and score held-out and test rows.

    Predictions are ``(kind, seed, fold, sig_id, label, p)``; with ``average``, they are
    ``(kind, sig_id, label, p)`` with the mean over all models that predict a sample.
    """
    fold_tables = [inputs.folds(s, k).select(ID, (F.col("fold") + F.lit(s * k)).alias("fold")) for s in seeds]
    folds = functools.reduce(DataFrame.unionByName, fold_tables)
    # One row per sample, with a fold for each seed: the fold id encodes the seed and names the model that holds it out.
    folds = folds.groupBy(ID).agg(F.array_sort(F.collect_set("fold")).alias("fold"))
    # Spark sizes an array by one element and would broadcast all samples.
    train = inputs.train.hint("merge").join(folds, ID)
    fold_models = [s * k + f for s in seeds for f in range(k)]
    nets = _fit_fold_models(train, inputs.spec(seed=seeds[0], **params), fold_models, inputs.prior, k, init)
    if average:
        train = train.dropDuplicates([ID])  # where labels repeat
    oof = N.score_nets(train.select(ID, "x", F.col("fold").alias("model")), nets, inputs.label_names, average=average)
    test = N.score_nets(inputs.test.select(ID, "x", F.array(*map(F.lit, fold_models)).alias("model")), nets, inputs.label_names,
                        average=average)
    preds = oof.withColumn("kind", F.lit("oof")).unionByName(test.withColumn("kind", F.lit("test")))
    run = [] if average else [(F.col("model") / k).cast("int").alias("seed"), (F.col("model") % k).cast("int").alias("fold")]
    return preds.select("kind", *run, ID, "label", "p"), nets


def _fit_fold_models(train, spec, fold_models, prior, k, init=None):
    """Each model trains on the rows whose fold differs from its own within the same seed block."""
    others = lambda m: F.exists("fold", lambda f: (F.floor(f / k) == m // k) & (f != m))
    data = train.withColumn("models", F.array_compact(F.array(*[F.when(others(m), F.lit(m)) for m in fold_models])))
    models = {m: (init[m] if init and m in init else N.init_params(spec, prior, seed=spec.seed * 1000 + m))
              for m in fold_models}
    return N.train_nets(data, spec, models)


def cross_val_predict(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold and test predictions of a per-label logistic model, 5 group-aware folds, seeds 0 and 1.

    Models learn from treated samples.  A control has no mechanism, so its
    out-of-fold predictions are 0.  The prediction table is written partitioned
    by kind and read back.
    """
    inputs, seeds = ModelInputs(spark, base), (0, 1)
    preds, _ = _cv(inputs, seeds, 5, LINEAR)
    controls = distinct_samples(read_table(spark, base, TRAIN_FEATURES).filter(is_control()).select(ID))
    for seed in seeds:
        preds = preds.unionByName(inputs.folds(seed).join(controls, ID).select(
            F.lit("oof").alias("kind"), F.lit(seed).alias("seed"), "fold", ID,
            F.explode(F.array(*map(F.lit, inputs.label_names))).alias("label"), F.lit(0.0).alias("p")))
    path = work_dir(spark, "predictions", "cross_val_predict")
    preds.write.mode("overwrite").partitionBy("kind").parquet(path)
    return spark.read.parquet(path).select("kind", "seed", "fold", ID, "label", "p")


def _full_fit(inputs: ModelInputs, params: dict, seed: int = 0, prior_override=None, init=None) -> N.TrainedNets:
    spec = inputs.spec(seed=seed, **params)
    data = inputs.train.withColumn("models", F.array(F.lit(0)))
    start = init if init is not None else N.init_params(spec, inputs.prior if prior_override is None else prior_override)
    return N.train_nets(data, spec, {0: start})


def _test_predictions(inputs: ModelInputs, nets: N.TrainedNets, zero_labels=True) -> DataFrame:
    scored = N.score_nets(inputs.test.withColumn("model", F.lit(0)), nets, inputs.label_names)
    if zero_labels:
        none = [n for n, p in zip(inputs.label_names, inputs.prior) if p <= 0]
        if none:
            scored = scored.withColumn("p", F.when(F.col("label").isin(*none), F.lit(0.0)).otherwise(F.col("p")))
    return scored.select(ID, "label", "p")


def binary_relevance(spark: SparkSession, base: str) -> DataFrame:
    """One independent logistic classifier per scored label (no shared parameters);
    labels without positives predict 0."""
    inputs = ModelInputs(spark, base)
    return _test_predictions(inputs, _full_fit(inputs, LINEAR))


def svm_per_label(spark: SparkSession, base: str) -> DataFrame:
    """One linear support vector machine per scored label (squared hinge), with probability
    outputs from a per-label logistic (Platt) map fitted on out-of-fold margins."""
    inputs = ModelInputs(spark, base)
    params = dict(LINEAR, loss="hinge")
    margins, nets = _cv(inputs, (0,), 5, params)
    oof = margins.filter(F.col("kind") == "oof").select(ID, "label", "p")
    none_fold = oof.select(ID, "label", F.lit(-99).alias("fold"))
    with_pos = [n for n, p in zip(inputs.label_names, inputs.prior) if p > 0]
    coefs = E.fit_calibrators(oof.filter(F.col("label").isin(*with_pos)), inputs.labels_long, none_fold, k=0)
    test = margins.filter(F.col("kind") == "test").groupBy(ID, "label").agg(F.avg("p").alias("p"))
    calibrated = E.apply_calibrators(test, coefs)
    return calibrated.select(ID, "label", F.when(F.col("label").isin(*with_pos), F.col("p_cal"))
                             .otherwise(F.lit(0.0)).alias("p"))


def logistic_multilabel(spark: SparkSession, base: str) -> DataFrame:
    """Linear sigmoid model for every scored label, trained jointly on labels smoothed by 0.001."""
    inputs = ModelInputs(spark, base, smoothing=0.001)
    return _test_predictions(inputs, _full_fit(inputs, LINEAR), zero_labels=False)


def neural_multilabel(spark: SparkSession, base: str) -> DataFrame:
    """Shared hidden layer with one sigmoid per label, output biases at the label logits;
    one network per group-aware fold, test predictions averaged over folds."""
    inputs = ModelInputs(spark, base, smoothing=0.001)
    preds, _ = _cv(inputs, (0,), 5, NEURAL, average=True)
    return preds.filter(F.col("kind") == "test").select(ID, "label", "p")


def transfer_pretrain(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """``(sig_id, label, p)`` of the test samples, from networks that learned the auxiliary labels first.

    Each fold has its own networks for both steps; test predictions are averaged
    over folds.  Readings go in as they are, missing ones as 0, so nothing is
    fitted on the held-out samples.
    """
    scored, auxiliary = read_table(spark, base, SCORED), read_table(spark, base, NONSCORED)
    names, other = label_columns(scored), label_columns(auxiliary)

    def readings(table: str) -> DataFrame:
        samples = distinct_samples(with_blocks(read_table(spark, base, table)))
        return samples.select(ID, "cp_type", F.transform(F.concat("g", "c"), lambda v: F.coalesce(v, F.lit(0.0))).alias("x"))

    folds = group_multilabel_kfold(scored, read_table(spark, base, DRUGS), k, 0)
    rows = (readings(TRAIN_FEATURES).filter(~is_control()).join(labels_array(scored, names), ID)
            .join(labels_array(auxiliary, other, "aux"), ID).join(folds, ID).checkpoint())
    tests = readings(TEST_FEATURES)
    width = len(feature_columns(read_table(spark, base, TEST_FEATURES).columns))
    trained = fit_transfer(rows, width, len(other), len(names), range(k), **TRANSFER)
    return N.score_nets(tests.withColumn("model", F.array(*map(F.lit, trained.params))), trained, names, average=True)


def knn_multilabel(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Share of positive neighbours (smoothed) among the k nearest distinct training rows."""
    raw_train = distinct_samples(with_blocks(read_table(spark, base, TRAIN_FEATURES)))
    raw_test = distinct_samples(with_blocks(read_table(spark, base, TEST_FEATURES)))
    fill = lambda df: df.select(ID, F.transform(F.concat("g", "c"), lambda v: F.coalesce(v, F.lit(0.0))).alias("x"))
    nn = M.exact_knn(fill(raw_train), fill(raw_test), k)
    return M.knn_label_shares(nn, labels_long(read_table(spark, base, SCORED)), k)


def _oof_loss(preds: DataFrame, labels: DataFrame) -> float:
    oof = preds.filter(F.col("kind") == "oof")
    return float(X.mean_log_loss(oof, labels, ["seed"], 1e-15).agg(F.avg("loss")).first()[0])


def finished_trials(spark: SparkSession, path: str) -> set[int]:
    """Numbers of the completed trials in a trial table; none if it does not exist yet."""
    try:
        trials = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r["number"] for r in trials.filter(F.col("state") == "COMPLETE").select("number").collect()}


def parameter_search(spark: SparkSession, base: str, n_trials: int = 4, seed: int = 0,
                     run_dir: str | None = None) -> DataFrame:
    """Resumable random search over L2 strength (log-uniform) and learning rate of the linear
    model, minimising out-of-fold mean log loss.

    The best completed learning rate of the earlier studies is the first trial.
    Every finished trial is appended to a trial table in ``run_dir``; a rerun with
    the same folder skips trials whose number is already complete.  Without
    ``run_dir`` the table lies below the checkpoint folder, apart for each ``base``.
    """
    path = f"{run_dir}/trials" if run_dir else work_dir(spark, "trials", hashlib.sha256(base.encode()).hexdigest()[:16])
    earlier = read_table(spark, base, TRIALS).filter(F.col("state") == "COMPLETE") \
        .filter(F.col("value").isNotNull() & ~F.isnan("value")).orderBy("value", "number").select("params_learning_rate").first()
    done = finished_trials(spark, path)
    inputs = ModelInputs(spark, base)
    rng = np.random.default_rng(seed)
    plan = []
    for t in range(n_trials):
        l2 = float(10 ** rng.uniform(-5, -1))
        lr = float(earlier[0]) if t == 0 and earlier and earlier[0] else float(10 ** rng.uniform(-3, -1.5))
        plan.append((t, l2, lr))
    for number, l2, lr in plan:
        if number in done:
            continue
        params = dict(LINEAR, l2=l2, lr=lr)
        preds, _ = _cv(inputs, (0,), 5, params)
        value = _oof_loss(preds, inputs.labels_long)
        row = [(number, value, json.dumps({"l2": l2, "lr": lr}), "COMPLETE")]
        spark.createDataFrame(row, "number bigint, value double, params string, state string") \
            .write.mode("append").parquet(path)
    return spark.read.parquet(path).dropDuplicates(["number"]).select("number", "value", "params", "state")


ABLATIONS = {"base": (), "clip": ("clip",), "rank_gauss": ("rank_gauss",), "clip_rank_gauss": ("clip", "rank_gauss")}


def ablation_study(spark: SparkSession, base: str) -> DataFrame:
    """Cross-validated loss of the linear model under each feature recipe, against the base recipe."""
    from assayframe.plans.features import apply_recipe
    from assayframe.operators.prepare import union_splits
    import copy
    rows = []
    shared = ModelInputs(spark, base)
    for name, steps in ABLATIONS.items():
        inputs = copy.copy(shared)
        if steps:
            df, names = train_blocks(spark, base)
            test = distinct_samples(with_blocks(read_table(spark, base, TEST_FEATURES)))
            both = union_splits(df.filter(~is_control()), test)
            out, new_names = apply_recipe(both, names, steps)
            x = out.select(ID, "split", F.concat("g", "c").alias("x"))
            matrix = M.FeatureMatrix(new_names["g"] + new_names["c"]).fit(x.filter(F.col("split") == "train"))
            xs = matrix.transform(x)
            inputs.train = xs.filter(F.col("split") == "train").drop("split").join(shared.train.select(ID, "y").hint("merge"), ID)
            inputs.test = xs.filter(F.col("split") == "test").drop("split")
        preds, _ = _cv(inputs, (0,), 5, LINEAR)
        rows.append((name, ",".join(steps), _oof_loss(preds, inputs.labels_long)))
    base_loss = rows[0][2]
    return spark.createDataFrame([(n, s, v, v - base_loss) for n, s, v in rows],
                                 "recipe string, steps string, oof_loss double, delta_vs_base double")
