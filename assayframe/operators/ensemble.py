"""Combining, calibrating and post-processing predictions.

Predictions are long tables ``(..., sig_id, label, p)`` with optional
``model``, ``seed`` and ``fold`` keys.  Fitted weights are state sized by the
number of models or labels: each optimisation step is one distributed
aggregate, and only the sums (a few numbers per model or label) reach the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.functions.ranking import rank_within
from assayframe.functions.stats import hash_uniform
from assayframe.operators.metrics import with_truth

EPS = 1e-15


def _map_lit(values: Mapping, key_type: str = "string", value_type: str = "double") -> Column:
    pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs).cast(f"map<{key_type},{value_type}>")


def average_runs(preds: DataFrame, kind: str = "oof", keys: Sequence[str] = ("model",)) -> DataFrame:
    """Out-of-fold: mean over seeds.  Test: mean over folds, then over seeds."""
    keys = list(keys)
    if kind == "test":
        per_seed = preds.groupBy(*keys, "seed", ID, "label").agg(F.avg("p").alias("p"))
        return per_seed.groupBy(*keys, ID, "label").agg(F.avg("p").alias("p"))
    return preds.groupBy(*keys, ID, "label").agg(F.avg("p").alias("p"))


def count_weighted_average(preds: DataFrame, counts: DataFrame) -> DataFrame:
    """Weight each (seed, fold) model per label by its share of training positives.

    ``counts`` holds ``(seed, fold, label, train_positives)`` (sized by models
    times labels, so it is broadcast).  A label whose counts sum to 0 gets the
    plain mean.
    """
    n = counts.select("seed", "fold", "label", F.col("train_positives").cast("double").alias("_n"))
    joined = preds.join(F.broadcast(n), ["seed", "fold", "label"])
    agg = joined.groupBy(ID, "label").agg(F.sum(F.col("_n") * F.col("p")).alias("_np"),
                                          F.sum("_n").alias("_nn"), F.avg("p").alias("_mean"))
    return agg.select(ID, "label", F.when(F.col("_nn") > 0, F.col("_np") / F.col("_nn"))
                      .otherwise(F.col("_mean")).alias("p"))


def blend(preds: DataFrame, weights: Mapping[int, float] | None = None) -> DataFrame:
    """Weighted sum over models (``weights`` by model), or the true mean when None."""
    if weights is None:
        return preds.groupBy(ID, "label").agg(F.avg("p").alias("p"))
    w = _map_lit({int(k): float(v) for k, v in weights.items()}, "int")
    return preds.groupBy(ID, "label").agg(
        F.sum(F.coalesce(F.element_at(w, F.col("model").cast("int")), F.lit(0.0)) * F.col("p")).alias("p"))


def clip_probabilities(p: Column, p_min: float) -> Column:
    """Clamp to [p_min, 1 - p_min]; NULL stays NULL."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(p_min)), F.lit(1.0 - p_min)))


def snap_probabilities(p: Column, threshold: float = 1e-5) -> Column:
    return F.when(p < threshold, F.lit(0.0)).when(p > 1 - threshold, F.lit(1.0)).otherwise(p)


def rare_labels(labels_long: DataFrame, exactly: int = 1) -> DataFrame:
    """Labels with exactly ``exactly`` positives."""
    return (labels_long.groupBy("label").agg(F.sum("y").alias("_pos"))
            .filter(F.col("_pos") == exactly).select("label"))


def override_rare_labels(preds: DataFrame, rare: DataFrame, value: float = 0.000012,
                         col: str = "p") -> DataFrame:
    """Set predictions of the given labels to a fixed value (rare list is label-sized)."""
    flagged = preds.join(F.broadcast(rare.withColumn("_rare", F.lit(True))), "label", "left")
    return flagged.withColumn(col, F.when(F.col("_rare"), F.lit(value)).otherwise(F.col(col))).drop("_rare")


def zero_controls(preds: DataFrame, controls: DataFrame, col: str = "p") -> DataFrame:
    """Set every prediction of the listed control ids to 0."""
    flagged = preds.join(controls.select(ID).distinct().withColumn("_ctl", F.lit(True)), ID, "left")
    return flagged.withColumn(col, F.when(F.col("_ctl"), F.lit(0.0)).otherwise(F.col(col))).drop("_ctl")


def post_process(preds: DataFrame, rare: DataFrame, controls: DataFrame, p_min: float = 0.0005,
                 rare_value: float = 0.000012) -> DataFrame:
    """Clip, then override rare labels, then zero control samples, in that order."""
    clipped = preds.withColumn("p", clip_probabilities(F.col("p"), p_min))
    return zero_controls(override_rare_labels(clipped, rare, rare_value), controls)


def complete_predictions(template: DataFrame, preds: DataFrame) -> DataFrame:
    """Every template (id, label) with its prediction, 0 where none exists.

    Both sides have a row per cell, however small their files are, so the join merges them.
    """
    names = [c for c in template.columns if c != ID]
    cells = template.select(ID).unpivot([ID], [], "label", "p") if not names else \
        template.select(ID, *[F.lit(None).cast("double").alias(n) for n in names]) \
        .unpivot([ID], names, "label", "_t").select(ID, "label")
    return (cells.join(preds.select(ID, "label", "p").hint("merge"), [ID, "label"], "left")
            .select(ID, "label", F.coalesce("p", F.lit(0.0)).alias("p")))


# ------------------------------------------------------------ fitted weights

def _model_matrix(preds: DataFrame, labels_long: DataFrame, models: Sequence[int]) -> DataFrame:
    """``(sig_id, label, y, p array)`` with one element per model, cached for iteration."""
    pivot = preds.groupBy(ID, "label").pivot("model", list(models)).agg(F.first("p"))
    arr = F.array(*[F.col(f"`{m}`").cast("double") for m in models])
    return with_truth(pivot, labels_long).select(
        ID, "label", "y", arr.alias("pm"))


def fit_blend_weights(preds: DataFrame, labels_long: DataFrame, models: Sequence[int],
                      max_iter: int = 60) -> tuple[np.ndarray, float]:
    """Weights in [0, 1] per model minimising mean log loss of sum(w p), no sum-to-one rule.

    Log loss of a linear blend is convex in the weights, so a projected Newton
    method with backtracking reaches the box minimum.  Each evaluation is one
    aggregate returning the loss, gradient and Hessian (M + M + M*M numbers).
    """
    m = len(models)
    data = _model_matrix(preds, labels_long, models).persist()
    n_cells = data.count()

    def evaluate(w):
        wl = F.array(*[F.lit(float(v)) for v in w])
        s = F.aggregate(F.zip_with("pm", wl, lambda a, b: F.coalesce(a, F.lit(0.0)) * b), F.lit(0.0), lambda a, b: a + b)
        qv = F.least(F.greatest(s, F.lit(EPS)), F.lit(1 - EPS))
        inside = (s > EPS) & (s < 1 - EPS)
        y = F.col("y")
        loss = -(y * F.log(qv) + (1 - y) * F.log(1 - qv))
        d1 = F.when(inside, -(y / qv) + (1 - y) / (1 - qv)).otherwise(0.0)
        d2 = F.when(inside, y / (qv * qv) + (1 - y) / ((1 - qv) * (1 - qv))).otherwise(0.0)
        pm = lambda i: F.coalesce(F.element_at("pm", i + 1), F.lit(0.0))
        aggs = [F.sum(loss).alias("loss")]
        aggs += [F.sum(d1 * pm(i)).alias(f"g{i}") for i in range(m)]
        aggs += [F.sum(d2 * pm(i) * pm(j)).alias(f"h{i}_{j}") for i in range(m) for j in range(m)]
        r = data.agg(*aggs).first()
        g = np.array([r[f"g{i}"] for i in range(m)]) / n_cells
        h = np.array([[r[f"h{i}_{j}"] for j in range(m)] for i in range(m)]) / n_cells
        return r["loss"] / n_cells, g, h

    x, state = batched_newton(lambda pts: {"w": evaluate(pts["w"])}, {"w": np.full(m, 1.0 / m)},
                              0.0, 1.0, max_iter)
    w, f = x["w"], state["w"][0]
    data.unpersist()
    return w, f


def batched_newton(evaluate, x0: dict, lo: float | None = None, hi: float | None = None,
                   max_iter: int = 60, xtol: float = 1e-11) -> tuple[dict, dict]:
    """Projected Newton with backtracking for many small independent problems.

    ``evaluate(points)`` takes ``{key: x}`` and returns ``{key: (f, g, h)}``
    (objective to minimise, gradient, Hessian) for all keys in one distributed
    pass, so every iteration costs one Spark job whatever the number of keys.
    A key whose step does not lower f retries with a quarter of the step.
    """
    x = {k: np.atleast_1d(np.asarray(v, dtype=float)) for k, v in x0.items()}
    state = evaluate(x)
    scale = {k: 1.0 for k in x}
    active = set(x)
    for _ in range(max_iter):
        if not active:
            break
        cand = {}
        for k in active:
            f, g, h = state[k]
            g = np.atleast_1d(g)
            h = np.atleast_2d(h)
            free = np.ones_like(g, dtype=bool)
            if lo is not None:
                free &= ~((x[k] <= lo) & (g > 0))
            if hi is not None:
                free &= ~((x[k] >= hi) & (g < 0))
            step = np.zeros_like(g)
            if free.any():
                hf = h[np.ix_(free, free)] + 1e-12 * np.eye(int(free.sum()))
                step[free] = np.linalg.solve(hf, g[free])
            c = x[k] - scale[k] * step
            if lo is not None or hi is not None:
                c = np.clip(c, -np.inf if lo is None else lo, np.inf if hi is None else hi)
            cand[k] = c
        trial = dict(x)
        trial.update(cand)
        new = evaluate(trial)
        nxt = set()
        for k in active:
            f_old, f_new = state[k][0], new[k][0]
            moved = float(np.max(np.abs(cand[k] - x[k])))
            if f_new <= f_old + 1e-14 * max(1.0, abs(f_old)):
                x[k], state[k], scale[k] = cand[k], new[k], 1.0
                if moved > xtol:
                    nxt.add(k)
            else:
                scale[k] /= 4.0
                if scale[k] > 1e-9 and moved > xtol:
                    nxt.add(k)
        active = nxt
    return x, state


def fit_label_weights(preds: DataFrame, labels_long: DataFrame, models: Sequence[int],
                      max_iter: int = 60) -> DataFrame:
    """One weight in [0, 1] per label on the summed model predictions.

    The mean loss separates by label, so every label runs its own projected
    Newton iteration; all labels advance together, one ``groupBy(label)``
    aggregate per step.  Returns ``(label, weight, loss)``.
    """
    spark = preds.sparkSession
    data = with_truth(preds.groupBy(ID, "label").agg(F.sum("p").alias("s")), labels_long).select("label", "s", "y").persist()
    names = [r["label"] for r in data.select("label").distinct().collect()]

    def evaluate(points):
        weights = spark.createDataFrame([(k, float(v[0])) for k, v in points.items()], "label string, w double")
        s = F.col("w") * F.col("s")
        qv = F.least(F.greatest(s, F.lit(EPS)), F.lit(1 - EPS))
        inside = (s > EPS) & (s < 1 - EPS)
        y = F.col("y")
        loss = -(y * F.log(qv) + (1 - y) * F.log(1 - qv))
        g = F.when(inside, (-(y / qv) + (1 - y) / (1 - qv)) * F.col("s")).otherwise(0.0)
        h = F.when(inside, (y / (qv * qv) + (1 - y) / ((1 - qv) * (1 - qv))) * F.col("s") * F.col("s")).otherwise(0.0)
        rows = data.join(F.broadcast(weights), "label").groupBy("label").agg(F.avg(loss).alias("f"), F.avg(g).alias("g"), F.avg(h).alias("h")).collect()
        return {r["label"]: (r["f"], np.array([r["g"]]), np.array([[r["h"]]])) for r in rows}

    w, state = batched_newton(evaluate, {n: 1.0 / len(models) for n in names}, 0.0, 1.0, max_iter)
    data.unpersist()
    return spark.createDataFrame([(n, float(w[n][0]), float(state[n][0])) for n in names],
                                 "label string, weight double, loss double")


# ------------------------------------------------------------ calibration

def label_stratified_folds(labels_long: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Per label, folds stratified on that label: ``(label, sig_id, fold)`` in one job."""
    keyed = labels_long.withColumn("_u", hash_uniform(F.lit(seed), F.lit("calib"), F.col("label"), F.col(ID)))
    return (rank_within(keyed, ["label", "y"], ["_u", ID])
            .select("label", ID, (F.col("rank") % k).cast("int").alias("fold")))


def _logistic_sums(data: DataFrame, coef: dict) -> dict:
    """Per (label, model): log-likelihood, gradient and Hessian of sigmoid(a + b p)."""
    # A row per fitted model, looked up by hash: a map literal would be searched key by key for every cell.
    current = data.sparkSession.createDataFrame([(*k.rsplit("|", 1), *v) for k, v in coef.items()],
                                                "label string, model string, a double, b double")
    current = current.withColumn("model", F.col("model").cast("int"))
    z = F.col("a") + F.col("b") * F.col("p")
    mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    y = F.col("y")
    ll = y * (-F.log1p(F.exp(-z))) + (1 - y) * (-F.log1p(F.exp(z)))
    wgt = mu * (1 - mu)
    rows = data.join(F.broadcast(current), ["label", "model"]).groupBy("label", "model").agg(
        F.sum(ll).alias("ll"), F.sum(y - mu).alias("ga"), F.sum((y - mu) * F.col("p")).alias("gb"),
        F.sum(wgt).alias("haa"), F.sum(wgt * F.col("p")).alias("hab"),
        F.sum(wgt * F.col("p") * F.col("p")).alias("hbb")).collect()
    return {f"{r['label']}|{r['model']}": r for r in rows}


def fit_calibrators(preds: DataFrame, labels_long: DataFrame, folds: DataFrame, k: int = 5,
                    max_iter: int = 60) -> DataFrame:
    """Unpenalised logistic regression of y on p per label and training fold.

    Model ``f`` (0..k-1) is fitted on rows outside fold ``f``; model ``-1`` on
    all rows (the calibrator kept for scoring).  Newton steps run for every
    (label, model) at once, one aggregate per step; a step that lowers the
    likelihood is shortened, so separable labels stop at a finite point.
    Returns ``(label, model, a, b, ll)``.
    """
    spark = preds.sparkSession
    base = with_truth(preds.select(ID, "label", "p"), labels_long).join(folds.hint("merge"), [ID, "label"])
    fold_models = F.filter(F.array(*[F.lit(f) for f in range(-1, k)]), lambda m: m != F.col("fold"))
    data = base.select("label", "p", "y", F.explode(fold_models).alias("model")).persist()
    keys = [f"{r['label']}|{r['model']}" for r in data.select("label", "model").distinct().collect()]

    def evaluate(points):
        sums = _logistic_sums(data, {k_: (float(v[0]), float(v[1])) for k_, v in points.items()})
        return {k_: (-r["ll"], -np.array([r["ga"], r["gb"]]),
                     np.array([[r["haa"], r["hab"]], [r["hab"], r["hbb"]]])) for k_, r in sums.items()}

    coef, state = batched_newton(evaluate, {k_: np.zeros(2) for k_ in keys}, max_iter=max_iter)
    data.unpersist()
    rows = [(k_.split("|")[0], int(k_.split("|")[1]), float(v[0]), float(v[1]), float(-state[k_][0]))
            for k_, v in coef.items()]
    return spark.createDataFrame(rows, "label string, model int, a double, b double, ll double")


def apply_calibrators(preds: DataFrame, coefs: DataFrame, folds: DataFrame | None = None) -> DataFrame:
    """p_cal = sigmoid(a + b p) with the model of the row's own fold (or model -1).

    Labels without folds or without a fitted model keep p.
    """
    if folds is not None:
        keyed = preds.join(folds.hint("merge"), [ID, "label"], "left").withColumnRenamed("fold", "model")
    else:
        keyed = preds.withColumn("model", F.lit(-1))
    c = coefs.select("label", "model", "a", "b")
    return (keyed.join(F.broadcast(c), ["label", "model"], "left")
            .withColumn("p_cal", F.when(F.col("a").isNull(), F.col("p")).otherwise(
                F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("a") + F.col("b") * F.col("p"))))))
            .drop("a", "b", "model"))
