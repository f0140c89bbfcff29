"""Multi-label models over sample frames: baselines, cross-validation, neighbours.

Model inputs are ``(sig_id, x array<double>)`` frames, labels are
``(sig_id, y array<double>)`` in a fixed label order.  Predictions come out
long, ``(..., sig_id, label, p)``, so every ensembling, post-processing and
metric operator applies to them unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions.columns import ID, lit_array
from assayframe.operators import nets as N
from assayframe.operators.features import StandardScaler


def label_prevalence(y: DataFrame, n_labels: int) -> np.ndarray:
    """Mean of each label over the rows of ``(sig_id, y array)`` (one aggregate)."""
    row = y.agg(*[F.avg(F.element_at("y", i + 1)).alias(f"m{i}") for i in range(n_labels)]).first()
    return np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(n_labels)])


def outside_prevalence(rows: DataFrame, n_labels: int, folds: Sequence[int]) -> np.ndarray:
    """Mean of each label over the rows outside each of ``folds``: a row per fold; one half without rows.

    ``rows`` has ``y`` (0 or 1 per label) and ``fold``; the driver gets one row per fold.
    """
    counts = rows.groupBy("fold").agg(F.count("*").alias("n"), F.array(*[
        F.sum(F.get("y", F.lit(i))) for i in range(n_labels)]).alias("positives")).toPandas()
    found = np.full((len(folds), n_labels), 0.5)
    for number, fold in enumerate(folds):
        seen = counts[counts["fold"] != fold]
        if len(seen):
            found[number] = np.stack(seen["positives"]).astype(float).sum(axis=0) / seen["n"].sum()
    return found


def prior_predictions(ids: DataFrame, names: Sequence[str], prior: Sequence[float]) -> DataFrame:
    """Every id with the same per-label value: ids times a label-sized literal list."""
    cells = F.array(*[F.struct(F.lit(n).alias("label"), F.lit(float(p)).alias("p")) for n, p in zip(names, prior)])
    return ids.select(ID, F.inline(cells))


def prior_baseline(labels_long: DataFrame, test_ids: DataFrame, strategy: str = "prior",
                   constant: float = 0.5) -> DataFrame:
    """Feature-blind predictions: prevalence, most frequent class, a constant or 0.5."""
    stats = labels_long.groupBy("label").agg(F.avg(F.col("y").cast("double")).alias("prev")).collect()
    names = [r["label"] for r in stats]
    prev = [float(r["prev"]) for r in stats]
    if strategy == "prior":
        values = prev
    elif strategy == "most_frequent":
        values = [1.0 if v > 0.5 else 0.0 for v in prev]
    elif strategy == "constant":
        values = [constant] * len(names)
    elif strategy == "uniform":
        values = [0.5] * len(names)
    else:
        raise ValueError(f"unknown strategy {strategy}")
    return prior_predictions(test_ids.select(ID).distinct(), names, values)


def cv_prior_predictions(labels_long: DataFrame, folds: DataFrame) -> DataFrame:
    """Out-of-fold prior: each row gets the label means of the rows outside its fold."""
    joined = labels_long.join(folds.select(ID, "fold"), ID)
    per_fold = joined.groupBy("fold", "label").agg(F.sum("y").alias("_s"), F.count(F.lit(1)).alias("_n"))
    totals = per_fold.groupBy("label").agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    prior = per_fold.join(totals, "label").select(
        "fold", "label", ((F.col("_ts") - F.col("_s")) / (F.col("_tn") - F.col("_n"))).alias("p"))
    # One row per (fold, label): broadcast back to the samples.
    return joined.join(F.broadcast(prior), ["fold", "label"]).select("fold", ID, "label", "p")


class FeatureMatrix:
    """Standardised feature arrays (fitted on training rows, NULL as the mean)."""

    def __init__(self, names: list[str]):
        self.names = names
        self.scaler: StandardScaler | None = None

    def fit(self, df: DataFrame) -> "FeatureMatrix":
        self.scaler = StandardScaler(blocks=("x",)).fit(df, {"x": self.names})
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out, _ = self.scaler.transform(df, {"x": self.names})
        return out.withColumn("x", F.transform("x", lambda v: F.coalesce(v, F.lit(0.0))))


def fit_cv_nets(train: DataFrame, spec: N.NetSpec, fold_models: dict[int, int], prior: np.ndarray,
                init: dict[int, np.ndarray] | None = None) -> N.TrainedNets:
    """Train one network per held-out fold: model ``m`` trains on rows whose fold is not
    ``fold_models[m]`` (``-1`` trains on every row).  ``train`` holds ``sig_id, x, y, fold``."""
    arr = F.array(*[F.when((F.lit(f) == -1) | (F.col("fold") != f), F.lit(m)) for m, f in fold_models.items()])
    data = train.withColumn("models", F.filter(arr, lambda v: v.isNotNull()))
    models = {m: (init[m] if init and m in init else N.init_params(spec, prior, seed=spec.seed * 1000 + m))
              for m in fold_models}
    return N.train_nets(data, spec, models)


def _nearest(ids: np.ndarray, tx: np.ndarray, names: np.ndarray, qx: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a block of training rows for each row of a block of queries."""
    found = {"query_id": [], ID: [], "d2": []}
    kept = min(k, len(ids))
    tt, qq = (tx * tx).sum(1), (qx * qx).sum(1)
    rough = qx @ tx.T
    rough *= -2
    rough += tt
    # The product only prunes: all rows within rounding error of the k-th distance are
    # kept and measured directly, so equal distances stay equal and ids break ties.
    reach = np.partition(rough, kept - 1, axis=1)[:, kept - 1] + 1e-9 * (qq + tt.max()) + 1e-12
    for row, name in enumerate(names):
        near = np.flatnonzero(rough[row] <= reach[row])
        d2 = ((tx[near] - qx[row]) ** 2).sum(1)
        best = np.lexsort((ids[near], d2))[:kept]
        found["query_id"] += [name] * kept
        found[ID] += ids[near[best]].tolist()
        found["d2"] += d2[best].tolist()
    return pd.DataFrame(found)


def _blocks(rows: DataFrame, size: int, name: str, scale: np.ndarray | None) -> DataFrame:
    """About ``size`` rows in each partition, as one row with their ids and one matrix."""
    count = rows.count() // size + 1

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(pdf[ID], np.stack(pdf["x"]).astype(float) * (1.0 if scale is None else scale)) for pdf in batches if len(pdf)]
        if parts:
            ids, x = zip(*parts)
            yield pd.DataFrame({f"{name}_ids": [pd.concat(ids).tolist()], f"{name}_x": [np.concatenate(x).tobytes()]})

    dealt = rows.select(ID, "x").repartitionById(count, F.pmod(F.xxhash64(ID), F.lit(count)).cast("int"))
    return dealt.mapInPandas(pack, f"{name}_ids array<string>, {name}_x binary").checkpoint()


def exact_knn(train: DataFrame, queries: DataFrame, k: int = 20, weights: Sequence[float] | None = None,
              chunk_rows: int = 2048, train_rows: int = 8192) -> DataFrame:
    """``(query_id, sig_id, d2, rank)``: the k nearest training rows of every query row, exactly.

    ``d2`` is the squared Euclidean distance, each feature weighted by ``weights``;
    ties go to the smaller id.  Both sides are written once in blocks of about
    ``chunk_rows`` queries and ``train_rows`` training rows.  Each pair of blocks is
    one task's work, which reads both and returns k rows per query, so memory stays
    level as either table grows and no row is shuffled more than once.
    """
    scale = None if weights is None else np.sqrt(np.asarray(weights, dtype=float))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (pair for pdf in batches for pair in pdf.itertuples()):
            tx, qx = (np.frombuffer(x).reshape(len(ids), -1) for ids, x in ((pair.train_ids, pair.train_x), (pair.query_ids, pair.query_x)))
            yield _nearest(np.asarray(pair.train_ids, object), tx, pair.query_ids, qx, k)

    # without the hint Spark would broadcast one side, which it sizes without its matrices
    pairs = _blocks(train, train_rows, "train", scale).hint("shuffle_replicate_nl").crossJoin(_blocks(queries, chunk_rows, "query", scale))
    near = pairs.mapInPandas(compare, f"query_id string, {ID} string, d2 double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("d2", ID))  # k rows per training block
    return near.withColumn("rank", place).filter(F.col("rank") <= k)


def knn_label_shares(neighbours: DataFrame, labels_long: DataFrame, k: int) -> DataFrame:
    """p = (positive neighbours + 1) / (k + 2) per (query, label)."""
    joined = neighbours.select("query_id", ID).join(labels_long, ID)
    return joined.groupBy("query_id", "label").agg(
        ((F.sum("y") + 1) / F.lit(float(k + 2))).alias("p")).withColumnRenamed("query_id", ID)


def noisy_score(features: DataFrame, score_fn, n_iter: int = 10, sd: float = 0.45, seed: int = 0) -> DataFrame:
    """Mean of ``n_iter`` predictions, each on features plus N(0, sd) noise per cell.

    ``score_fn`` maps ``(sig_id, draw, x)`` rows to ``(sig_id, draw, label, p)``.
    Each draw of a sample has a generator seeded by (seed, draw, id), so reruns agree.
    """
    def add_noise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = batch.column("x"), batch.column(ID)
            sizes = pc.fill_null(pc.list_value_length(x), 0).to_numpy(zero_copy_only=False)
            ends = pa.array(np.append(0, np.cumsum(sizes)), "int32")
            for draw in range(1, n_iter + 1):
                keys = (hashlib.sha256(f"{seed}|{draw}|{name}".encode()).digest() for name in ids.to_pylist())
                noise = [np.random.default_rng(int.from_bytes(key[:8])).normal(0.0, sd, size) for key, size in zip(keys, sizes)]
                noisy = pa.ListArray.from_arrays(ends, pc.add(x.flatten(), np.concatenate(noise)), mask=x.is_null())
                yield pa.RecordBatch.from_arrays([ids, noisy, pa.array(np.full(len(ids), draw, np.int32))], [ID, "x", "draw"])

    noisy = features.select(ID, F.col("x").cast("array<double>")).mapInArrow(add_noise, f"{ID} string, x array<double>, draw int")
    return score_fn(noisy).groupBy(ID, "label").agg(F.avg("p").alias("p"))


def linear_scores(df: DataFrame, names: Sequence[str], weights: np.ndarray, bias: np.ndarray) -> DataFrame:
    """Sigmoid of a fixed linear map, as JVM expressions: ``(sig_id, draw, label, p)``.

    ``weights`` is features x labels; only nonzero weights enter the expression.
    """
    cells = []
    for j, n in enumerate(names):
        terms = [F.element_at("x", int(i) + 1) * F.lit(float(weights[i, j])) for i in np.nonzero(weights[:, j])[0]]
        z = F.lit(float(bias[j]))
        for t in terms:
            z = z + t
        cells.append(F.struct(F.lit(n).alias("label"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p")))
    keep = [c for c in (ID, "draw") if c in df.columns]
    return df.select(*keep, F.inline(F.array(*cells)))
