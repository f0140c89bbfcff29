"""Feature engineering over array blocks.

Sample frames carry the id, optional ``split`` and condition columns, and one
``array<double>`` per block (``g``, ``c``), NaN already read as NULL.

* Row features (moments, quantiles, squares, flags) are per-row array
  expressions: no shuffle, no Python.
* Fitted stages run one distributed aggregate over ``(block, pos, value)``
  cells and keep state sized by the number of features (bounds, quantile
  landmarks, means).  Applying a stage is a projection with that state as a
  literal array, so transforming train and test rows needs no join.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import CONTROL, ID, lit_array
from assayframe.functions.stats import array_present, interpolated_quantile, normal_scores

ROW_BLOCKS = {"g": ("g",), "c": ("c",), "gc": ("g", "c")}
DOSES = ("D1", "D2")
TIMES = (24, 48, 72)
CELLS = tuple(f"{d}_{t}" for d in DOSES for t in TIMES)


# ---------------------------------------------------------------- row features

def _block_rows(df: DataFrame, blocks: dict[str, Sequence[str]], keep: Sequence[str]) -> DataFrame:
    """One row per (sample, block) with that block's present values."""
    structs = [F.struct(F.lit(name).alias("block"),
                        array_present(F.concat(*[F.col(p) for p in parts])).alias("vals"))
               for name, parts in blocks.items()]
    return df.select(*keep, F.inline(F.array(*structs)))


def row_moments(df: DataFrame, blocks: dict[str, Sequence[str]] = ROW_BLOCKS,
                keep: Sequence[str] = (ID,)) -> DataFrame:
    """Sum, mean, sample std, bias-corrected skew and excess kurtosis per row and block."""
    rows = _block_rows(df, blocks, keep)
    n = F.size("vals")
    total = F.aggregate("vals", F.lit(0.0), lambda acc, x: acc + x)
    rows = rows.select(*keep, "block", "vals", n.alias("n"), total.alias("sum"))
    rows = rows.withColumn("mean", F.when(F.col("n") > 0, F.col("sum") / F.col("n")))
    zero = F.struct(F.lit(0.0).alias("s2"), F.lit(0.0).alias("s3"), F.lit(0.0).alias("s4"))

    def step(acc, x):
        d = x - F.col("mean")
        return F.struct((acc["s2"] + d * d).alias("s2"), (acc["s3"] + d * d * d).alias("s3"),
                        (acc["s4"] + d * d * d * d).alias("s4"))

    rows = rows.withColumn("_c", F.aggregate("vals", zero, step))
    nn = F.col("n").cast("double")
    m2, m3, m4 = F.col("_c.s2") / nn, F.col("_c.s3") / nn, F.col("_c.s4") / nn
    constant = F.array_max("vals") == F.array_min("vals")  # rounding can leave m2 just above 0
    std = F.when(F.col("n") >= 2, F.sqrt(F.col("_c.s2") / (nn - 1)))
    skew = F.when(F.col("n") >= 3, F.when(constant, F.lit(0.0)).otherwise(
        m3 / F.pow(m2, 1.5) * F.sqrt(nn * (nn - 1)) / (nn - 2)))
    kurt = F.when(F.col("n") >= 4, F.when(constant, F.lit(0.0)).otherwise(
        ((nn + 1) * (m4 / (m2 * m2) - 3) + 6) * (nn - 1) / ((nn - 2) * (nn - 3))))
    return rows.select(*keep, "block", F.col("n").cast("int").alias("n"),
                       F.when(F.col("n") > 0, F.col("sum")).alias("sum"), "mean",
                       std.alias("std"), skew.alias("skew"), kurt.alias("kurt"))


def row_quantiles(df: DataFrame, blocks: dict[str, Sequence[str]] = ROW_BLOCKS,
                  keep: Sequence[str] = (ID,), probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """Interpolated quantiles and ptp = abs(max) - abs(min) per row and block."""
    rows = _block_rows(df, blocks, keep).withColumn("vals", F.array_sort("vals"))
    n = F.size("vals")
    qs = [interpolated_quantile(F.col("vals"), n, p).alias(f"q{int(round(p * 100))}") for p in probs]
    ptp = F.when(n > 0, F.abs(F.array_max("vals")) - F.abs(F.array_min("vals")))
    return rows.select(*keep, "block", *qs, ptp.alias("ptp"))


def square(x: Column) -> Column:
    return x * x


def binary(x: Column) -> Column:
    return F.when(x > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def active(threshold: float):
    def flag(x: Column) -> Column:
        return F.when(F.abs(x) > threshold, F.lit(1)).otherwise(F.lit(0))
    return flag


ELEMENTWISE = {"squared": square, "abs": F.abs, "binary": binary}


def append_elementwise(df: DataFrame, names: dict[str, list[str]], block: str, kind: str,
                       fn=None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add block ``<block>_<kind>`` = fn applied to every cell; names get a suffix."""
    fn = fn or ELEMENTWISE[kind]
    out = df.withColumn(f"{block}_{kind}", F.transform(block, fn))
    new_names = dict(names)
    new_names[f"{block}_{kind}"] = [f"{n}_{kind}" for n in names[block]]
    return out, new_names


def activity_flags(df: DataFrame, block: str = "g", threshold: float = 2.0) -> DataFrame:
    """0/1 flags of abs(x) > threshold (NULL gives 0) and their row sum."""
    flags = F.transform(block, active(threshold))
    return df.withColumn("flags", flags).withColumn(
        "n_active", F.aggregate("flags", F.lit(0), lambda a, x: a + x))


def explode_block(df: DataFrame, block: str, names: Sequence[str], keep: Sequence[str] = (ID,),
                  name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Long form of one array block with feature names looked up by position."""
    return (df.select(*keep, F.posexplode(block).alias("_pos", value_col))
            .withColumn(name_col, F.element_at(lit_array(list(names), "string"), F.col("_pos") + 1))
            .select(*keep, name_col, value_col))


# ---------------------------------------------------------------- fitted stages

def cells(df: DataFrame, blocks: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Present cells as ``(keep..., block, pos, value)``; each block reads only its columns."""
    parts = [df.select(*keep, F.lit(b).alias("block"), F.posexplode(b).alias("pos", "value"))
             .filter(F.col("value").isNotNull()) for b in blocks]
    return functools.reduce(DataFrame.unionByName, parts)


class FeatureState:
    """Fitted per-feature parameters: one row per (block, pos), sized by the schema."""

    def __init__(self, table: pd.DataFrame, params: dict | None = None):
        self.table = table.sort_values(["block", "pos"]).reset_index(drop=True)
        self.params = params or {}

    def values(self, block: str, col: str, width: int) -> list:
        sub = self.table[self.table.block == block]
        out = [None] * width
        for pos, v in zip(sub["pos"], sub[col]):
            out[int(pos)] = None if v is None or (isinstance(v, float) and np.isnan(v)) else v
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        table = self.table.copy()
        table["params"] = json.dumps(self.params)
        spark.createDataFrame(table).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        table = spark.read.parquet(path).toPandas()
        params = json.loads(table["params"].iloc[0]) if len(table) else {}
        return cls(table.drop(columns=["params"]), params)


def _per_feature(df: DataFrame, blocks: Sequence[str], aggs: list[Column]) -> pd.DataFrame:
    return cells(df, blocks).groupBy("block", "pos").agg(*aggs).toPandas()


def _quantile_agg(probs: Sequence[float], exact: bool, accuracy: int = 100000) -> Column:
    """Exact ``percentile`` (buffer holds each distinct value once, merged
    map-side) or ``percentile_approx`` (bounded sketch) for very large groups."""
    if exact:
        return F.percentile("value", list(probs))
    return F.percentile_approx("value", list(probs), accuracy)


class Stage:
    """A fitted-on-demand feature stage over array blocks."""

    blocks: tuple[str, ...] = ("g", "c")
    state: FeatureState | None = None

    def fit(self, df: DataFrame, names: dict[str, list[str]]) -> "Stage":
        raise NotImplementedError

    def transform(self, df: DataFrame, names: dict[str, list[str]]):
        raise NotImplementedError

    def save(self, spark: SparkSession, path: str) -> None:
        self.state.save(spark, path)

    def load(self, spark: SparkSession, path: str) -> "Stage":
        self.state = FeatureState.load(spark, path)
        return self


def _map_block(df: DataFrame, block: str, fn) -> DataFrame:
    return df.withColumn(block, F.transform(block, fn))


class QuantileClipper(Stage):
    """Winsorise each feature at its own interpolated low and high quantiles."""

    def __init__(self, low: float = 0.01, high: float = 0.99, blocks=("g", "c"), exact: bool = True):
        self.low, self.high, self.blocks, self.exact = low, high, tuple(blocks), exact

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [_quantile_agg([self.low, self.high], self.exact).alias("q")])
        pdf["lo"] = pdf["q"].map(lambda a: float(a[0]))
        pdf["hi"] = pdf["q"].map(lambda a: float(a[1]))
        self.state = FeatureState(pdf[["block", "pos", "lo", "hi"]],
                                  {"low": self.low, "high": self.high})
        return self

    def transform(self, df, names):
        for b in self.blocks:
            lo = lit_array(self.state.values(b, "lo", len(names[b])))
            hi = lit_array(self.state.values(b, "hi", len(names[b])))
            df = _map_block(df, b, lambda x, i: F.when(
                x.isNotNull(), F.least(F.greatest(x, F.element_at(lo, i + 1)), F.element_at(hi, i + 1))))
        return df, names


class BlockClipper(Stage):
    """One pair of bounds per block, pooled over all of its cells."""

    def __init__(self, low: float = 0.01, high: float = 0.99, blocks=("g", "c"), exact: bool = True):
        self.low, self.high, self.blocks, self.exact = low, high, tuple(blocks), exact

    def fit(self, df, names):
        pdf = (cells(df, self.blocks).groupBy("block")
               .agg(_quantile_agg([self.low, self.high], self.exact).alias("q"),
                    F.count(F.lit(1)).alias("n_cells"))
               .toPandas())
        pdf["pos"] = -1
        pdf["lo"] = pdf["q"].map(lambda a: float(a[0]))
        pdf["hi"] = pdf["q"].map(lambda a: float(a[1]))
        self.state = FeatureState(pdf[["block", "pos", "lo", "hi", "n_cells"]],
                                  {"low": self.low, "high": self.high})
        return self

    def bounds(self, block: str) -> tuple[float, float]:
        row = self.state.table[self.state.table.block == block].iloc[0]
        return float(row["lo"]), float(row["hi"])

    def transform(self, df, names):
        for b in self.blocks:
            lo, hi = self.bounds(b)
            df = _map_block(df, b, lambda x: F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi))))
        return df, names


class RobustScaler(Stage):
    """(x - median) / IQR with interpolated quantiles; an IQR of 0 is taken as 1."""

    def __init__(self, blocks=("g", "c"), exact: bool = True):
        self.blocks, self.exact = tuple(blocks), exact

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [_quantile_agg([0.25, 0.5, 0.75], self.exact).alias("q")])
        pdf["median"] = pdf["q"].map(lambda a: float(a[1]))
        iqr = pdf["q"].map(lambda a: float(a[2]) - float(a[0]))
        pdf["iqr"] = iqr.where(iqr != 0, 1.0)
        self.state = FeatureState(pdf[["block", "pos", "median", "iqr"]])
        return self

    def transform(self, df, names):
        for b in self.blocks:
            med = lit_array(self.state.values(b, "median", len(names[b])))
            iqr = lit_array(self.state.values(b, "iqr", len(names[b])))
            df = _map_block(df, b, lambda x, i: (x - F.element_at(med, i + 1)) / F.element_at(iqr, i + 1))
        return df, names


class StandardScaler(Stage):
    """(x - mean) / population std; 0 where the std is 0."""

    def __init__(self, blocks=("g", "c")):
        self.blocks = tuple(blocks)

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")])
        self.state = FeatureState(pdf[["block", "pos", "mean", "std"]])
        return self

    def transform(self, df, names):
        for b in self.blocks:
            mean = lit_array(self.state.values(b, "mean", len(names[b])))
            std = lit_array(self.state.values(b, "std", len(names[b])))
            df = _map_block(df, b, lambda x, i: F.when(
                F.element_at(std, i + 1) == 0, F.when(x.isNotNull(), F.lit(0.0))).otherwise(
                (x - F.element_at(mean, i + 1)) / F.element_at(std, i + 1)))
        return df, names


def rank_gauss_scores(landmarks: Sequence[Sequence[float] | None]) -> Callable[[Column], Column]:
    """The normal score of each value's quantile level in a block, given the sorted landmarks of every position.

    Landmark k of n stands at level k / (n - 1).  A value's level is the mean of a
    forward and a backward linear interpolation, so a value equal to a run of tied
    landmarks maps to the middle of the run.
    """
    known = [None if found is None else np.asarray(found, dtype=float) for found in landmarks]

    def scores(x: np.ndarray, found: np.ndarray | None) -> np.ndarray:
        if found is None:
            return np.full(len(x), np.nan)
        last, step = len(found) - 1, 1.0 / (len(found) - 1)
        after = np.searchsorted(found, x, "right") - 1  # last landmark <= x
        before = np.searchsorted(found, x, "left")  # first landmark >= x
        low, high = np.clip(after, 0, last - 1), np.clip(before, 1, last)
        with np.errstate(divide="ignore", invalid="ignore"):  # ties are replaced below
            forward = low * step + (x - found[low]) * step / (found[low + 1] - found[low])
            backward = high * step - (found[high] - x) * step / (found[high] - found[high - 1])
        forward = np.where(after >= last, 1.0, np.where(found[low] == x, low * step, forward))
        backward = np.where(before <= 0, 0.0, np.where(found[high] == x, high * step, backward))
        level = np.where(x < found[0], 0.0, np.where(x > found[-1], 1.0, (forward + backward) / 2))
        return normal_scores(np.clip(level, 1e-7, 1 - 1e-7))

    @F.arrow_udf("array<double>")
    def score_block(block: pa.Array) -> pa.Array:
        cells, sizes = block.flatten(), block.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        values = cells.to_numpy(zero_copy_only=False).astype(float)
        out = np.full(len(values), np.nan)
        for pos, found in enumerate(known):
            at = (ends - sizes + pos)[sizes > pos]
            out[at] = scores(values[at], found)
        offsets = pa.array(np.append(0, ends), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(out, mask=np.isnan(values) | np.isnan(out)), mask=block.is_null())

    return score_block


class RankGauss(Stage):
    """Replace each value by the normal score of its interpolated quantile level."""

    def __init__(self, n_quantiles: int = 100, blocks=("g", "c"), exact: bool = True):
        self.n_q, self.blocks, self.exact = n_quantiles, tuple(blocks), exact

    def levels(self) -> list[float]:
        return [i / (self.n_q - 1) for i in range(self.n_q)]

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [_quantile_agg(self.levels(), self.exact).alias("landmarks")])
        pdf["landmarks"] = pdf["landmarks"].map(lambda a: [float(v) for v in a])
        self.state = FeatureState(pdf[["block", "pos", "landmarks"]], {"n_quantiles": self.n_q})
        return self

    def transform(self, df, names):
        for b in self.blocks:
            scores = rank_gauss_scores(self.state.values(b, "landmarks", len(names[b])))
            df = df.withColumn(b, scores(F.col(b)))
        return df, names


class VarianceFilter(Stage):
    """Keep features whose population variance exceeds the threshold; names kept."""

    def __init__(self, threshold: float = 0.8, blocks=("g", "c")):
        self.threshold, self.blocks = threshold, tuple(blocks)

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [F.var_pop("value").alias("variance")])
        full = pd.DataFrame([(b, i) for b in self.blocks for i in range(len(names[b]))],
                            columns=["block", "pos"]).merge(pdf, on=["block", "pos"], how="left")
        full["kept"] = full["variance"].fillna(-np.inf) > self.threshold
        self.state = FeatureState(full, {"threshold": self.threshold})
        return self

    def transform(self, df, names):
        names = dict(names)
        for b in self.blocks:
            kept = [i for i, k in enumerate(self.state.values(b, "kept", len(names[b]))) if k]
            keep_col = lit_array(kept, "int")
            df = df.withColumn(b, F.filter(b, lambda x, i: F.array_contains(keep_col, i)))
            names[b] = [names[b][i] for i in kept]
        return df, names


class ControlBaselines(Stage):
    """Mean of control samples per (dose, time) cell and feature."""

    def __init__(self, blocks=("g", "c")):
        self.blocks = tuple(blocks)

    def fit(self, df, names):
        controls = df.filter(F.col("cp_type") == CONTROL).withColumn(
            "cell", F.concat(F.col("cp_dose"), F.lit("_"), F.col("cp_time").cast("string")))
        controls = controls.filter(F.col("cell").isin(*CELLS))
        pdf = (cells(controls, self.blocks, keep=("cell",)).groupBy("cell", "block", "pos")
               .agg(F.avg("value").alias("baseline")).toPandas())
        self.state = FeatureState(pdf)
        return self

    def baselines(self, cell: str, block: str, width: int) -> list:
        sub = self.state.table[(self.state.table.cell == cell) & (self.state.table.block == block)]
        out = [None] * width
        for pos, v in zip(sub["pos"], sub["baseline"]):
            out[int(pos)] = float(v)
        return out

    def ratios(self, df: DataFrame, names: dict[str, list[str]], keep=(ID,)) -> DataFrame:
        """Long ``(keep..., feature, cell, baseline, ratio)`` against all six cells."""
        parts = []
        for b in self.blocks:
            cell_structs = [F.struct(F.lit(c).alias("cell"),
                                     lit_array(self.baselines(c, b, len(names[b]))).alias("base"))
                            for c in CELLS]
            long = (df.select(*keep, F.posexplode(b).alias("pos", "x"))
                    .withColumn("feature", F.element_at(lit_array(names[b], "string"), F.col("pos") + 1))
                    .select(*keep, "feature", "pos", "x", F.inline(F.array(*cell_structs))))
            base = F.element_at("base", F.col("pos") + 1)
            parts.append(long.select(*keep, "feature", "cell", base.alias("baseline"),
                                     F.when(base != 0, F.col("x") / base).alias("ratio")))
        return functools.reduce(DataFrame.unionByName, parts)

    def transform(self, df, names):
        names = dict(names)
        for b in self.blocks:
            for c in CELLS:
                base = lit_array(self.baselines(c, b, len(names[b])))
                df = df.withColumn(f"{b}_ratio_{c}", F.transform(b, lambda x, i: F.when(
                    F.element_at(base, i + 1) != 0, x / F.element_at(base, i + 1))))
                names[f"{b}_ratio_{c}"] = [f"{n}_ratio_{c}" for n in names[b]]
        return df, names


class ColumnMeans(Stage):
    """Per-feature means, used to fill NULL cells before PCA and k-means."""

    def __init__(self, blocks=("g", "c")):
        self.blocks = tuple(blocks)

    def fit(self, df, names):
        pdf = _per_feature(df, self.blocks, [F.avg("value").alias("mean")])
        self.state = FeatureState(pdf[["block", "pos", "mean"]])
        return self

    def transform(self, df, names):
        for b in self.blocks:
            mean = lit_array([0.0 if v is None else v for v in self.state.values(b, "mean", len(names[b]))])
            df = _map_block(df, b, lambda x, i: F.coalesce(x, F.element_at(mean, i + 1)))
        return df, names


class PCAFeatures(Stage):
    """Principal components per block of mean-filled, centred values (MLlib ``PCA``).

    MLlib forms the covariance matrix with a distributed aggregate and solves
    the eigenproblem on the driver (a features x features matrix).  Its
    transform does not centre, so rows are centred first; each component's
    sign is fixed so that its largest loading is positive.
    """

    def __init__(self, components: dict[str, int] | None = None):
        self.components = components or {"g": 70, "c": 10}
        self.blocks = tuple(self.components)
        self.means = ColumnMeans(self.blocks)
        self.models = {}
        self.signs = {}

    def _centred(self, df, names, b):
        from pyspark.ml.functions import array_to_vector
        filled, _ = self.means.transform(df, names)
        mean = lit_array([0.0 if v is None else v for v in self.means.state.values(b, "mean", len(names[b]))])
        return filled.withColumn("_v", array_to_vector(F.transform(b, lambda x, i: x - F.element_at(mean, i + 1))))

    def fit(self, df, names):
        from pyspark.ml.feature import PCA
        self.means.fit(df, names)
        for b, k in self.components.items():
            model = PCA(k=min(k, len(names[b])), inputCol="_v", outputCol="_pc").fit(self._centred(df, names, b))
            pc = model.pc.toArray()
            self.signs[b] = [1.0 if pc[np.argmax(np.abs(pc[:, j])), j] >= 0 else -1.0 for j in range(pc.shape[1])]
            self.models[b] = model
        self.state = FeatureState(self.means.state.table, {"signs": self.signs})
        return self

    def save(self, spark, path):
        """The means and signs at ``path``, each block's components beside it."""
        self.state.save(spark, path)
        for b, model in self.models.items():
            model.write().overwrite().save(f"{path}-{b}")

    def load(self, spark, path):
        from pyspark.ml.feature import PCAModel
        self.state = self.means.state = FeatureState.load(spark, path)
        self.signs = self.state.params["signs"]
        self.models = {b: PCAModel.load(f"{path}-{b}") for b in self.signs}
        return self

    def transform(self, df, names):
        from pyspark.ml.functions import vector_to_array
        names = dict(names)
        out = df
        for b, model in self.models.items():
            sign = lit_array(self.signs[b])
            scored = model.transform(self._centred(out, names, b))
            out = scored.withColumn(f"pca_{b}", F.transform(vector_to_array("_pc"), lambda x, i: x * F.element_at(sign, i + 1))) \
                .drop("_v", "_pc")
            names[f"pca_{b}"] = [f"pca_{b}{j + 1}" for j in range(len(self.signs[b]))]
        return out, names


class ClusterFeatures(Stage):
    """K-means per block on mean-filled values (MLlib ``KMeans``), as a fixed-width one-hot."""

    def __init__(self, clusters: dict[str, int] | None = None, seed: int = 123, max_iter: int = 100):
        self.clusters = clusters or {"g": 35, "c": 5}
        self.blocks = tuple(self.clusters)
        self.seed, self.max_iter = seed, max_iter
        self.means = ColumnMeans(self.blocks)
        self.models = {}

    def _vec(self, df, names, b):
        from pyspark.ml.functions import array_to_vector
        filled, _ = self.means.transform(df, names)
        return filled.withColumn("_v", array_to_vector(b))

    def fit(self, df, names):
        from pyspark.ml.clustering import KMeans
        self.means.fit(df, names)
        for b, k in self.clusters.items():
            km = KMeans(k=k, seed=self.seed, maxIter=self.max_iter, tol=1e-9, featuresCol="_v",
                        predictionCol="_cluster")
            self.models[b] = km.fit(self._vec(df, names, b))
        self.state = FeatureState(self.means.state.table, {"clusters": self.clusters})
        return self

    def save(self, spark, path):
        """The means at ``path``, each block's centres beside it."""
        self.state.save(spark, path)
        for b, model in self.models.items():
            model.write().overwrite().save(f"{path}-{b}")

    def load(self, spark, path):
        from pyspark.ml.clustering import KMeansModel
        self.state = self.means.state = FeatureState.load(spark, path)
        self.clusters = self.state.params["clusters"]
        self.models = {b: KMeansModel.load(f"{path}-{b}") for b in self.clusters}
        return self

    def assign(self, df, names, b):
        return self.models[b].transform(self._vec(df, names, b)).drop("_v")

    def transform(self, df, names):
        names = dict(names)
        out = df
        for b, k in self.clusters.items():
            out = self.assign(out, names, b)
            out = out.withColumn(f"cluster_{b}", F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                                                             lambda j: (j == F.col("_cluster")).cast("double"))) \
                .drop("_cluster")
            names[f"cluster_{b}"] = [f"cluster_{b}_{j}" for j in range(k)]
        return out, names


class GaussianNoise(Stage):
    """Add N(block median, block population std / ratio) noise to every present cell.

    Draws come from hashes of (seed, block, id, position): independent per
    block and reproducible on any partitioning.
    """

    def __init__(self, ratio: float = 10.0, seed: int = 123, blocks=("g", "c"), exact: bool = True):
        self.ratio, self.seed, self.blocks, self.exact = ratio, seed, tuple(blocks), exact

    def fit(self, df, names):
        pdf = (cells(df, self.blocks).groupBy("block")
               .agg(_quantile_agg([0.5], self.exact).alias("q"), F.stddev_pop("value").alias("std"),
                    F.count(F.lit(1)).alias("cells")).toPandas())
        pdf["pos"] = -1
        pdf["median"] = pdf["q"].map(lambda a: float(a[0]))
        self.state = FeatureState(pdf[["block", "pos", "median", "std", "cells"]], {"ratio": self.ratio})
        return self

    def params(self, block: str) -> tuple[float, float]:
        row = self.state.table[self.state.table.block == block].iloc[0]
        return float(row["median"]), float(row["std"]) / self.ratio

    def transform(self, df, names):
        from assayframe.functions.stats import hash_normal
        for b in self.blocks:
            mu, sd = self.params(b)
            df = _map_block(df, b, lambda x, i: x + F.lit(mu) + F.lit(sd) * hash_normal(
                F.lit(self.seed), F.lit(b), F.col(ID), i))
        return df, names
