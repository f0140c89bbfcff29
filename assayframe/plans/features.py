"""Jobs that engineer features from the sample tables."""

from __future__ import annotations

import functools
import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import ID, label_columns
from assayframe.operators import features as FE
from assayframe.operators.prepare import union_splits
from assayframe.operators.recipe import FeatureRecipe
from assayframe.session import work_dir
from assayframe.sources.tables import (NONSCORED, TEST_FEATURES, TRAIN_FEATURES, distinct_samples,
                                       feature_names, labels_array, read_table, with_blocks)


def train_blocks(spark: SparkSession, base: str) -> tuple[DataFrame, dict]:
    raw = read_table(spark, base, TRAIN_FEATURES)
    # Pack the blocks before deduplicating: the shuffle then keeps three
    # columns per row instead of aggregating hundreds of scalar columns.
    return distinct_samples(with_blocks(raw)), feature_names(raw)


def all_blocks(spark: SparkSession, base: str) -> tuple[DataFrame, dict]:
    """Distinct samples of both tables with a ``split`` column and array blocks."""
    raw = read_table(spark, base, TRAIN_FEATURES)
    train = distinct_samples(with_blocks(raw))
    test = distinct_samples(with_blocks(read_table(spark, base, TEST_FEATURES)))
    return union_splits(train, test), feature_names(raw)


def row_moments(spark: SparkSession, base: str) -> DataFrame:
    """Row sum, mean, std, skew and kurtosis per sample and block."""
    df, _ = all_blocks(spark, base)
    return FE.row_moments(df)


def row_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Row quartiles and ptp per sample and block."""
    df, _ = all_blocks(spark, base)
    return FE.row_quantiles(df)


def _appended(spark, base, block: str, kind: str) -> DataFrame:
    df, names = train_blocks(spark, base)
    out, new_names = FE.append_elementwise(df, names, block, kind)
    col = f"{block}_{kind}"
    return FE.explode_block(out, col, new_names[col])


def square_features(spark: SparkSession, base: str) -> DataFrame:
    """Squares of the viability block as ``<name>_squared`` features."""
    return _appended(spark, base, "c", "squared")


def abs_features(spark: SparkSession, base: str) -> DataFrame:
    """Absolute values of the viability block as ``<name>_abs`` features."""
    return _appended(spark, base, "c", "abs")


def binarize_features(spark: SparkSession, base: str) -> DataFrame:
    """Positive-value indicators of the expression block as ``<name>_binary`` features."""
    return _appended(spark, base, "g", "binary")


def activity_flags(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    """Flags of strong expression values and their count per sample."""
    df, names = train_blocks(spark, base)
    flagged = FE.activity_flags(df, "g", threshold)
    long = FE.explode_block(flagged, "flags", names["g"]).withColumn("value", F.col("value").cast("int"))
    totals = flagged.select(ID, F.lit("n_active").alias("feature"), F.col("n_active").cast("int").alias("value"))
    return long.unionByName(totals)


def _long_both(df: DataFrame, names: dict, blocks=("g", "c"), keep=(ID, "split")) -> DataFrame:
    return functools.reduce(DataFrame.unionByName,
                            [FE.explode_block(df, b, names[b], keep=keep) for b in blocks])


def clip_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per-column winsorising fitted on training rows, applied to both splits.

    The bounds of every column are saved below the checkpoint folder.
    """
    df, names = all_blocks(spark, base)
    stage = FE.QuantileClipper(0.01, 0.99).fit(df.filter(F.col("split") == "train"), names)
    stage.save(spark, work_dir(spark, "clip_columns", uuid.uuid4().hex))
    out, _ = stage.transform(df, names)
    return _long_both(out, names)


def clip_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Pooled per-block clipping bounds over both splits and how many cells fall outside."""
    df, names = all_blocks(spark, base)
    stage = FE.BlockClipper(0.01, 0.99).fit(df, names)
    rows = []
    for b in ("g", "c"):
        lo, hi = stage.bounds(b)
        counted = FE.cells(df, [b]).agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.sum(((F.col("value") < lo) | (F.col("value") > hi)).cast("long")).alias("n_clipped"))
        rows.append(counted.select(F.lit(b).alias("block"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"),
                                   "n_cells", F.coalesce("n_clipped", F.lit(0)).alias("n_clipped")))
    return rows[0].unionByName(rows[1])


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    """Median and IQR per feature over both splits and the range of the scaled values."""
    df, names = all_blocks(spark, base)
    stage = FE.RobustScaler().fit(df, names)
    scaled, _ = stage.transform(df, names)
    long = _long_both(scaled, names, keep=(ID,))
    ranges = long.groupBy("feature").agg(F.min("value").alias("scaled_min"), F.max("value").alias("scaled_max"))
    state = stage.state.table.copy()
    state["feature"] = [names[b][int(p)] for b, p in zip(state.block, state.pos)]
    params = spark.createDataFrame(state[["feature", "median", "iqr"]])
    return params.join(ranges, "feature", "left").select("feature", "median", "iqr", "scaled_min", "scaled_max")


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Every feature standardised by its mean and population std over both splits."""
    df, names = all_blocks(spark, base)
    stage = FE.StandardScaler().fit(df, names)
    scaled, _ = stage.transform(df, names)
    return _long_both(scaled, names, keep=(ID,))


def rank_gauss(spark: SparkSession, base: str, n_quantiles: int = 100) -> DataFrame:
    """Normal scores from quantile landmarks fitted on training rows, for both splits."""
    df, names = all_blocks(spark, base)
    stage = FE.RankGauss(n_quantiles).fit(df.filter(F.col("split") == "train"), names)
    out, _ = stage.transform(df, names)
    return _long_both(out, names)


def variance_filter(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Population variance of every feature over both splits and whether it is kept."""
    df, names = all_blocks(spark, base)
    stage = FE.VarianceFilter(threshold).fit(df, names)
    state = stage.state.table.copy()
    state["feature"] = [names[b][int(p)] for b, p in zip(state.block, state.pos)]
    state["variance"] = state["variance"].astype("float64")
    return spark.createDataFrame(state[["feature", "variance", "kept"]],
                                 "feature string, variance double, kept boolean")


def control_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Control means per (dose, time) cell and every sample's ratio to all six of them."""
    df, names = all_blocks(spark, base)
    stage = FE.ControlBaselines().fit(df, names)
    return stage.ratios(df, names)


def pca_features(spark: SparkSession, base: str) -> DataFrame:
    """Principal-component scores per block fitted once on both splits (70 for g, 10 for c)."""
    df, names = all_blocks(spark, base)
    stage = FE.PCAFeatures({"g": 70, "c": 10}).fit(df, names)
    out, new_names = stage.transform(df, names)
    parts = [FE.explode_block(out, f"pca_{b}", new_names[f"pca_{b}"], name_col="component") for b in ("g", "c")]
    return parts[0].unionByName(parts[1])


def cluster_features(spark: SparkSession, base: str) -> DataFrame:
    """K-means cluster per sample and block fitted on both splits (35 for g, 5 for c)."""
    df, names = all_blocks(spark, base)
    stage = FE.ClusterFeatures({"g": 35, "c": 5}, seed=123).fit(df, names)
    parts = [stage.assign(df, names, b).select(ID, F.lit(b).alias("block"), F.col("_cluster").cast("int").alias("cluster"))
             for b in ("g", "c")]
    return parts[0].unionByName(parts[1])


def gaussian_noise(spark: SparkSession, base: str, ratio: float = 10.0, seed: int = 123) -> DataFrame:
    """Noise actually added per block (mean and sd of new minus old over all cells)."""
    df, names = all_blocks(spark, base)
    stage = FE.GaussianNoise(ratio, seed).fit(df, names)
    noisy, _ = stage.transform(df.select(ID, "g", "c"), names)
    paired = df.select(ID, F.col("g").alias("g0"), F.col("c").alias("c0")).join(noisy, ID)
    parts = []
    for b in ("g", "c"):
        added = paired.select(F.explode(F.zip_with(b, f"{b}0", lambda new, old: new - old)).alias("e")) \
            .filter(F.col("e").isNotNull())
        parts.append(added.agg(F.count(F.lit(1)).alias("cells"), F.avg("e").alias("noise_mean"),
                               F.stddev_pop("e").alias("noise_sd")).select(F.lit(b).alias("block"), "*"))
    return parts[0].unionByName(parts[1])


def _mixing_rows(spark, base):
    from assayframe.sources.tables import SCORED, labels_array
    df, names = train_blocks(spark, base)
    scored = read_table(spark, base, SCORED)
    label_names = [c for c in scored.columns if c != ID]
    rows = df.select(ID, F.concat("g", "c").alias("x")).join(
        labels_array(scored, label_names).withColumn("y", F.col("y").cast("array<double>")), ID)
    return rows, names["g"] + names["c"], label_names


def _mixed_long(mixed: DataFrame, feature_names: list, label_names: list) -> DataFrame:
    cells = mixed.select(ID, F.concat("x", "y").alias("cell"))  # in one piece, so that rows are mixed once
    return FE.explode_block(cells, "cell", feature_names + label_names, name_col="name")


def cutmix(spark: SparkSession, base: str, alpha: float = 1.0, seed: int = 0, batch_size: int = 32) -> DataFrame:
    """CutMix of distinct training rows in batches: masked features, labels mixed by lambda."""
    from assayframe.operators.augment import mix, pair_rows
    rows, fnames, lnames = _mixing_rows(spark, base)
    mixed = mix(rows, pair_rows(rows, batch_size, alpha, seed), "cutmix", seed, len(fnames))
    return _mixed_long(mixed, fnames, lnames)


def mixup(spark: SparkSession, base: str, alpha: float = 0.2, seed: int = 0, batch_size: int = 32) -> DataFrame:
    """Mixup of distinct training rows in batches: convex mixing of features and labels."""
    from assayframe.operators.augment import mix, pair_rows
    rows, fnames, lnames = _mixing_rows(spark, base)
    mixed = mix(rows.withColumn("x", F.transform("x", lambda v: F.coalesce(v, F.lit(0.0)))),
                pair_rows(rows, batch_size, alpha, seed), "mixup", seed)
    return _mixed_long(mixed, fnames, lnames)


DEFAULT_RECIPE = ("clip", "rank_gauss", "square_c", "row_moments", "variance_filter", "auxiliary_labels")


def apply_recipe(df: DataFrame, names: dict, steps=DEFAULT_RECIPE) -> tuple[DataFrame, dict]:
    """Fit the steps on training rows and apply them to all rows; returns these with their feature names."""
    return FeatureRecipe(steps=list(steps), names=json.dumps(names)).fit(df).apply(df)


def feature_recipe(spark: SparkSession, base: str, steps=DEFAULT_RECIPE) -> DataFrame:
    """Engineered features of both splits in long form: ``(sig_id, split, feature, value)``.

    Auxiliary labels that occur are further targets of the training samples.  The
    fitted pipeline is saved below the checkpoint folder, read back and applied.
    """
    df, names = all_blocks(spark, base)
    auxiliary = read_table(spark, base, NONSCORED)
    names["aux"] = label_columns(auxiliary)
    labels = labels_array(auxiliary, names["aux"], "aux").withColumn("aux", F.col("aux").cast("array<double>"))
    df = df.join(labels, ID, "left").checkpoint()
    path = work_dir(spark, "recipes", uuid.uuid4().hex)
    Pipeline(stages=[FeatureRecipe(steps=list(steps), names=json.dumps(names))]).fit(df).save(path)
    out, new_names = PipelineModel.load(path).stages[0].apply(df)
    blocks = [b for b in new_names if b in out.columns]
    return functools.reduce(DataFrame.unionByName,
                            [FE.explode_block(out, b, new_names[b], keep=(ID, "split")) for b in blocks])
