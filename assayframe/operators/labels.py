"""Label statistics: priors, weights, co-occurrence, combinations and group summaries.

Per-label sums are computed as one wide aggregate over the label table (one
pass, combined map-side) and only then turned into one row per label, so no
operator explodes samples times labels unless it needs per-sample rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions.columns import GROUP, ID, label_columns, q
from assayframe.functions.ranking import global_rank

REGULAR_GROUP_SIZES = (6, 12, 18)


def _label_sums(labels: DataFrame, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., label, rows, positives)`` from one wide aggregate."""
    aggs = [F.sum(q(n).cast("long")).alias(n) for n in names]
    wide = labels.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return (wide.unpivot([*by, "_rows"], list(names), "label", "positives")
            .withColumnRenamed("_rows", "rows")
            .withColumn("positives", F.coalesce(F.col("positives"), F.lit(0)).cast("long")))


def label_priors(labels: DataFrame) -> DataFrame:
    """Positives, prevalence and natural-log prevalence (NULL when 0) per label."""
    sums = _label_sums(labels, label_columns(labels))
    prevalence = F.col("positives") / F.col("rows")
    return sums.select("label", "positives", prevalence.alias("prevalence"),
                       F.when(prevalence > 0, F.log(prevalence)).alias("log_prevalence"))


def class_weights(labels: DataFrame) -> DataFrame:
    """Weight max(r) / r per label, r = positives / negatives."""
    sums = _label_sums(labels, label_columns(labels))
    negatives = F.col("rows") - F.col("positives")
    with_ratio = sums.select("label", "positives", negatives.alias("negatives"),
                             F.when(negatives > 0, F.col("positives") / negatives).alias("ratio"))
    # One row per label: an unpartitioned window over the label list is label-sized.
    max_ratio = F.max("ratio").over(Window.partitionBy())
    return with_ratio.withColumn(
        "weight", F.when(F.col("ratio") > 0, max_ratio / F.col("ratio")))


def rank_labels(positives: DataFrame) -> DataFrame:
    """1-based rank by positives descending, ties by name (a label-sized window)."""
    w = Window.orderBy(F.desc("positives"), F.asc("label"))
    return positives.withColumn("rank", F.row_number().over(w).cast("int"))


def split_labels_by_frequency(labels: DataFrame, top_k: int = 75) -> DataFrame:
    """The ``top_k`` labels with most positives are easy, the rest hard."""
    ranked = rank_labels(_label_sums(labels, label_columns(labels)).select("label", "positives"))
    return ranked.withColumn("group", F.when(F.col("rank") <= top_k, "easy").otherwise("hard"))


def positive_pairs(labels: DataFrame) -> DataFrame:
    """Long ``(sig_id, label)`` rows of positive cells only."""
    names = label_columns(labels)
    long = labels.unpivot([ID], names, "label", "y")
    return long.filter(F.col("y") == 1).select(ID, "label")


def label_cooccurrence(labels: DataFrame) -> DataFrame:
    """Samples positive for both labels, per ordered pair with count > 0, diagonal included."""
    pos = positive_pairs(labels)
    pairs = (pos.alias("a").join(pos.alias("b"), ID)
             .groupBy(F.col("a.label").alias("label_a"), F.col("b.label").alias("label_b"))
             .agg(F.count(F.lit(1)).alias("count")))
    ranks = rank_labels(_label_sums(labels, label_columns(labels)).select("label", "positives"))
    ra = ranks.select(F.col("label").alias("label_a"), F.col("rank").alias("rank_a"))
    rb = ranks.select(F.col("label").alias("label_b"), F.col("rank").alias("rank_b"))
    return (pairs.join(F.broadcast(ra), "label_a").join(F.broadcast(rb), "label_b")
            .select("label_a", "label_b", "rank_a", "rank_b", "count"))


def label_powerset(labels: DataFrame) -> DataFrame:
    """Key of each sample's label combination, a code per distinct key and its count.

    Codes number distinct keys by the smallest id that carries them.  Both the
    key summary and the numbering are distributed; the all-zero key is usually
    very common, and the join back relies on AQE to split that skewed key.
    """
    names = label_columns(labels)
    key = F.concat(*[x for n in names for x in (q(n).cast("string"), F.lit("_"))])
    keyed = labels.select(ID, key.alias("key"))
    summary = keyed.groupBy("key").agg(F.min(ID).alias("_first"), F.count(F.lit(1)).alias("n_same"))
    coded = global_rank(summary, ["_first"], out="code").withColumn("code", F.col("code").cast("int"))
    return keyed.join(coded.select("key", "code", "n_same"), "key").select(ID, "key", "code", "n_same")


def label_value_counts(labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per label: positives and the number of distinct non-null values."""
    long = labels.unpivot([ID], list(names), "label", "y")
    per_value = long.filter(F.col("y").isNotNull()).groupBy("label", "y").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("label").agg(
        F.sum(F.col("y").cast("long") * F.col("n")).alias("positives"),
        F.count(F.lit(1)).cast("int").alias("distinct_values"))


def drop_constant_labels(tables: dict[str, DataFrame], require_no_positives: bool = False) -> DataFrame:
    """One row per label column of each table; ``kept`` is false for constant labels."""
    spark = next(iter(tables.values())).sparkSession
    out = None
    for table, df in tables.items():
        names = label_columns(df)
        order = spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)],
                                      "label string, position int")
        stats = label_value_counts(df, names).join(F.broadcast(order), "label", "right")
        constant = F.coalesce(F.col("distinct_values"), F.lit(0)) <= 1
        if require_no_positives:
            constant = constant & (F.coalesce(F.col("positives"), F.lit(0)) == 0)
        part = stats.select(F.lit(table).alias("table"), "label", "position",
                            F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                            F.coalesce("distinct_values", F.lit(0)).cast("int").alias("distinct_values"),
                            constant.alias("constant"), (~constant).alias("kept"))
        out = part if out is None else out.unionByName(part)
    return out


def group_sizes(groups: DataFrame, regular_sizes: Sequence[int] = REGULAR_GROUP_SIZES) -> DataFrame:
    """Samples per group and the regular flag (size in ``regular_sizes``)."""
    sizes = groups.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_samples"))
    return sizes.withColumn("regular", F.col("n_samples").isin(*regular_sizes))


def group_label_means(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean of each label per group; samples without a group row are left out."""
    names = label_columns(labels)
    joined = labels.join(groups.select(ID, GROUP), ID)
    wide = joined.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_samples"),
                                     *[F.avg(q(n).cast("double")).alias(n) for n in names])
    return wide.unpivot([GROUP, "n_samples"], names, "label", "mean").select(GROUP, "label", "n_samples", "mean")


def fold_label_counts(labels: DataFrame, folds: DataFrame) -> DataFrame:
    """Training-side rows and positives per (seed, fold, label).

    ``folds`` holds ``(sig_id, seed, fold)``.  Totals per seed minus the
    held-out fold's own sums give the training side without a second pass.
    """
    names = label_columns(labels)
    joined = labels.join(folds.select(ID, "seed", "fold"), ID)
    per_fold = _label_sums(joined, names, by=("seed", "fold"))
    totals = per_fold.groupBy("seed", "label").agg(F.sum("rows").alias("_rows"),
                                                   F.sum("positives").alias("_pos"))
    return (per_fold.join(totals, ["seed", "label"])
            .select(F.col("seed").cast("int"), F.col("fold").cast("int"), "label",
                    (F.col("_rows") - F.col("rows")).cast("long").alias("train_rows"),
                    (F.col("_pos") - F.col("positives")).cast("long").alias("train_positives")))


def smooth_labels(labels_long: DataFrame, eps: float = 0.001, col: str = "y") -> DataFrame:
    """y (1 - eps) + eps / 2."""
    return labels_long.withColumn(
        "y_smooth", F.col(col).cast("double") * F.lit(1.0 - eps) + F.lit(eps / 2.0))
