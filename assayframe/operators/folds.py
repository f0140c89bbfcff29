"""Fold assignment returning ``(sig_id, fold)`` tables.

Every assignment is a function of the seed and the data only: random order
comes from hashing ``(seed, purpose, id)``, never from ``rand()`` or the input
partitioning, and numbering uses the distributed ranks of
:mod:`assayframe.functions.ranking`, so no step puts all rows, or all rows of
one class, into one task.

Samples with the same set of positive labels are alike to a stratified split.  So
iterative stratification deals label sets, of which there are far fewer than
samples: it decides how many samples of each set every fold gets, and the samples
then take these places in hashed order.

Group-aware folds order their units by a stratum key (the rarest positive label,
then the whole label combination) and deal them out round-robin along that order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import GROUP, ID, label_columns, lit_array, q
from assayframe.functions.ranking import global_rank, rank_within
from assayframe.functions.stats import hash_uniform
from assayframe.operators.labels import REGULAR_GROUP_SIZES, _label_sums


def kfold(ids: DataFrame, k: int = 5) -> DataFrame:
    """Contiguous folds in id order; the first n mod k folds get one extra row."""
    ids = ids.select(ID).distinct()
    n = ids.count()
    size, extra = divmod(n, k)
    r = F.col("rank")
    big = extra * (size + 1)
    fold = F.when(r < big, F.floor(r / F.lit(size + 1))).otherwise(
        F.lit(extra) + F.floor((r - F.lit(big)) / F.lit(max(size, 1))))
    return global_rank(ids, [ID]).select(ID, fold.cast("int").alias("fold"))


def holdout_split(ids: DataFrame, share: float = 0.25, seed: int = 0) -> DataFrame:
    """Exactly ceil(share * n) ids held out, chosen by hashed order of (seed, id)."""
    ids = ids.select(ID).distinct().withColumn("_u", hash_uniform(F.lit(seed), F.lit("holdout"), F.col(ID)))
    n = ids.count()
    cut = math.ceil(share * n)
    ranked = global_rank(ids, ["_u", ID])
    return ranked.select(ID, (F.col("rank") < cut).alias("holdout"))


def _snake(r: Column, k: int) -> Column:
    """Positions 0..k-1 go to folds 0..k-1, the next k to folds k-1..0, and so on."""
    lap, seat = F.floor(r / k), r % k
    return F.when(lap % 2 == 0, seat).otherwise(F.lit(k - 1) - seat)


def _deal(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], k: int,
          shift: Column | None = None) -> DataFrame:
    """Deal folds round-robin along ``order_cols`` within each group."""
    fold = F.col("rank") % k
    if shift is not None:
        fold = (fold + shift) % k
    return rank_within(df, group_cols, order_cols).withColumn("fold", fold.cast("int"))


def _deal_units(df: DataFrame, stratum: str, order_cols: Sequence[str], k: int) -> DataFrame:
    """Deal units of unequal size, largest first, in snake order inside each stratum.

    Each stratum starts where the previous one ended in one global sequence, so
    strata chain like plain round-robin, while the snake inside a stratum keeps
    fold loads within the size of its largest unit.
    """
    ordered = [stratum, *order_cols]
    within = rank_within(df, [stratum], order_cols, out="_r_in")
    ranked = global_rank(within, ordered, out="_r_all")
    start = F.col("_r_all") - F.col("_r_in")
    return ranked.withColumn("fold", ((start + _snake(F.col("_r_in"), k)) % k).cast("int"))


def stratified_kfold(labels: DataFrame, label: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Folds balanced on one binary label: within each class, sizes differ by at most one."""
    df = labels.select(ID, q(label).cast("int").alias("_y"),
                       hash_uniform(F.lit(seed), F.lit("strat"), F.col(ID)).alias("_u"))
    return _deal(df, ["_y"], ["_u", ID], k).select(ID, "fold")


def most_frequent_label(labels: DataFrame) -> str:
    sums = _label_sums(labels, label_columns(labels)).orderBy(F.desc("positives"), "label").first()
    return sums["label"]


def _stratum_keys(labels: DataFrame, names: Sequence[str], positives: Sequence[int]) -> DataFrame:
    """Per row: rank of its rarest positive label (len(names) if none) and its combination key."""
    counts = lit_array([int(p) for p in positives], "int")
    y = F.array(*[q(n).cast("int") for n in names])
    pos = F.filter(F.transform(y, lambda v, i: F.when(v == 1, F.struct(F.element_at(counts, i + 1).alias("n"),
                                                                        i.alias("i")))),
                   lambda s: s.isNotNull())
    rarest = F.coalesce(F.array_min(pos)["i"], F.lit(len(names)))
    key = F.array_join(F.transform(y, lambda v: v.cast("string")), "")
    return labels.select(ID, rarest.alias("_rarest"), key.alias("_key"))


def deal_label_sets(sets: Sequence[Sequence[int]], sizes: Sequence[int], k: int, seed: int = 0) -> np.ndarray:
    """How many samples of each label set go to each of ``k`` folds, by iterative stratification.

    Every fold gets an equal whole share of each set.  What is left over goes, sets
    with rare labels first, to the fold that lacks most of the set's rarest label,
    then of its next ones, then of samples.  Afterwards samples are moved between
    folds while that brings a label, or the fold sizes, closer to their bounds: one
    positive beyond an even share, and half a per cent of the samples.
    """
    sizes = np.asarray(sizes)
    every = 1 + max((label for labels in sets for label in labels), default=-1)  # a label that all samples have
    member = np.zeros((len(sets), every + 1), np.int64)
    for number, labels in enumerate(sets):
        member[number, [*labels, every]] = 1
    totals = sizes @ member
    slack = np.where(totals >= k, 1.0, np.inf)
    slack[every] = 0.005 * sizes.sum()
    low, high = (np.floor(totals / k) - slack)[:, None], (np.ceil(totals / k) + slack)[:, None]

    shares = np.repeat(sizes[:, None] // k, k, axis=1)
    lack = (totals / k)[:, None] - member.T @ shares
    chance = np.random.default_rng(seed).random((len(sets), k))
    own = [sorted(np.flatnonzero(row), key=lambda label: (totals[label], label)) for row in member]
    for number in sorted(range(len(sets)), key=lambda n: (totals[own[n][0]], own[n])):
        for _ in range(sizes[number] % k):
            fold = max(range(k), key=lambda f: (*lack[own[number], f].round(6), chance[number, f]))
            shares[number, fold] += 1
            lack[own[number], fold] -= 1

    held, even = member.T @ shares, (totals / k)[:, None]

    def outside(counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts - high, 0) + np.maximum(low - counts, 0)

    def unevenness(counts: np.ndarray) -> np.ndarray:
        return 100 * outside(counts) + np.where(np.isinf(high), 0, (counts - even)**2)

    while outside(held).any():
        now = unevenness(held)
        leaves, enters = member @ (now - unevenness(held - 1)), member @ (now - unevenness(held + 1))
        gain = np.where(shares > 0, leaves, -np.inf)[:, :, None] + enters[:, None, :]
        gain[:, range(k), range(k)] = 0
        number, source, target = np.unravel_index(gain.argmax(), gain.shape)
        if gain[number, source, target] <= 1e-9:
            break
        shares[number, [source, target]] += -1, 1
        held[:, source] -= member[number]
        held[:, target] += member[number]
    return shares


def multilabel_kfold(labels: DataFrame, k: int = 5, seed: int = 0,
                     label_names: Sequence[str] | None = None) -> DataFrame:
    """Folds balanced on all labels at once by iterative stratification of label sets."""
    names = list(label_names or label_columns(labels))
    positive = F.array_compact(F.array(*[F.when(q(name) == 1, F.lit(n)) for n, name in enumerate(names)]))
    rows = labels.select(ID, F.array_join(positive.cast("array<string>"), ",").alias("_set"),
                         hash_uniform(F.lit(seed), F.lit("mlkf"), F.col(ID)).alias("_u"))
    found = rows.groupBy("_set").count().sort("_set").collect()  # one row per combination of labels
    sets = [[int(n) for n in row["_set"].split(",") if n] for row in found]
    ends = np.cumsum(deal_label_sets(sets, [row["count"] for row in found], k, seed), axis=1)
    places = labels.sparkSession.createDataFrame([(row["_set"], e.tolist()) for row, e in zip(found, ends)], "_set string, _ends array<long>")
    fold = F.size(F.filter("_ends", lambda end: end <= F.col("rank")))
    return rank_within(rows, ["_set"], ["_u", ID]).join(places, "_set").select(ID, fold.cast("int").alias("fold"))


def regular_groups(groups: DataFrame, sizes: Sequence[int] = REGULAR_GROUP_SIZES) -> DataFrame:
    counts = groups.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_size"))
    return counts.filter(F.col("_size").isin(*sizes))


def group_multilabel_kfold(labels: DataFrame, groups: DataFrame, k: int = 5, seed: int = 0,
                           sizes: Sequence[int] = REGULAR_GROUP_SIZES) -> DataFrame:
    """Regular groups stay whole and are stratified on their label means; other rows one by one."""
    names = label_columns(labels)
    regular = regular_groups(groups, sizes)
    members = groups.join(regular, GROUP, "left_semi").select(ID, GROUP)
    # Label files are a small part of their rows' size: by it Spark would broadcast all rows.
    in_regular = labels.hint("merge").join(members, ID)
    # A group's label vector: 1 where any member is positive (its mean is above 0).
    group_labels = in_regular.groupBy(GROUP).agg(*[F.max(q(n)).alias(n) for n in names]).withColumnRenamed(GROUP, ID)
    sums = {r["label"]: r["positives"] for r in _label_sums(labels, names).collect()}
    pos = [sums[n] for n in names]
    g_keys = (_stratum_keys(group_labels, names, pos).withColumnRenamed(ID, GROUP)
              .join(regular, GROUP)
              .withColumn("_u", hash_uniform(F.lit(seed), F.lit("gkf"), F.col(GROUP))))
    g_folds = _deal_units(g_keys.withColumn("_desc", -F.col("_size")), "_rarest",
                          ["_desc", "_key", "_u", GROUP], k).select(GROUP, F.col("fold").alias("_gfold"))
    singles = labels.join(members, ID, "left_anti")
    s_keys = _stratum_keys(singles, names, pos).withColumn("_u", hash_uniform(F.lit(seed), F.lit("gkf-row"), F.col(ID)))
    s_folds = _deal(s_keys, [], ["_rarest", "_key", "_u", ID], k).select(ID, F.col("fold").alias("_sfold"))
    return (labels.select(ID).join(members, ID, "left").join(g_folds, GROUP, "left").join(s_folds, ID, "left")
            .select(ID, F.coalesce("_gfold", "_sfold").cast("int").alias("fold")))


def group_stratified_kfold(labels: DataFrame, groups: DataFrame, k: int = 5, seed: int = 0,
                           min_positives: int = 5, sizes: Sequence[int] = REGULAR_GROUP_SIZES) -> DataFrame:
    """Per label, the hybrid group folds balanced on that label alone: ``(label, sig_id, fold)``.

    All labels are assigned in one job over long ``(label, unit)`` rows; units
    are regular groups (positive if any member is) or single samples.
    """
    names = label_columns(labels)
    sums = _label_sums(labels, names)
    eligible = sums.filter(F.col("positives") >= min_positives).select("label")
    regular = regular_groups(groups, sizes)
    members = groups.join(regular, GROUP, "left_semi").select(ID, GROUP)
    long = (labels.unpivot([ID], names, "label", "y").join(eligible, "label", "left_semi")
            .join(members, ID, "left")
            .withColumn("_unit", F.coalesce(F.concat(F.lit("g:"), F.col(GROUP)), F.concat(F.lit("s:"), F.col(ID)))))
    units = long.groupBy("label", "_unit").agg(F.max("y").alias("_y"), F.count(F.lit(1)).alias("_size"))
    units = units.withColumn("_u", hash_uniform(F.lit(seed), F.lit("gskf"), F.col("label"), F.col("_unit")))
    units = units.withColumn("_desc", -F.col("_size"))
    r = F.col("rank")
    # Snake order inside each (label, class), the positive class shifted by half a lap.
    dealt = (rank_within(units, ["label", "_y"], ["_desc", "_u", "_unit"])
             .withColumn("fold", ((_snake(r, k) + F.col("_y") * (k // 2)) % k).cast("int"))).select("label", "_unit", "fold")
    return long.join(dealt, ["label", "_unit"]).select("label", ID, "fold")


def fold_table(folds: DataFrame, seed: int) -> DataFrame:
    return folds.withColumn("seed", F.lit(seed).cast("int"))
