"""Row mixing augmentations over batches of training rows.

Rows are dealt into batches of ``batch_size`` by a hashed order; every batch has
one mixing weight lambda ~ Beta(alpha, alpha), and every row draws a partner in
its batch with replacement.  Neighbouring batches mirror each other's weight, so
the weights average one half however few batches there are.  Partners are found by an equi-join on
``(batch, position)``, so no batch is ever gathered in one task.  The Beta
draws are made per batch from a NumPy generator seeded by (seed, batch) in a
vectorised UDF over the batch table, which has one row per batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.functions.ranking import global_rank
from assayframe.functions.stats import hash_uniform


def batch_weight(batch: int, batches: int, alpha: float, seed: int) -> float:
    """The batch's Beta draw: lambda in even batches, 1 - lambda in the next.

    A last batch without partner draws until the mean over all batches stays
    within 0.04 of one half.
    """
    rng = np.random.default_rng([seed, batch // 2])
    weight = rng.beta(alpha, alpha)
    if batch == batches - 1 and batch % 2 == 0:
        while abs(weight - 0.5) > 0.04 * batches:
            weight = rng.beta(alpha, alpha)
    return float(1 - weight if batch % 2 else weight)


def _beta_draws(alpha: float, seed: int, batches: int):
    @F.pandas_udf("double")
    def draw(batch: pd.Series) -> pd.Series:
        return pd.Series([batch_weight(int(b), batches, alpha, seed) for b in batch], dtype=float)
    return draw


def pair_rows(rows: DataFrame, batch_size: int = 32, alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """``(sig_id, batch, lam, partner)`` for every row."""
    ordered = rows.select(ID).withColumn("_u", hash_uniform(F.lit(seed), F.lit("batch"), F.col(ID)))
    ranked = global_rank(ordered, ["_u", ID])
    placed = ranked.select(ID, (F.col("rank") / batch_size).cast("long").alias("batch"),
                           (F.col("rank") % batch_size).cast("int").alias("slot"))
    sizes = placed.groupBy("batch").agg(F.count(F.lit(1)).alias("_size"))
    lam = sizes.withColumn("lam", _beta_draws(alpha, seed, sizes.count())(F.col("batch")))
    with_lam = placed.join(lam, "batch")
    pick = (hash_uniform(F.lit(seed), F.lit("partner"), F.col(ID)) * F.col("_size")).cast("int")
    chosen = with_lam.withColumn("_pslot", pick)
    partners = placed.select("batch", F.col("slot").alias("_pslot"), F.col(ID).alias("partner"))
    return chosen.join(partners, ["batch", "_pslot"]).select(ID, "batch", "lam", "partner")


def batch_masks(pairs: DataFrame, width: int, seed: int = 0) -> DataFrame:
    """``(batch, mask)``: one draw for each of ``width`` features, true with the batch's probability ``lam``."""
    own = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda i: hash_uniform(F.lit(seed), F.lit("mask"), F.col("batch"), i) < F.col("lam"))
    return pairs.select("batch", "lam").distinct().select("batch", own.alias("mask"))


def mix(rows: DataFrame, pairs: DataFrame, mode: str = "mixup", seed: int = 0, width: int | None = None) -> DataFrame:
    """Mixed features ``x`` and labels ``y`` per row.

    ``rows`` holds ``(sig_id, x array<double>, y array<double>)``.  Mixup:
    both become lam * own + (1 - lam) * partner.  CutMix: a feature keeps its
    own value where the batch mask (1 with probability lam, per batch and
    position) is 1, else takes the partner's; labels mix by lam.  ``width``, the
    number of features, is looked up if not given.  Spark sizes an
    array by one element, so the joins are told not to broadcast the wide rows.
    """
    if mode != "mixup":
        width = width or rows.agg(F.max(F.size("x"))).first()[0] or 1
        pairs = pairs.join(batch_masks(pairs, width, seed).hint("merge"), "batch")
    own = rows.select(ID, "x", "y").hint("merge")
    other = rows.select(F.col(ID).alias("partner"), F.col("x").alias("px"), F.col("y").alias("py")).hint("merge")
    joined = pairs.join(own, ID).join(other, "partner")
    lam = F.col("lam")
    if mode == "mixup":
        x = F.zip_with("x", "px", lambda a, b: lam * F.coalesce(a, F.lit(0.0)) + (1 - lam) * F.coalesce(b, F.lit(0.0)))
    else:
        x = F.transform("x", lambda own, i: F.when(F.get("mask", i), own).otherwise(F.get("px", i)))
    y = F.zip_with("y", "py", lambda a, b: lam * a + (1 - lam) * b)
    return joined.select(ID, "batch", "lam", "partner", x.alias("x"), y.alias("y"))
