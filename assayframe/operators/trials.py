"""Hyper-parameter trial tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAM_PREFIX = "params_"


def best_trials(trials: DataFrame) -> DataFrame:
    """Completed trial of lowest finite loss per study (ties by trial number), with its count.

    One aggregate per study: ``min_by`` over ``(value, number)`` picks the
    winner without ranking a study's trials in one window.
    """
    # A trial written twice appears as two identical rows; count it once.
    done = trials.dropDuplicates(["study", "number"]).filter((F.col("state") == "COMPLETE") & F.col("value").isNotNull()
                         & ~F.isnan("value") & (F.abs(F.col("value")) != float("inf")))
    params = [c for c in trials.columns if c.startswith(PARAM_PREFIX)]
    best = F.min_by(F.struct("number", "value", *params), F.struct("value", "number"))
    agg = done.groupBy("study").agg(best.alias("_best"), F.count(F.lit(1)).alias("n_complete"))
    return agg.select("study", "_best.number", "_best.value", "n_complete", *[f"_best.{p}" for p in params])
