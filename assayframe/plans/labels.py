"""Jobs that summarise labels and drug groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.operators import labels as L
from assayframe.sources.tables import DRUGS, NONSCORED, SCORED, read_table


def label_priors(spark: SparkSession, base: str) -> DataFrame:
    """Positives, prevalence and log prevalence of every scored label."""
    return L.label_priors(read_table(spark, base, SCORED))


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per-label weight so that the commonest label gets 1 and rarer ones more."""
    return L.class_weights(read_table(spark, base, SCORED))


def split_labels_by_frequency(spark: SparkSession, base: str, top_k: int = 75) -> DataFrame:
    """Easy (most frequent) and hard scored labels."""
    return L.split_labels_by_frequency(read_table(spark, base, SCORED), top_k)


def label_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Joint positive counts for every pair of scored labels."""
    return L.label_cooccurrence(read_table(spark, base, SCORED))


def label_powerset(spark: SparkSession, base: str) -> DataFrame:
    """Label-combination key and code per training sample."""
    return L.label_powerset(read_table(spark, base, SCORED))


def drop_constant_labels(spark: SparkSession, base: str) -> DataFrame:
    """Constant label columns of the scored and auxiliary tables."""
    return L.drop_constant_labels({"scored": read_table(spark, base, SCORED),
                                   "nonscored": read_table(spark, base, NONSCORED)})


def group_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Samples per drug and the regular-drug flag."""
    return L.group_sizes(read_table(spark, base, DRUGS))


def group_label_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each scored label per drug."""
    return L.group_label_means(read_table(spark, base, DRUGS), read_table(spark, base, SCORED))


def smooth_labels(spark: SparkSession, base: str, eps: float = 0.001) -> DataFrame:
    """Smoothed scored labels in long form."""
    scored = read_table(spark, base, SCORED)
    long = scored.unpivot([ID], [c for c in scored.columns if c != ID], "label", "y")
    return L.smooth_labels(long, eps).select(ID, "label", "y_smooth")
