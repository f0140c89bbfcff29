"""Jobs that assign cross-validation folds to training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayframe.operators import folds as V
from assayframe.sources.tables import DRUGS, SCORED, TRAIN_FEATURES, read_table


def kfold(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Contiguous folds over distinct training ids in ascending order."""
    return V.kfold(read_table(spark, base, TRAIN_FEATURES).select("sig_id"), k)


def holdout_split(spark: SparkSession, base: str, share: float = 0.25, seed: int = 0) -> DataFrame:
    """A seeded quarter of the distinct training ids held out."""
    return V.holdout_split(read_table(spark, base, TRAIN_FEATURES).select("sig_id"), share, seed)


def stratified_kfold(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Folds balanced on the scored label with most positives."""
    labels = read_table(spark, base, SCORED)
    return V.stratified_kfold(labels, V.most_frequent_label(labels), k, seed)


def multilabel_kfold(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Folds balanced on all scored labels at once."""
    return V.multilabel_kfold(read_table(spark, base, SCORED), k, seed)


def group_multilabel_kfold(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Group-aware folds: regular drugs whole, other samples stratified one by one."""
    return V.group_multilabel_kfold(read_table(spark, base, SCORED), read_table(spark, base, DRUGS), k, seed)


def group_stratified_kfold(spark: SparkSession, base: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Per-label group-aware folds for every scored label with at least five positives."""
    return V.group_stratified_kfold(read_table(spark, base, SCORED), read_table(spark, base, DRUGS), k, seed)
