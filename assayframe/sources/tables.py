"""Reading the assay tables.

Every table is one Parquet file (or folder) named after the table under a base
path.  Readers return lazy DataFrames; callers select what they need so the
scan reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import (BLOCKS, CONDITIONS, ID, block_array, block_columns,
                                          label_columns)

TRAIN_FEATURES = "train_features"
TEST_FEATURES = "test_features"
SCORED = "train_targets_scored"
NONSCORED = "train_targets_nonscored"
DRUGS = "train_drug"
TEMPLATE = "sample_submission"
TRIALS = "study_trials"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def distinct_samples(df: DataFrame, key: str = ID) -> DataFrame:
    """One row per key.

    Rows sharing a key are identical copies in the feature tables, so keeping
    any one of them is exact; deduplicating on the key alone shuffles only the
    key hash and lets the map side drop local copies first.
    """
    return df.dropDuplicates([key])


def with_blocks(df: DataFrame, blocks=BLOCKS, keep=(ID, *CONDITIONS)) -> DataFrame:
    """Project kept columns plus one ``array<double>`` per block (NaN as NULL)."""
    cols = [F.col(c) for c in keep if c in df.columns]
    for b in blocks:
        cols.append(block_array(block_columns(df.columns, b)).alias(b))
    return df.select(*cols)


def feature_names(df: DataFrame, blocks=BLOCKS) -> dict[str, list[str]]:
    return {b: block_columns(df.columns, b) for b in blocks}


def scored_label_names(spark: SparkSession, base: str) -> list[str]:
    return label_columns(read_table(spark, base, SCORED))


def labels_array(df: DataFrame, names: list[str], out: str = "y") -> DataFrame:
    """Pack wide 0/1 label columns into ``array<int>`` in the given order.

    Label files are mostly zeros and compress to a small part of their arrays, so
    joins are told to merge: by file size Spark would broadcast a whole table.
    """
    return df.select(ID, F.array(*[F.col(f"`{n}`").cast("int") for n in names]).alias(out)).hint("merge")


def labels_long(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Wide labels to ``(sig_id, label, y)``."""
    names = names or label_columns(df)
    return df.unpivot([ID], names, "label", "y").withColumn("y", F.col("y").cast("int"))
