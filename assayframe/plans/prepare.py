"""Jobs that clean, encode, split and align the sample tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.functions.columns import GROUP, ID, block_columns, q
from assayframe.operators import prepare as P
from assayframe.sources.tables import (DRUGS, NONSCORED, SCORED, TEST_FEATURES, TRAIN_FEATURES,
                                       distinct_samples, read_table)

CONDITION_COLS = ["sig_id", "cp_type", "cp_time", "cp_dose"]


def _both_splits(spark: SparkSession, base: str, cols=CONDITION_COLS) -> DataFrame:
    train = read_table(spark, base, TRAIN_FEATURES).select(*cols)
    test = read_table(spark, base, TEST_FEATURES).select(*cols)
    return P.union_splits(train, test)


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Type and dose as exact dictionary codes for every row of both splits."""
    return P.encode_categories(_both_splits(spark, base))


def cross_categories(spark: SparkSession, base: str) -> DataFrame:
    """Dose-time condition text and its 0..5 code for every row of both splits."""
    return P.cross_categories(_both_splits(spark, base))


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Seven condition indicators for every row of both splits."""
    return P.one_hot(_both_splits(spark, base))


def union_splits(spark: SparkSession, base: str) -> DataFrame:
    """Row count per (split, id) of the bag union of both feature tables."""
    return (_both_splits(spark, base, ["sig_id"]).groupBy("split", ID)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def attach_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every training feature row with its drug (NULL when the drug row is absent)."""
    features = read_table(spark, base, TRAIN_FEATURES).select(ID, "cp_type")
    return P.attach_groups(features, read_table(spark, base, DRUGS))


def drop_controls(spark: SparkSession, base: str) -> DataFrame:
    """Remaining rows per id in features and both label tables after removing controls."""
    features = read_table(spark, base, TRAIN_FEATURES).select(ID, "cp_type")
    scored = read_table(spark, base, SCORED).select(ID)
    nonscored = read_table(spark, base, NONSCORED).select(ID)
    kept_f, kept_s, kept_n = P.drop_controls(features, scored, nonscored)
    parts = [t.groupBy(ID).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), ID, "n_rows")
             for name, t in (("features", kept_f), ("scored", kept_s), ("nonscored", kept_n))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def exclude_groups(spark: SparkSession, base: str) -> DataFrame:
    """Distinct training samples left after removing large drugs that hold no control."""
    features = distinct_samples(read_table(spark, base, TRAIN_FEATURES).select(ID, "cp_type"))
    groups = read_table(spark, base, DRUGS)
    deny = P.large_group_deny_list(groups, read_table(spark, base, TRAIN_FEATURES).select(ID, "cp_type"))
    return P.exclude_groups(features, groups, deny).select(ID, GROUP, "cp_type")


def select_blocks(spark: SparkSession, base: str, block: str = "g") -> DataFrame:
    """Condition columns and one block's values in suffix order, for every row."""
    return P.select_block(read_table(spark, base, TRAIN_FEATURES), block)


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Long form of the numeric columns kept after excluding time and every tenth c column."""
    df = read_table(spark, base, TRAIN_FEATURES)
    exclude = ["cp_time"] + [n for n in block_columns(df.columns, "c") if int(n.split("_")[1]) % 10 == 0]
    kept = P.select_features(df, exclude)
    return P.to_long(df, kept, nan_as_null=False)


def concat_blocks(spark: SparkSession, base: str) -> DataFrame:
    """One row per sample with features g then c and labels scored then auxiliary."""
    return P.concat_blocks(read_table(spark, base, TRAIN_FEATURES), read_table(spark, base, SCORED),
                           read_table(spark, base, NONSCORED), dedupe=True)


def ingest_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Validated training table (one row per valid sample) written under the work folder."""
    from assayframe.session import work_dir
    from assayframe.sources.ingest import ingest_training_set as ingest
    return ingest(spark, base, work_dir(spark, "ingest"))
