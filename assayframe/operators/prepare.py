"""Projections, encodings, filters, joins and unions over sample tables.

All operators keep the sample id and align tables by joining on it, never by
row position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import (CONTROL, GROUP, ID, TREATED, block_columns, clean,
                                          feature_columns, q)

# Fixed category dictionaries: sample type and dose level to integer codes.
CP_TYPE_CODES = {"trt_cp": 0, "ctl_vehicle": 1}
CP_DOSE_CODES = {"D1": 0, "D2": 1}
# Dose-and-time conditions and their codes, in code order.
DOSE_TIME_CODES = {"D1_24": 0, "D1_48": 1, "D1_72": 2, "D2_24": 3, "D2_48": 4, "D2_72": 5}
TIMES = (24, 48, 72)


def _lookup(mapping: dict, col: Column) -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), col)


def is_control(col: str = "cp_type") -> Column:
    """Exact match: an odd spelling of the type counts as treated."""
    return F.coalesce(F.col(col) == F.lit(CONTROL), F.lit(False))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Bag union by column name with a ``split`` literal."""
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))


def encode_categories(df: DataFrame) -> DataFrame:
    """Exact dictionary codes for type and dose; anything else is NULL."""
    return df.select(
        ID, *(["split"] if "split" in df.columns else []),
        _lookup(CP_TYPE_CODES, F.col("cp_type")).cast("int").alias("cp_type_code"),
        F.col("cp_time").cast("int").alias("cp_time"),
        _lookup(CP_DOSE_CODES, F.col("cp_dose")).cast("int").alias("cp_dose_code"))


def cross_categories(df: DataFrame) -> DataFrame:
    """Dose and time joined by an underscore, then coded 0 to 5."""
    joined = F.concat(F.col("cp_dose"), F.lit("_"), F.col("cp_time").cast("int").cast("string"))
    return df.select(
        ID, *(["split"] if "split" in df.columns else []),
        joined.alias("cp_dose_time"),
        _lookup(DOSE_TIME_CODES, joined).cast("int").alias("cp_dose_time_code"))


def one_hot(df: DataFrame) -> DataFrame:
    """Seven indicators; any dose other than the first level counts as the second."""
    trt = F.coalesce((F.col("cp_type") == TREATED).cast("int"), F.lit(0))
    d1 = F.coalesce((F.col("cp_dose") == "D1").cast("int"), F.lit(0))
    times = [F.coalesce((F.col("cp_time") == t).cast("int"), F.lit(0)).alias(f"time_{t}")
             for t in TIMES]
    return df.select(
        ID, *(["split"] if "split" in df.columns else []),
        trt.alias("type_trt"), (F.lit(1) - trt).alias("type_ctl"), *times,
        d1.alias("dose_d1"), (F.lit(1) - d1).alias("dose_d2"))


def drop_controls(features: DataFrame, *label_tables: DataFrame) -> tuple[DataFrame, ...]:
    """Remove control rows, and keep label rows whose id has a treated feature row."""
    treated = features.filter(~is_control())
    keep = treated.select(ID).distinct()
    return (treated, *[t.join(keep, ID, "left_semi") for t in label_tables])


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner equi-join of feature rows with their label row by sample id."""
    return features.join(labels, ID)


def attach_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Left join adding the group key; samples without a group row keep NULL."""
    return df.join(groups.select(ID, GROUP), ID, "left")


def exclude_groups(df: DataFrame, groups: DataFrame, deny: DataFrame) -> DataFrame:
    """Remove every sample whose group is deny-listed (joined by id and group)."""
    # The deny list has no proven size bound, so the join strategy is left to
    # AQE, which broadcasts it at run time when it turns out small.
    with_group = attach_groups(df, groups)
    return with_group.join(deny.select(GROUP), GROUP, "left_anti")


def large_group_deny_list(groups: DataFrame, features: DataFrame, min_size: int = 100) -> DataFrame:
    """Groups with more than ``min_size`` samples that hold no control sample."""
    sizes = groups.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n"))
    control_groups = (groups.join(features.filter(is_control()).select(ID).distinct(), ID, "left_semi")
                      .select(GROUP).distinct())
    return sizes.filter(F.col("n") > min_size).join(control_groups, GROUP, "left_anti").select(GROUP)


def select_block(df: DataFrame, block: str) -> DataFrame:
    """Condition columns plus one block as an array ordered by numeric suffix."""
    names = block_columns(df.columns, block)
    return df.select(ID, "cp_type", "cp_time", "cp_dose",
                     F.array(*[q(n).cast("double") for n in names]).alias("values"))


def select_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order, without the id, type, dose and excluded names."""
    skip = set(exclude) | {ID, "cp_type", "cp_dose"}
    numeric = {"double", "float", "int", "bigint", "smallint", "tinyint"}
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.simpleString() in numeric]


def to_long(df: DataFrame, names: Sequence[str], ids: Sequence[str] = (ID,),
            name_col: str = "feature", value_col: str = "value", nan_as_null: bool = True) -> DataFrame:
    """Wide columns to ``(ids..., name, value)`` rows, NULL values kept."""
    proj = df.select(*ids, *[(clean(q(n)) if nan_as_null else q(n).cast("double")).alias(n)
                             for n in names])
    return proj.unpivot(list(ids), list(names), name_col, value_col)


def concat_blocks(features: DataFrame, scored: DataFrame, nonscored: DataFrame,
                  dedupe: bool = False) -> DataFrame:
    """Features of blocks g then c and labels scored then auxiliary, side by side by id.

    With ``dedupe``, repeated feature rows (identical copies) are dropped after
    packing, so the shuffle carries one array per row.
    """
    names = feature_columns(features.columns)
    s_names = [c for c in scored.columns if c != ID]
    n_names = [c for c in nonscored.columns if c != ID]
    x = features.select(ID, F.array(*[q(n).cast("double") for n in names]).alias("x"))
    if dedupe:
        x = x.dropDuplicates([ID])
    ys = scored.select(ID, F.array(*[q(n).cast("int") for n in s_names]).alias("_ys"))
    yn = nonscored.select(ID, F.array(*[q(n).cast("int") for n in n_names]).alias("_yn"))
    return (x.join(ys, ID).join(yn, ID)
            .select(ID, "x", F.concat("_ys", "_yn").alias("y")))


def select_labels(pred_long: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep predictions of the named labels; fail if any name is absent.

    The width check aggregates the distinct label names only (one row per label).
    """
    wanted = pred_long.sparkSession.createDataFrame([(n,) for n in names], "label string")
    present_names = {r.label for r in pred_long.select("label").distinct()
                     .join(F.broadcast(wanted), "label", "left_semi").collect()}
    missing = [n for n in names if n not in present_names]
    if missing:
        raise ValueError(f"predictions lack {len(missing)} of the requested labels, e.g. {missing[:3]}")
    return pred_long.join(F.broadcast(wanted), "label", "left_semi").select(ID, "label", "p")


def restore_controls(pred_long: DataFrame, control_labels_long: DataFrame) -> DataFrame:
    """Append control samples with their true labels as predictions."""
    return (pred_long.withColumn("source", F.lit("model"))
            .unionByName(control_labels_long.select(ID, "label", F.col("y").cast("double").alias("p"),
                                                    F.lit("control").alias("source"))))
