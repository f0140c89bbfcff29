"""Ingesting the raw training tables into one validated table keyed by sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayframe.functions.columns import GROUP, ID, q
from assayframe.sources.tables import DRUGS, NONSCORED, SCORED, TRAIN_FEATURES, table_path

VALID_TYPES = ("trt_cp", "ctl_vehicle")
VALID_TIMES = (24, 48, 72)
VALID_DOSES = ("D1", "D2")


def feature_schema(n_g: int = 772, n_c: int = 100) -> T.StructType:
    """Declared schema of the feature table: id, three conditions, then the two blocks."""
    fields = [T.StructField(ID, T.StringType()), T.StructField("cp_type", T.StringType()),
              T.StructField("cp_time", T.IntegerType()), T.StructField("cp_dose", T.StringType())]
    fields += [T.StructField(f"g_{i}", T.DoubleType()) for i in range(n_g)]
    fields += [T.StructField(f"c_{i}", T.DoubleType()) for i in range(n_c)]
    return T.StructType(fields)


def label_schema(spark: SparkSession, path: str) -> T.StructType:
    """Id plus every label column declared as int, names taken from the file footer."""
    names = [f.name for f in spark.read.parquet(path).schema.fields if f.name != ID]
    return T.StructType([T.StructField(ID, T.StringType())] + [T.StructField(n, T.IntegerType()) for n in names])


def ingest_training_set(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Validate the four training tables and write ``clean`` and ``quarantine`` tables.

    Exact repeated feature rows count once.  A sample is valid when its type,
    time and dose are in the fixed vocabularies (exact match), it has one
    feature row after removing repeats, and exactly one row in each label table
    and in the drug table.  Both outputs are overwritten on every run.
    """
    fschema = feature_schema()
    g = [f"g_{i}" for i in range(772)]
    c = [f"c_{i}" for i in range(100)]
    raw = spark.read.schema(fschema).parquet(table_path(base, TRAIN_FEATURES))
    clean_cell = lambda n: F.nanvl(q(n), F.lit(None).cast("double"))
    packed = raw.select(ID, "cp_type", "cp_time", "cp_dose",
                        F.array(*[clean_cell(n) for n in g]).alias("g"),
                        F.array(*[clean_cell(n) for n in c]).alias("c"))
    # Identical copies collapse; differing rows under one id are kept and flagged.
    distinct = packed.dropDuplicates([ID, "cp_type", "cp_time", "cp_dose", "g", "c"])
    per_id = distinct.groupBy(ID).agg(F.count(F.lit(1)).alias("_n_feature_rows"), F.first(F.struct("*")).alias("_r"))
    scored_path, nonscored_path = table_path(base, SCORED), table_path(base, NONSCORED)
    scored = spark.read.schema(label_schema(spark, scored_path)).parquet(scored_path)
    nonscored = spark.read.schema(label_schema(spark, nonscored_path)).parquet(nonscored_path)
    drugs = spark.read.schema("sig_id string, drug_id string").parquet(table_path(base, DRUGS))

    def one_per_id(df, cols, name):
        return df.groupBy(ID).agg(F.count(F.lit(1)).alias(f"_n_{name}"), F.first(F.struct(*cols)).alias(f"_{name}"))

    s_names = [n for n in scored.columns if n != ID]
    n_names = [n for n in nonscored.columns if n != ID]
    ys = one_per_id(scored.select(ID, F.array(*[q(n) for n in s_names]).alias("y")), ["y"], "scored")
    yn = one_per_id(nonscored.select(ID, F.array(*[q(n) for n in n_names]).alias("y_aux")), ["y_aux"], "nonscored")
    dr = one_per_id(drugs, [GROUP], "drug")
    joined = per_id.join(ys, ID, "left").join(yn, ID, "left").join(dr, ID, "left")
    r = F.col("_r")
    reason = (F.when(~F.coalesce(r["cp_type"].isin(*VALID_TYPES), F.lit(False)), F.lit("cp_type outside vocabulary"))
              .when(~F.coalesce(r["cp_time"].isin(*VALID_TIMES), F.lit(False)), F.lit("cp_time outside vocabulary"))
              .when(~F.coalesce(r["cp_dose"].isin(*VALID_DOSES), F.lit(False)), F.lit("cp_dose outside vocabulary"))
              .when(F.col("_n_feature_rows") > 1, F.lit("conflicting feature rows"))
              .when(F.coalesce(F.col("_n_scored"), F.lit(0)) != 1, F.lit("not exactly one scored label row"))
              .when(F.coalesce(F.col("_n_nonscored"), F.lit(0)) != 1, F.lit("not exactly one auxiliary label row"))
              .when(F.coalesce(F.col("_n_drug"), F.lit(0)) != 1, F.lit("not exactly one drug row")))
    checked = joined.withColumn("reason", reason)
    n_null = F.size(F.filter(F.concat(r["g"], r["c"]), lambda v: v.isNull())).cast("int")
    clean = checked.filter(F.col("reason").isNull()).select(
        ID, r["cp_type"].alias("cp_type"), r["cp_time"].alias("cp_time"), r["cp_dose"].alias("cp_dose"),
        F.col(f"_drug.{GROUP}").alias(GROUP), n_null.alias("n_null_cells"), r["g"].alias("g"), r["c"].alias("c"),
        F.col("_scored.y").alias("y"), F.col("_nonscored.y_aux").alias("y_aux"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(ID, "reason")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")
