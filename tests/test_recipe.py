"""The feature recipe as a stage of Spark ML pipelines."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.operators.recipe import STEPS, FeatureRecipe

NAMES = {"g": [f"g_{n}" for n in range(6)], "c": [f"c_{n}" for n in range(4)], "aux": ["often", "never", "tests only"]}


def rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 10)) * ([3] * 9 + [0.1])
    return spark.createDataFrame(
        [(f"s{n}", "train" if n < 40 else "test", x[n, :6].tolist(), x[n, 6:].tolist(),
          [float(n % 2), 0.0, 0.0] if n < 40 else [0.0, 0.0, 1.0] if n < 50 else None) for n in range(60)],
        f"{ID} string, split string, g array<double>, c array<double>, aux array<double>")


@pytest.mark.parametrize("steps", [("clip", "square_c", "row_moments", "variance_filter", "auxiliary_labels"),
                                   ("robust_scale", "abs_c", "rank_gauss", "standard_scale"), ()])
def test_a_saved_pipeline_changes_rows_as_when_fitted(spark, tmp_path, steps):
    df = rows(spark)
    pipeline = Pipeline(stages=[FeatureRecipe(steps=list(steps), names=json.dumps(NAMES))])
    pipeline.write().overwrite().save(f"{tmp_path}/unfitted")
    fitted = Pipeline.load(f"{tmp_path}/unfitted").fit(df)
    fitted.save(f"{tmp_path}/fitted")
    back = PipelineModel.load(f"{tmp_path}/fitted")
    expected, found = (model.transform(df).orderBy(ID).collect() for model in (fitted, back))
    assert expected == found and len(found) == 60
    out, names = back.stages[0].apply(df)
    first = out.filter("split = 'train'").first()
    assert all(len(first[block]) == len(own) for block, own in names.items() if block in out.columns)
    if "auxiliary_labels" in steps:
        assert names["aux"] == ["often"] and out.filter("split = 'train'").agg(F.sum(F.get("aux", F.lit(0)))).first()[0] == 20
        assert "c_3" not in names["c"]  # it hardly varies


def test_steps_are_fitted_on_training_rows_only(spark):
    df = rows(spark)
    recipe = FeatureRecipe(steps=["clip", "standard_scale"], names=json.dumps(NAMES))
    train = df.filter("split = 'train'")
    other = train.unionByName(df.filter("split = 'test'").withColumn("g", F.transform("g", lambda v: v * 100)))
    assert recipe.fit(df).transform(train).orderBy(ID).collect() == recipe.fit(other).transform(train).orderBy(ID).collect()
    assert set(STEPS) >= {"pca", "cluster"}
