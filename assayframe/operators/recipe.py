"""A switchable chain of feature steps as a stage of ``pyspark.ml`` pipelines.

The estimator fits each step on the training rows that the steps before it have
changed.  The model applies all steps alike to any rows and is saved and read
back by Spark ML's own persistence, alone or within a ``PipelineModel``.

Rows carry one array per block (``g``, ``c``, and ``aux`` for auxiliary labels) and,
if there are others than training rows, ``split`` with ``train`` for these.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.columns import ID
from assayframe.operators import features

Names = dict[str, list[str]]
MOMENTS = ("sum", "mean", "std", "skew", "kurt")


class OccurringLabels(features.Stage):
    """Keeps the auxiliary labels that at least one training row has, as further targets; other rows have none."""

    blocks = ("aux",)

    def fit(self, df: DataFrame, names: Names) -> OccurringLabels:
        sums = features.cells(df, self.blocks).groupBy("block", "pos").agg((F.sum("value") > 0).alias("kept")).toPandas()
        self.state = features.FeatureState(sums)
        return self

    def transform(self, df: DataFrame, names: Names) -> tuple[DataFrame, Names]:
        kept = self.state.table.query("kept")["pos"].tolist()
        labels = F.array(*[F.get("aux", F.lit(int(pos))) for pos in kept]) if kept else F.slice("aux", 1, 0)
        return df.withColumn("aux", F.when(F.col("aux").isNotNull(), labels)), names | {"aux": [names["aux"][pos] for pos in kept]}


class ElementStep(features.Stage):
    """Appends the squares or absolute values of the viability readings; there is nothing to fit."""

    def __init__(self, kind: str) -> None:
        self.kind = kind

    def fit(self, df: DataFrame, names: Names) -> ElementStep:
        return self

    def transform(self, df: DataFrame, names: Names) -> tuple[DataFrame, Names]:
        return features.append_elementwise(df, names, "c", self.kind)


class MomentStep(ElementStep):
    """Appends each row's moments over the blocks."""

    def transform(self, df: DataFrame, names: Names) -> tuple[DataFrame, Names]:
        stats = features.row_moments(df.select(ID, "g", "c"), keep=(ID,))
        packed = stats.groupBy(ID).pivot("block", ["g", "c", "gc"]).agg(F.first(F.array(*MOMENTS)))
        df = df.join(packed.select(ID, F.concat("g", "c", "gc").alias("row_stats")), ID, "left")
        return df, names | {"row_stats": [f"{block}_{name}" for block in ("g", "c", "gc") for name in MOMENTS]}


STEPS = {
    "clip": lambda: features.QuantileClipper(0.01, 0.99),
    "rank_gauss": lambda: features.RankGauss(100),
    "standard_scale": features.StandardScaler,
    "robust_scale": features.RobustScaler,
    "variance_filter": lambda: features.VarianceFilter(0.8),
    "pca": lambda: features.PCAFeatures({"g": 70, "c": 10}),
    "cluster": lambda: features.ClusterFeatures({"g": 35, "c": 5}),
    "square_c": lambda: ElementStep("squared"),
    "abs_c": lambda: ElementStep("abs"),
    "row_moments": lambda: MomentStep("moments"),
    "auxiliary_labels": OccurringLabels,
}


class _Recipe(Params):
    steps = Param(Params._dummy(), "steps", f"steps in order, out of {', '.join(STEPS)}", TypeConverters.toListString)
    names = Param(Params._dummy(), "names", "feature names of each block, as JSON", TypeConverters.toString)

    def blocks(self) -> Names:
        """Feature names of each block of the rows that go in."""
        return json.loads(self.getOrDefault(self.names))


class FeatureRecipe(Estimator, _Recipe, DefaultParamsReadable, DefaultParamsWritable):
    """Fits ``steps`` one after another; ``names`` is the JSON of each block's feature names."""

    @keyword_only
    def __init__(self, *, steps: Sequence[str] = (), names: str = "{}") -> None:
        super().__init__()
        self._set(steps=list(steps), names=names)

    def _fit(self, dataset: DataFrame) -> FeatureRecipeModel:
        rows = dataset.filter(F.col("split") == "train") if "split" in dataset.columns else dataset
        names, fitted = self.blocks(), []
        for step in self.getOrDefault(self.steps):
            fitted.append(STEPS[step]().fit(rows, names))
            rows, names = fitted[-1].transform(rows, names)
        return self._copyValues(FeatureRecipeModel(fitted))


class FeatureRecipeModel(Model, _Recipe, MLReadable, MLWritable):
    """The fitted steps."""

    def __init__(self, fitted: Sequence[features.Stage] = ()) -> None:
        super().__init__()
        self.fitted = list(fitted)

    def apply(self, dataset: DataFrame) -> tuple[DataFrame, Names]:
        """The changed rows with the feature names of their blocks."""
        names = self.blocks()
        for stage in self.fitted:
            dataset, names = stage.transform(dataset, names)
        return dataset, names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.apply(dataset)[0]

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: FeatureRecipeModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        for number, stage in enumerate(self.model.fitted):
            if stage.state is not None:
                stage.save(self.sparkSession, f"{path}/steps/{number}")


class _ModelReader(MLReader):
    def load(self, path: str) -> FeatureRecipeModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = FeatureRecipeModel()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        for number, step in enumerate(model.getOrDefault(model.steps)):
            stage = STEPS[step]()
            model.fitted.append(stage if isinstance(stage, ElementStep) else stage.load(self.sparkSession, f"{path}/steps/{number}"))
        return model
