"""Scoring with saved models and saved predictions."""

import glob

import numpy as np
import pandas as pd
import pytest

from assayframe.functions.columns import ID
from assayframe.plans import models, scoring

KEY = [ID, "model", "seed", "fold"]


def as_table(predictions) -> pd.Series:
    return predictions.toPandas().set_index(["kind", ID, "label"])["p"].sort_index()


def plain_ensemble(base: str) -> pd.Series:
    oof, tests, template, train, test = (pd.read_parquet(f"{base}/{name}.parquet") for name in (
        "oof_predictions", "test_predictions", "sample_submission", "train_features", "test_features"))
    labels = [c for c in template if c != ID]
    oof, tests = oof.drop_duplicates(KEY), tests.drop_duplicates(KEY)
    values = oof[labels].mul(~oof[ID].isin(train[ID][train["cp_type"] == "ctl_vehicle"]), axis=0)  # missing values stay missing
    means = values.groupby(oof["model"]).mean()
    runs = []
    for (model, seed, fold), rows in tests.groupby(["model", "seed", "fold"]):
        stand_in = means.loc[model] if model in means.index else pd.Series(0.0, labels)
        filled = rows.set_index(ID)[labels].reindex(template[ID]).fillna(stand_in.fillna(0.0))
        runs.append(filled.assign(model=model, seed=seed).set_index(["model", "seed"], append=True))
    mean = pd.concat(runs).groupby([ID, "model", "seed"]).mean().groupby([ID, "model"]).mean().groupby(ID).mean()
    mean.loc[mean.index.isin(test[ID][test["cp_type"] == "ctl_vehicle"])] = 0.0
    return mean.rename_axis(columns="label").stack().sort_index()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ensemble_equals_plain_means(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    found = scoring.ensemble_submission(spark, base, str(tmp_path / "file")).toPandas().set_index([ID, "label"])["p"].sort_index()
    expected = plain_ensemble(base)
    assert found.index.equals(expected.index) or set(found.index) == set(expected.index)
    assert np.allclose(found[~found.index.duplicated()][expected.index], expected, atol=1e-12)
    files = glob.glob(f"{tmp_path}/file/*.csv")
    template = pd.read_parquet(f"{base}/sample_submission.parquet")
    written = pd.read_csv(files[0])
    assert len(files) == 1 and list(written.columns) == list(template.columns) and list(written[ID]) == list(template[ID])
