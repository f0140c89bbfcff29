"""Networks that learn auxiliary labels first and the wanted labels from there."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.operators import nets
from assayframe.operators.models import fit_cv_nets, outside_prevalence


def fit_transfer(rows: DataFrame, n_inputs: int, n_auxiliary: int, n_labels: int, folds: Sequence[int], **settings) -> nets.TrainedNets:
    """One network per held-out fold of ``rows(sig_id, x, aux, y, fold)``, numbered like the folds.

    First a network learns those auxiliary labels that vary outside the fold; then
    one for the labels in ``y`` starts from its hidden layers.  Nothing that a fold's
    networks use, their starting biases and choice of labels included, comes from
    the fold itself.
    """
    spec = nets.NetSpec(n_in=n_inputs, n_out=n_labels, **settings)
    auxiliary = outside_prevalence(rows.select("fold", F.col("aux").alias("y")), n_auxiliary, folds)
    prior, start = outside_prevalence(rows, n_labels, folds), {}
    for number, fold in enumerate(folds):
        layers = nets.unflatten(spec, nets.init_params(spec, prior[number], seed=fold))
        varying = np.flatnonzero((auxiliary[number] > 0) & (auxiliary[number] < 1)).tolist()
        if varying:
            first = nets.NetSpec(n_in=n_inputs, n_out=len(varying), **settings)
            seen = rows.filter(F.col("fold") != fold).select("sig_id", "x", F.transform(
                F.array(*map(F.lit, varying)), lambda place: F.get("aux", place)).alias("y"), F.array(F.lit(fold)).alias("models"))
            learned = nets.train_nets(seen, first, {fold: nets.init_params(first, auxiliary[number][varying], seed=fold)})
            layers[:-2] = nets.unflatten(first, learned.params[fold])[:-2]
        start[fold] = np.concatenate([layer.ravel() for layer in layers])
    return fit_cv_nets(rows, spec, {fold: fold for fold in folds}, prior.mean(axis=0), start)
