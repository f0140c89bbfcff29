"""Agreement of repeated samples and losses by exposure: laws on small rows."""

import pytest

from assayframe.operators.agreement import pair_agreement


def test_agreement_laws(spark):
    up, down = [1.0, 2.0, 3.0], [3.0, 2.0, 1.0]
    rows = [("same", 24, up), ("same", 24, [v * 1e200 for v in up]), ("same", 24, [v * 1e-200 for v in up]),
            ("opposed", 24, up), ("opposed", 24, down), ("single", 24, down), (None, 24, up), ("single", 24, [0.0] * 3),
            ("alone", 48, up), ("alone", 48, up)]
    samples = spark.createDataFrame(rows, "compound string, hours int, x array<double>")
    found = {r["compound"]: r for r in pair_agreement(samples, "compound", ["hours"]).collect()}
    assert {name: (r["n_samples"], pytest.approx(r["agreement"])) for name, r in found.items()} == {
        "same": (3, 1.0), "opposed": (2, -1.0), "alone": (2, 1.0)}
    # same with opposed: 3 and -3; same with single: -3; opposed with single: -1 and 1
    assert found["same"]["background"] == found["opposed"]["background"] == pytest.approx(-3 / 11)
    assert found["alone"]["background"] is None
    assert pair_agreement(samples.limit(0), "compound", ["hours"]).count() == 0
