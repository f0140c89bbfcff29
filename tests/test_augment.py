"""Mixed and noisy copies of samples: their laws, and that no row is drawn or mixed more than once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayframe.functions.stats import hash_uniform
from assayframe.operators import augment
from assayframe.operators.models import noisy_score
from assayframe.plans.features import _mixed_long


@pytest.fixture
def rows(spark):
    """Readings that name their sample and place; every tenth is missing."""
    reading = F.transform(F.sequence(F.lit(0), F.lit(49)), lambda i: F.when(i % 10 != 3, F.col("id") * 100.0 + i))
    return spark.range(64).select(F.format_string("id_%02d", "id").alias("sig_id"), reading.alias("x"),
                                  F.array((F.col("id") % 2).cast("double")).alias("y"))


def test_cutmix_takes_own_or_partner_by_one_mask_a_batch(rows):
    pairs = augment.pair_rows(rows, 16)
    found = augment.mix(rows, pairs, "cutmix", seed=5).withColumn("drawn", F.transform(F.sequence(F.lit(0), F.lit(49)), lambda i: hash_uniform(
        F.lit(5), F.lit("mask"), F.col("batch"), i) < F.col("lam"))).collect()
    assert len(found) == 64
    for row in found:
        own, partner = int(row["sig_id"][3:]), int(row["partner"][3:])
        assert row["x"] == [None if i % 10 == 3 else 100 * (own if keep else partner) + i for i, keep in enumerate(row["drawn"])]


def test_masks_are_drawn_once_a_batch(rows):
    pairs = augment.pair_rows(rows, 16)
    masks = augment.batch_masks(pairs, 50).collect()
    assert len(masks) == 4 and {len(row["mask"]) for row in masks} == {50}


def test_rows_are_mixed_once(spark, rows):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    cells = _mixed_long(rows.mapInArrow(count, rows.schema), [f"x_{i}" for i in range(50)], ["label"]).collect()
    assert len(cells) == 64 * 51 and seen.value == 64
    assert {(row["sig_id"], row["value"]) for row in cells if row["name"] == "label"} == {(f"id_{i:02d}", i % 2) for i in range(64)}


def test_noise_is_normal_and_repeatable(rows):
    drawn = []

    def keep(noisy):
        drawn.append(noisy)
        return noisy.select("sig_id", "draw", F.lit("first").alias("label"), F.get("x", F.lit(0)).alias("p"))

    means = {row["sig_id"]: row["p"] for row in noisy_score(rows, keep, n_iter=20, sd=0.5).collect()}
    noisy = drawn[0].collect()
    assert "md5" not in drawn[0]._jdf.queryExecution().toString()  # a draw per sample, not a checksum per reading
    assert len(noisy) == 64 * 20 and all(row["x"][3] is None for row in noisy)
    noise = np.array([[v - 100 * int(row["sig_id"][3:]) - i for i, v in enumerate(row["x"]) if v is not None] for row in noisy])
    assert noise.mean() == pytest.approx(0, abs=0.01) and noise.std() == pytest.approx(0.5, abs=0.01)
    assert len(np.unique(noise.round(9))) > 0.999 * noise.size
    again = {row["sig_id"]: row["p"] for row in noisy_score(rows.repartition(3), keep, n_iter=20, sd=0.5).collect()}
    assert again == pytest.approx(means)
