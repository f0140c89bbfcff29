"""How well repeated measurements of a compound agree.

The similarity of two samples is the Pearson correlation of their readings, which
is the product of two unit vectors.  The mean over all pairs of a group follows
from the length of the group's vector sum, so no pair is ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` repeats it per array element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(x: Column) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)


def _square(x: Column) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda a, b: a + b * b)


def unit_profile(x: Column) -> Column:
    """An array of numbers less their mean, with length one; NULL if all are equal."""
    by = lambda a, length: F.transform(a, lambda v: v / length)
    # scaled to at most one first, so that squares neither overflow nor vanish
    scaled = _given(F.greatest(F.array_max(x), -F.array_min(x)), lambda widest: by(x, widest))
    centred = _given(scaled, lambda a: _given(_total(a) / F.size(a), lambda mean: F.transform(a, lambda v: v - mean)))
    unit = _given(centred, lambda a: _given(F.sqrt(_square(a)), lambda length: by(a, length)))
    return F.when(F.array_min(x) < F.array_max(x), unit)


def pair_agreement(samples: DataFrame, group: str, condition: Sequence[str]) -> DataFrame:
    """``(group, condition..., n_samples, agreement, background)`` for groups of two or more samples.

    ``samples`` has the keys and ``x``, an array of readings without NULL.  ``agreement``
    is the mean correlation over all pairs of the group's samples under a condition,
    ``background`` that over all pairs of different groups under it, NULL if there is
    none.  Samples without group or with equal readings take no part.
    """
    def sums(rows: DataFrame, keys: Sequence[str], vector: str, *more: Column) -> DataFrame:
        total = Summarizer.metrics("sum").summary(F.col(vector))["sum"]
        return rows.groupBy(*keys).agg(total.alias("_sum"), *more).withColumn("_square", _square(vector_to_array("_sum")))

    within = lambda value: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    units = (samples.filter(F.col(group).isNotNull()).select(group, *condition, unit_profile(F.col("x")).alias("_unit"))
             .filter("_unit is not null").withColumn("_unit", array_to_vector("_unit")))
    n = F.col("n_samples")
    groups = sums(units, [group, *condition], "_unit", F.count("*").alias("n_samples"))
    whole = sums(groups, condition, "_sum", F.sum("n_samples").alias("_n"), F.sum(n * n).alias("_same"),
                 F.sum("_square").alias("_within"))
    background = whole.select(*condition, F.when(F.col("_n") * F.col("_n") > F.col("_same"), within(
        F.try_divide(F.col("_square") - F.col("_within"), F.col("_n") * F.col("_n") - F.col("_same")))).alias("background"))
    return (groups.filter("n_samples > 1").join(background, [*condition])
            .select(group, *condition, "n_samples", within((F.col("_square") - n) / (n * (n - 1))).alias("agreement"), "background"))
