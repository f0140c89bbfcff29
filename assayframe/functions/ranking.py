"""Row numbering without an unpartitioned or skew-prone window.

``Window.orderBy(...)`` with no partition key pulls every row into one task,
and ``Window.partitionBy(g)`` puts a whole group into one task even when one
group holds a third of the rows.  Here rows are range-partitioned on
``(group, order)``, numbered inside each range, and shifted by the row counts
of the same group in all earlier ranges.  Only per-(range, group) counts are
aggregated for the offsets; a large group simply spans many ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, n_parts: int, cols: Sequence[str], pid: str) -> DataFrame:
    """Range-partition on ``cols`` and record each row's range number, then
    checkpoint so the numbering and the per-range counts read the same ranges.

    The range bounds come from a sample of the input, and an input produced by
    a shuffle has no fixed row order; evaluating the partitioning twice could
    therefore give two different sets of bounds.  The reliable checkpoint fixes
    the assignment once and also cuts the lineage.
    """
    ranged = df.repartitionByRange(n_parts, *cols).withColumn(pid, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order_cols`` order.

    ``(group_cols, order_cols)`` must be unique for a deterministic result.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols = list(group_cols), list(order_cols)
    pid = "_range_part"
    ranged = _ranges(df, n_parts, [*group_cols, *order_cols], pid)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(pid, *group_cols).orderBy(*order_cols)) - 1)
    counts = ranged.groupBy(pid, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [pid, *group_cols])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(pid, "_local", "_offset"))


def global_rank(df: DataFrame, order_cols: Sequence[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """0-based position of each row in ``order_cols`` ascending order."""
    return rank_within(df, [], order_cols, out, partitions)


def running_sum_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                       weight: str, out: str, partitions: int | None = None) -> DataFrame:
    """Sum of ``weight`` over the rows before each row within its group (exclusive).

    Same range-partition-and-offset scheme as :func:`rank_within`, with the
    per-range totals as offsets, so a large group spans many tasks.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols, order_cols = list(group_cols), list(order_cols)
    pid = "_range_part"
    ranged = _ranges(df, n_parts, [*group_cols, *order_cols], pid)
    inside = Window.partitionBy(pid, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = ranged.groupBy(pid, *group_cols).agg(F.sum(weight).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(pid, *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [pid, *group_cols])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop(pid, "_local", "_offset"))
