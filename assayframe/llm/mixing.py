"""Mixing documents of several sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish time
is the number of words its source has sent up to and including it, divided by
the source's target.  Documents leave in order of finish time until the total
budget is spent, so all sources advance in step with their targets, whatever
their sizes.

Defined cases: NULL text has size 0 and is never taken; a source without words
has target 0; a NULL source is a source of its own, last in order; equal finish
times leave in order of shuffle hash; repeated rows, and rows with the same or a
NULL id, queue one by one; an empty table gives an empty mix; other columns are
ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.functions.ranking import running_sum_within
from assayframe.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``(queue, source, source_size, target)``: what each source may send, in words.

    Sources take ``weights`` in code-point order, repeating, and divide
    ``share`` of all words.  No target exceeds ``max_repeats`` times its source:
    a common rate per weight rises until the budget is spent, and sources whose
    cap it reaches stay there.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_rate = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    capped = by_rate.rowsBetween(Window.unboundedPreceding, -1)
    rising = by_rate.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("queue", F.row_number().over(by_name) - 1)
            .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("queue") % len(weights)))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
            .withColumn("_left", F.lit(float(share)) * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("_cap").over(capped), F.lit(0.0)))
            .withColumn("_rate", F.col("_left") / F.sum("_weight").over(rising))
            .withColumn("_rate", F.max(F.when(F.col("_rate") < F.col("_full_at"), F.col("_rate"))).over(everything))
            .select("queue", "source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_rate") * F.col("_weight"), F.col("_cap"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns ``(doc_id, source, size, source_size, target, copies)``, one row per
    document.  Only ids, sizes and sources are shuffled; :func:`mixed_documents`
    writes the copies.  Both running sums are range partitioned, so a source
    with most of the rows spans many tasks.
    """
    sized = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return _mixed(sized.checkpoint(), weights, share, max_repeats, seed).drop("_row")


def _mixed(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int, seed: int) -> DataFrame:
    targets = source_targets(sized, weights, share, max_repeats).withColumnRenamed("source", "_source")
    budget = float(share) * (sized.agg(F.sum("size")).first()[0] or 0)
    passes = F.when(F.col("target") > F.col("source_size"), max_repeats).otherwise(1)
    queue = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_pass", F.explode(F.sequence(F.lit(1), passes)))
             .withColumn("_shuffle", F.xxhash64("doc_id", "_pass", F.lit(seed))))
    queue = running_sum_within(queue, ["queue"], ["_pass", "_shuffle", "_row"], "size", "_sent")
    queue = queue.withColumn("_finish", F.try_divide(F.col("_sent") + F.col("size"), "target")).drop("_sent")
    queue = running_sum_within(queue, [], ["_finish", "_shuffle", "_row", "_pass"], "size", "_spent")
    taken = (F.col("size") > 0) & (F.col("_spent") + F.col("size") <= F.lit(budget))
    return (queue.groupBy("_row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.count_if(taken).alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns.

    The documents are written once with a number for each row, by which they meet their copies again.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "mix", uuid.uuid4().hex)
    docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_document")).write.parquet(path)
    rows = spark.read.parquet(path)
    sized = rows.select("_row", "_document.doc_id", "_document.source", word_count(F.col("_document.text")).alias("size"))
    copies = (_mixed(sized, weights, share, max_repeats, seed).filter("copies > 0")
              .select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    return rows.join(copies, "_row").select("_document.*")
