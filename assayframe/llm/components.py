"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``: the smallest id it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours and itself.
    Each turn at least halves the distance to the smallest node, links never
    become more, and each turn is checkpointed.  Nodes with very many links are
    handled by aggregation and joins, never gathered.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.filter("a <> b").select(high, low).distinct().checkpoint()
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
