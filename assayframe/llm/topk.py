"""Exact top-k inner products from a bit-sliced index.

Vectors become integers.  A block of candidates is indexed as bitmaps: one per
component and binary digit, with one bit per candidate.  A query adds these
slices with bitmap arithmetic, every digit of the query selecting shifted slices
for a bit-parallel adder, which gives the scores of all candidates as bitmaps of
their binary digits.  From the most significant slice downward the best rows are
picked; rows tied at the boundary are resolved by their ids.

The lowest digits of the components stay out of the index.  They can change a score
only within a known margin, so all rows within the margin of the boundary are
scored exactly.

Defined cases: vectors that are NULL, empty or hold NULL or non-finite components
neither ask nor answer; vectors of different length do not meet; equal scores go
to the smaller id; a query with fewer candidates gets all; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from assayframe.llm.vectors import is_finite

CANDIDATES = 1 << 14
QUERIES = 1 << 11
UNINDEXED_DIGITS = 3


class BitSlices:
    """Bit-sliced index over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, unindexed: int = UNINDEXED_DIGITS) -> None:
        self.ids, self.values, self.unindexed = ids, values, unindexed
        high = values >> unindexed
        high = (high - high.min()).T  # a common shift of all components keeps the order of scores
        self.rows = self._bitmaps(np.ones((1, len(values)), bool))[0]
        digits = range(max(1, int(high.max()).bit_length()))
        #: component, digit, rows; the complements stand for the largest number less the component
        self.slices = np.stack([self._bitmaps(high >> digit & 1) for digit in digits], 1)
        self.complements = self.slices ^ self.rows

    @staticmethod
    def _bitmaps(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), axis=1)
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's product with ``query``, from the lowest digit, up to a common shift."""
        waiting: dict[int, list[np.ndarray]] = {}
        for component, weight in enumerate(query.tolist()):
            slices = self.slices[component] if weight > 0 else self.complements[component]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for digit, bitmap in enumerate(slices):
                        waiting.setdefault(shift + digit, []).append(bitmap)
        total: list[np.ndarray] = []
        while waiting:
            bitmaps = waiting.pop(len(total), [])
            while len(bitmaps) > 1:  # an adder leaves one bitmap in this place and a carry in the next
                a, b = bitmaps.pop(), bitmaps.pop()
                c = bitmaps.pop() if bitmaps else np.zeros_like(a)
                either = a ^ b
                bitmaps.append(either ^ c)
                waiting.setdefault(len(total) + 1, []).append(a & b | either & c)
            total.append(bitmaps[0] if bitmaps else np.zeros_like(self.rows))
        return total

    def at_least_kth(self, slices: list[np.ndarray], k: int, margin: int) -> np.ndarray:
        """Rows whose number is at most ``margin`` below the ``k``-th largest."""
        above, level, boundary = np.zeros_like(self.rows), self.rows, 0
        for bitmap in reversed(slices):
            best = above | level & bitmap
            enough = np.bitwise_count(best).sum() >= k
            boundary = boundary << 1 | int(enough)
            if enough:
                level = level & bitmap
            else:
                above, level = best, level & ~bitmap
        boundary = max(0, boundary - margin)
        above, level = np.zeros_like(self.rows), self.rows
        for digit in reversed(range(len(slices))):
            if boundary >> digit & 1:
                level = level & slices[digit]
            else:
                above, level = above | level & slices[digit], level & ~slices[digit]
        return np.flatnonzero(np.unpackbits((above | level).view(np.uint8)))

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the best ``k`` rows other than the query's own."""
        step = 1 << self.unindexed
        margin = -(-(step - 1) * int(np.abs(query).sum()) // step)
        wanted = k + int((self.ids == query_id).sum())
        rows = self.at_least_kth(self.scores(query), wanted, margin)
        rows = rows[self.ids[rows] != query_id]
        scores = self.values[rows] @ query
        best = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[best]], scores[best]


def search_block(candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of one block for each query of one block."""
    if candidates.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
    index = BitSlices(candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(np.int64))
    found = []
    for query_id, query in zip(queries["id"], queries["vector"], strict=True):
        ids, scores = index.top(query_id, query.astype(np.int64), k)
        found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
    return pd.concat(found, ignore_index=True)


def quantised(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
           candidates: int = CANDIDATES, queries: int = QUERIES) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best inner products of every query.

    ``vectors(id, vector)`` are compared as whole numbers, ``floor(scale * x)``.
    Every block of candidates meets every block of queries in a task of its own
    and returns ``k`` rows per query.
    """
    whole = (vectors.filter(is_finite(F.col("vector")))
             .select("id", quantised(F.col("vector"), scale).alias("vector"), is_query.alias("asks"))
             .withColumn("width", F.size("vector")))
    rows, asking = whole.agg(F.count("*"), F.count_if("asks")).first()
    parts, asking_parts = -(-rows // candidates) or 1, -(-asking // queries) or 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
                .select("width", "part", "asking_part", "id", "vector").groupBy("width", "part", "asking_part"))

    best = dealt(whole, "part", parts, "asking_part", asking_parts).cogroup(
        dealt(whole.filter("asks"), "asking_part", asking_parts, "part", parts)).applyInPandas(
        lambda c, q: search_block(c, q, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
