"""Ranked lexical search by scanning the documents for all search terms at once.

There is no index of the documents.  The terms of all items form one
Aho-Corasick automaton, in which every term stands between spaces so that it
only matches whole terms.  One pass over the texts counts each term's
occurrences; the counts give the terms' document frequencies and weights, and a
second pass over the counts alone adds up the scores, for which every term leads
to the items that hold it.  Each task keeps its best documents of each item, so
what is shuffled depends on the number of tasks and items, not on the documents.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; only A-Z is lower-cased.

Defined cases: NULL and empty texts have no terms, count for nothing and are
never found; items that share an id are one item with the terms of all; items
without terms find nothing; documents with NULL ids come last among equal scores;
repeated rows are documents of their own; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of item texts that one automaton serves; more items take more passes over the documents.
BLOCK_BYTES = 1 << 20
#: Scores and term matches that a task holds at once.
CELLS = 1 << 22
#: Other bytes than letters, digits and parts of characters beyond ASCII separate terms.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_NO_ID = np.iinfo(np.int64).max
COUNTS = "doc_id long, size long, terms array<int>, counts array<int>"
FOUND = "item int, doc_id long, score long"


def spaced(text: bytes | None) -> str:
    """A text as its terms between single or more spaces, one character per byte."""
    return f" {(text or b'').translate(_SPACED).decode('latin-1')} "


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, size, terms, counts)``: a document's number of terms, and how often it holds which of ``terms``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ahocorasick import Automaton

        automaton = Automaton()
        for number, term in enumerate(terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        for batch in batches:
            sizes, seen, ends = [], [], [0]
            for text in batch["text"].cast(pa.binary()):
                text = spaced(text.as_py())
                sizes.append(len(text.split()))
                numbers, counts = np.unique(np.fromiter((n for _, n in automaton.iter(text)), np.int32), return_counts=True)
                seen.append((numbers, counts.astype(np.int32)))
                ends.append(ends[-1] + len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(column)) for column in zip(*seen)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "size", "terms", "counts"])

    if not terms:
        return docs.sparkSession.createDataFrame([], COUNTS)
    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int) -> None:
        self.k = k
        self.least = np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)  # item, score below zero, document

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item."""
        doc, item = np.nonzero(scores >= self.least)
        self.rows = np.concatenate([self.rows, [item, -scores[doc, item], ids[doc]]], axis=1)
        if self.rows.shape[1] > CELLS // 8:
            self.trim()

    def trim(self) -> None:
        rows = self.rows[:, np.lexsort(self.rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = -last[1]


def best_documents(counts: DataFrame, weights: np.ndarray, holders: list[list[int]], items: int, docs: int, size: int,
                   k: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task for each item.

    ``weights`` and ``holders``, the items with it, belong to the terms;
    ``docs`` and ``size`` are the documents with terms and all their terms.
    """
    fanout = np.array([len(h) for h in holders])
    first = np.cumsum(fanout) - fanout
    held_by = np.concatenate(holders).astype(np.int64)
    rows = max(1, CELLS // len(held_by))  # every item has at least one term

    def score(batch: pa.RecordBatch) -> np.ndarray:
        terms, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        doc = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
        length = 50 + 50 * batch["size"].to_numpy() * docs // size
        gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
        times = fanout[terms]
        each = np.repeat(np.arange(len(terms)), times)
        item = held_by[np.arange(len(each)) + np.repeat(first[terms] - np.cumsum(times) + times, times)]
        scores = np.zeros(batch.num_rows * items, np.int64)
        np.add.at(scores, doc[each] * items + item, gain[each])
        return scores.reshape(-1, items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(items, k)
        for batch in batches:
            for part in (batch.slice(start, rows) for start in range(0, batch.num_rows, rows)):
                best.add(score(part), part["doc_id"].fill_null(_NO_ID).to_numpy())
        best.trim()
        item, below, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(-below)],
                                         ["item", "doc_id", "score"])

    return counts.mapInArrow(search, FOUND)


def _search_block(docs: DataFrame, items: dict[int | None, set[str]], k: int) -> DataFrame:
    spark = docs.sparkSession
    ids = [item for item, terms in items.items() if terms]
    terms = sorted(set().union(*items.values()))
    number = {term: n for n, term in enumerate(terms)}
    holders: list[list[int]] = [[] for _ in terms]
    for n, item in enumerate(ids):
        for term in items[item]:
            holders[number[term]].append(n)
    counts = count_terms(docs, terms).checkpoint()
    n_docs, size = counts.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not size:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per search term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    found = best_documents(counts, weights, holders, len(ids), n_docs, size, k)
    names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A rare term counts more than a common one, repeats count ever less, and long
    documents need more of them.  All scores are whole numbers, so they do not
    depend on the order of additions.
    """
    items = items.select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = []
    for block in range(blocks):
        terms: dict[int | None, set[str]] = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, set()).update(spaced((text or "").encode()).split(" "))
            terms[item].discard("")
        found.append(_search_block(docs, terms, k))
    found = reduce(DataFrame.unionAll, found).withColumn("_share", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    for group in (["item_id", "_share"], ["item_id"]):  # many tasks' best documents first meet in shares
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
