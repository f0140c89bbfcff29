"""Near-duplicate documents by min-max hashing of word shingles.

Each hash permutation of a document's shingles gives two signature values, its
minimum and its maximum, so half the permutations fill a signature.  Documents
that agree in all values of a band share a bucket, and links are confirmed by
the Jaccard similarity of the full shingle sets.

Documents with equal sets form a class that takes part once.  In a bucket, every
class is compared with a few pivots, which joins most near copies; only classes
that are still apart are then compared with each other, in blocks of bounded
size that return joining links instead of all pairs.

Defined cases: a text with fewer words than a shingle has its whole word sequence
as its only shingle; a NULL text or one without words has none and links with
nothing; rows that share an id are one document; rows with NULL ids are kept
unless a document with an id has the same set; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm.components import connected_components
from assayframe.llm.words import combine, hashed, split_words

PERMUTATIONS = 40
BAND_VALUES = 4
BLOCK = 512
_ROWS = 500


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    split = [split_words(t) for t in texts]
    flat = hashed([w for words in split for w in words])
    ends = np.cumsum([len(words) for words in split])
    sets = []
    for end, words in zip(ends, split, strict=True):
        hashes = flat[end - len(words):end]
        size = min(width, len(hashes))
        grams = hashes[:len(hashes) - size + 1] if size else hashes
        for place in range(1, size):
            grams = combine(grams, hashes[place:len(hashes) - size + 1 + place])
        sets.append(np.unique(grams))
    return sets


def signature(grams: np.ndarray, scale: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Minimum and maximum under each permutation ``scale * x + shift``, side by side."""
    x = (grams >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(len(scale), 0xFFFFFFFF, np.uint32), np.zeros(len(scale), np.uint32)
    for at in range(0, len(x), 1024):
        permuted = x[at:at + 1024, None] * scale + shift
        np.minimum(low, permuted.min(0), out=low)
        np.maximum(high, permuted.max(0), out=high)
    return np.stack([low, high], 1).ravel()


def buckets(signatures: np.ndarray, band_values: int) -> np.ndarray:
    """One 64-bit bucket per band of each signature row."""
    bands = signatures.astype(np.uint64).reshape(len(signatures), -1, band_values)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for value in range(band_values):
        keys = combine(keys, bands[:, :, value])
    return keys.view(np.int64)


def sketch(docs: DataFrame, width: int, permutations: int, band_values: int, seed: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, buckets)``; equal sets have equal keys."""
    rng = np.random.default_rng(seed)
    scale = rng.integers(0, 2**31, permutations, np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, permutations, np.uint32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            sets = shingle_sets(rows["text"].to_pylist(), width)
            keys = buckets(np.array([signature(s, scale, shift) for s in sets]), band_values)
            ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                ["doc_id", "n_shingles", "set_key", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


def sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``(id, grams)``: the full shingle sets of the documents in ``ids(id)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
            sets = shingle_sets(rows["text"].to_pylist(), width)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))],
                ["id", "grams"])

    wanted = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return wanted.mapInArrow(run, "id long, grams array<long>").dropDuplicates(["id"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose sets have at least ``percent`` per cent in common."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("_b")), "b"))
    common, total = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    return both.filter(common * 100 >= (total - common) * percent).select("a", "b")


def joining_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between classes of one block that belong to different components.

    Classes outside the block's largest component are compared with all others;
    of several links into one component the first is returned.
    """
    ids, components = block["id"].to_numpy(), block["component"].to_numpy()
    sizes = block["grams"].map(len).to_numpy()
    grams, owner = np.concatenate(block["grams"].to_list()), np.repeat(np.arange(len(block)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    names, counts = np.unique(components, return_counts=True)
    links = []
    for row in np.flatnonzero(components != names[counts.argmax()]):
        own = block["grams"].iat[row]
        first, last = np.searchsorted(grams, own, "left"), np.searchsorted(grams, own, "right")
        spans = last - first
        hits = np.repeat(first - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(owner[hits], minlength=len(ids))
        linked = (common * 100 >= (sizes + sizes[row] - common) * percent) & (components != components[row])
        _, firsts = np.unique(components[linked], return_index=True)
        links += [(ids[row], other) for other in ids[linked][firsts]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, width: int = 2, percent: int = 80, permutations: int = PERMUTATIONS,
                    band_values: int = BAND_VALUES, block: int = BLOCK, seed: int = 3) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable by links; that document is kept.
    With the default bands a pair at exactly 80% similarity is missed with a
    probability below 0.00003.
    """
    sketches = sketch(docs, width, permutations, band_values, seed).checkpoint()
    classes = (sketches.filter("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n"),
                    F.any_value("buckets").alias("buckets")))
    members = classes.select("id", "n", F.explode("buckets").alias("bucket"))
    by_chance = F.struct(F.xxhash64("id").alias("h"), "id", "n")
    pivots = (members.groupBy("bucket")
              .agg(F.count("*").alias("members"),
                   F.array_distinct(F.array(F.min(F.struct(F.lit(0).cast("long").alias("h"), "id", "n")),
                                            F.min(by_chance), F.max(by_chance))).alias("pivots"))
              .filter("members > 1"))
    crowded = members.join(pivots, "bucket").checkpoint()
    pairs = (crowded.select("id", "n", F.explode("pivots").alias("p"))
             .filter((F.col("id") != F.col("p.id")) & (F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * percent))
             .select(F.greatest("id", "p.id").alias("a"), F.least("id", "p.id").alias("b")).distinct())
    sets = sets_of(docs, crowded.select("id").distinct(), width).checkpoint()
    links = confirmed(pairs, sets, percent)
    components = connected_components(links)

    # classes that are no pivot of their bucket and lie in different components have not met yet
    rest = (crowded.filter(~F.exists("pivots", lambda p: p["id"] == F.col("id")))
            .join(components, "id", "left").withColumn("component", F.coalesce("component", "id")))
    apart = (rest.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .filter("_low < _high").select("bucket"))
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    unmet = (rest.join(apart, "bucket").withColumn("_blocks", blocks).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .filter("_blocks = 1 or _own <> _other")
             .select("bucket", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                     "id", "component").join(sets, "id"))
    late = unmet.groupBy("bucket", "low", "high").applyInPandas(
        lambda rows: joining_links(rows, percent), "a long, b long").distinct().checkpoint()
    if not late.isEmpty():
        components = connected_components(late.unionByName(
            components.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    of_set = (classes.select("set_key", "id").join(components, "id", "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The kept documents with all their columns, one row per id.

    Texts are read again and filtered by the ids to drop; only rows of repeated
    ids are shuffled.
    """
    by_id = (near_duplicates(docs, **settings).groupBy("doc_id")
             .agg(F.any_value("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).checkpoint())
    single = docs.join(by_id.filter("not kept or repeated").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(by_id.filter("kept and repeated").select("doc_id"), "doc_id", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id"])).select(*docs.columns)
