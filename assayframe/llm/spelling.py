"""Grouping the spelling variants of all words of a corpus.

Two words are near if one inserted, deleted or replaced character makes one of
the other.  All rotations of every word, closed by a mark for its end, are
sorted.  A replaced character comes last in one rotation of either word, so both
begin alike up to it.  An inserted one comes last too, and what stands before it
is a rotation of the shorter word.  So near words lie side by side under a common
beginning, and one scan over the sorted beginnings meets them all.

A beginning is shared by at most as many words as there are letters, and one
more, so no group is large, whatever the corpus.  Words never meet in pairs: from
each group a word learns how many are near it and which of them is most frequent.
Beginnings too long to be written out are replaced by a checksum of 127 bits, so
long runs of letters take no more rows and bytes than their letters.

Defined cases: NULL and empty texts have no words; of equally frequent words the
first in code-point order counts; repeated rows count each; an empty table has no
words; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the end of a word; no word holds it.
END = "$"
#: Characters of a beginning that is written out.
WRITTEN = 48
#: Different words that a task counts before it passes them on.
COUNTED = 200_000
#: Checksums of beginnings are polynomials in this base modulo a prime.
_BASE, _PRIME = 0x5DEECE66D1CE4E5B9, (1 << 127) - 1
#: What stands behind a beginning: nothing, the first of equal characters in a row, or another character.
WHOLE, FIRST, OTHER = 0, 1, 2


def count_words(docs: DataFrame, least: int, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """``(word, n)``: runs of at least ``least`` letters in ``text``, A-Z in lower case, with their number."""
    words = re.compile(f"[{letters}]{{{least},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                if text.is_valid:
                    counts.update(words.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def part_names(text: str) -> Callable[[int, int], str]:
    """A function that names any part of ``text`` by its content: short parts by themselves, long ones by checksum."""
    if len(text) <= WRITTEN:
        return lambda start, end: text[start:end]
    sums = list(accumulate(map(ord, text), lambda total, c: (total * _BASE + c) % _PRIME, initial=0))
    powers = list(accumulate(range(len(text)), lambda power, _: power * _BASE % _PRIME, initial=1))

    def name(start: int, end: int) -> str:
        if end - start <= WRITTEN:
            return text[start:end]
        return f"{(sums[end] - sums[start] * powers[end - start]) % _PRIME:x}"

    return name


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Beginnings of a word's rotations, whole ones and those without their last character, with what is left out."""
    size = len(word) + 1
    name = part_names((word + END) * 2)
    for start in range(size):
        yield name(start, start + size), WHOLE
    for left_out in range(size - 1):
        first = not left_out or word[left_out] != word[left_out - 1]
        yield name(left_out + 1, left_out + size), FIRST if first else OTHER


def _rotated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for word, word_id, n in zip(*(batch[c].to_pylist() for c in ("word", "id", "n"))):
            for beginning, left_out in rotations(word):
                rows.append((beginning, left_out, word_id, n))
                if len(rows) >= 50_000:
                    yield _as_batch(rows)
                    rows = []
        if rows:
            yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    beginnings, left_out, ids, n = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(beginnings), pa.array(left_out, pa.int8()), pa.array(ids), pa.array(n)],
                                      ["beginning", "left_out", "id", "n"])


def meet(group: np.ndarray, left_out: np.ndarray, ids: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What words of common beginnings learn: rows of id, near words, the most frequent one's n and its id.

    ``group`` numbers the beginnings from 0 in ascending order.
    """
    order = np.lexsort((ids, -n, group))
    group, left_out, ids, n = group[order], left_out[order], ids[order], n[order]
    groups = group[-1] + 1

    def best_two(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per group, the number of its ``members`` and the places of the first two, if there are so many."""
        size = np.bincount(group[members], minlength=groups)
        start = np.cumsum(size) - size
        padded = np.append(members, [0, 0])
        return size, padded[start], padded[start + 1]

    replaced = np.flatnonzero(left_out != WHOLE)
    size, best, second = best_two(replaced)
    replaced = replaced[size[group[replaced]] > 1]
    other = np.where(best[group[replaced]] == replaced, second[group[replaced]], best[group[replaced]])
    found = [(ids[replaced], size[group[replaced]] - 1, n[other], ids[other])]

    longer = np.flatnonzero(left_out == FIRST)
    size, best, _ = best_two(longer)
    shorter = np.flatnonzero(left_out == WHOLE)  # one at most in a group
    shorter = shorter[size[group[shorter]] > 0]
    other = best[group[shorter]]
    found.append((ids[shorter], size[group[shorter]], n[other], ids[other]))
    whole = np.full(groups, -1)
    whole[group[shorter]] = shorter
    longer = longer[whole[group[longer]] >= 0]
    other = whole[group[longer]]
    found.append((ids[longer], np.ones(len(longer), np.int64), n[other], ids[other]))
    return np.concatenate([np.array(rows, np.int64) for rows in found], axis=1)


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows cut where a beginning ends."""
    waiting = None
    for batch in batches:
        if batch.num_rows:
            rows = batch if waiting is None else pa.concat_batches([waiting, batch])
            last = pc.index(rows["beginning"], rows["beginning"][-1]).as_py()
            yield rows.slice(0, last)
            waiting = rows.slice(last)
    if waiting is not None:
        yield waiting


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_groups(batches):
        codes = rows["beginning"].dictionary_encode().indices.to_numpy()  # in order of appearance, which is sorted
        shared = np.flatnonzero(np.bincount(codes)[codes] > 1) if len(codes) else codes
        if len(shared):
            learned = meet(codes[shared], *(rows[c].to_numpy()[shared] for c in ("left_out", "id", "n")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in learned], ["id", "n_near", "near_n", "near_id"])


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, near_n, near_id)`` of every word of ``(id, word, n)`` that has near words.

    ``near_id`` is the most frequent of them, the smallest id of equally frequent ones.
    """
    rotated = words.select("word", "id", "n").mapInArrow(_rotated, "beginning string, left_out byte, id long, n long")
    met = (rotated.repartition("beginning").sortWithinPartitions("beginning")
           .mapInArrow(_scanned, "id long, n_near long, near_n long, near_id long"))
    best = F.max(F.struct(F.col("near_n"), (-F.col("near_id")).alias("less")))
    return (met.groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("_best"))
            .select("id", "n_near", F.col("_best")["near_n"].alias("near_n"), (-F.col("_best")["less"]).alias("near_id")))


def spelling_variants(docs: DataFrame, least: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, n, form, root, n_near, form_n)``: every frequent enough word and the word it is a variant of.

    Words have at least ``least`` letters and ``occurrences``.  ``form`` is the
    most frequent near word, if it occurs ``ratio`` times as often; ``root`` is the
    end of the chain of forms, the word itself if it has none.
    """
    words = (count_words(docs, least).filter(F.col("n") >= occurrences)
             .orderBy("word").withColumn("id", F.monotonically_increasing_id()).checkpoint())  # ids in order of the words
    near = near_words(words).withColumnRenamed("id", "_of")
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.struct(F.col("near_id").alias("id"), F.col("near_n").alias("n")))
    linked = words.join(near, words["id"] == near["_of"], "left").select("id", "word", "n", "n_near", form.alias("_form")).checkpoint()

    roots = linked.filter(F.col("_form").isNotNull()).select(F.col("id").alias("_of"), F.col("_form")["id"].alias("_root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):  # each form is ratio times as frequent as the one before
        further = roots.select(F.col("_of").alias("_root"), F.col("_root").alias("_next"))
        roots = roots.join(further, "_root", "left").select("_of", F.coalesce("_next", "_root").alias("_root")).checkpoint()

    def named(name: str) -> DataFrame:
        return words.select(F.col("id").alias(f"_{name}_id"), F.col("word").alias(name))

    return (linked.join(roots, F.col("id") == F.col("_of"), "left")
            .join(named("form"), F.col("_form")["id"] == F.col("_form_id"), "left")
            .join(named("root"), F.col("_root") == F.col("_root_id"), "left")
            .select("word", "n", "form", F.coalesce("root", "word").alias("root"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.col("_form")["n"].alias("form_n")))
