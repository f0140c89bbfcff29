"""Packing tokenised documents into training windows of equal capacity.

Karmarkar-Karp multiway differencing decides which pieces share a window: every
piece starts as a partition with one filled window; the two partitions with the
largest imbalance are merged, the fullest windows of one meeting the emptiest of
the other, until one near-equal partition is left.  Its window count rises with
the tokens: there are never fewer windows than the capacity demands, and what a
window still exceeds is cut off and moves to windows with room.

Each Spark task packs the documents it reads, a bounded block of windows at a
time, so token ids are not shuffled and a task's memory does not grow with its
input.

Defined cases: a NULL or empty text is a document of the end id alone; documents
longer than a window fill whole windows first; repeated rows are packed each;
an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from assayframe.llm.tokens import WordTokenizer

SCHEMA = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
          "sequence_id long, offset long, ids_crc32 long")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.list_(pa.int32())), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids_crc32", pa.int64())])
#: Documents that a task tokenises at once.
_ROWS = 1000
_TOKENIZERS: dict[str, WordTokenizer] = {}


class Piece(NamedTuple):
    """A run of one document's ids: ``ids`` are the ``start``-th onwards of ``total``."""

    doc_id: int
    start: int
    ids: np.ndarray
    total: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def difference(sizes: Sequence[int], windows: int) -> np.ndarray:
    """The window of each size, by multiway differencing into ``windows`` near-equal sums."""
    heap = []
    merges: list[tuple[int, int, np.ndarray]] = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums))  # sums ascend; the imbalance is the last less the first
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        merged = len(sizes) + len(merges)
        merges.append((left, right, order))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), merged, sums))
    places = {heap[0][1]: np.arange(windows, dtype=np.int32)} if heap else {}
    for merged in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        left, right, order = merges[merged - len(sizes)]
        place = np.empty(windows, np.int32)
        place[order] = places.pop(merged)  # where each unsorted window of the merge ended
        places[left], places[right] = place, place[::-1]
    return np.array([places[item][-1] for item in range(len(sizes))], np.int32)


def fill_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pieces in near-equal windows, none above ``capacity``."""
    total = sum(len(p.ids) for p in pieces)
    count = -(-total // capacity)
    windows: list[list[Piece]] = [[] for _ in range(count)]
    for piece, window in zip(pieces, difference([len(p.ids) for p in pieces], count), strict=True):
        windows[window].append(piece)
    room = [capacity - sum(len(p.ids) for p in w) for w in windows]
    excess: list[Piece] = []
    for number, window in enumerate(windows):
        while room[number] < 0:
            piece = window.pop()
            keep = max(0, len(piece.ids) + room[number])
            head, tail = piece.cut(keep)
            room[number] += len(tail.ids)
            excess.append(tail)
            if keep:
                window.append(head)
    open_windows = [n for n, r in enumerate(room) if r > 0]
    while excess:
        number = open_windows[-1]
        head, tail = excess.pop().cut(room[number])
        windows[number].append(head)
        room[number] -= len(head.ids)
        if not room[number]:
            open_windows.pop()
        if len(tail.ids):
            excess.append(tail)
    return windows


def pack_pieces(pieces: Iterable[Piece], capacity: int, block: int) -> Iterator[list[Piece]]:
    """Windows of a stream of whole documents, differencing ``block`` windows at a time."""
    waiting: list[Piece] = []
    tokens = 0
    for piece in pieces:
        while len(piece.ids) >= capacity:
            full, piece = piece.cut(capacity)
            yield [full]
        if not len(piece.ids):
            continue
        waiting.append(piece)
        tokens += len(piece.ids)
        if tokens >= block * capacity:
            last, rest = waiting.pop().cut(len(piece.ids) - (tokens - block * capacity))
            yield from fill_windows([*waiting, last], capacity)
            waiting = [rest] if len(rest.ids) else []
            tokens = len(rest.ids)
    if waiting:
        yield from fill_windows(waiting, capacity)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   block: int = 256) -> DataFrame:
    """One row per piece: its ids, its place in its document and in its sequence.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers, by
    which copies of a sequence can be verified.

    ``tokenizer_file`` is read here and sent to the tasks.  ``end_id`` closes
    every document.  Sequence ids are unique, not consecutive.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pieces(batches: Iterable[pa.RecordBatch], tokenizer: WordTokenizer) -> Iterator[Piece]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for rows in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                encoded = tokenizer.encode(rows["text"])
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoded, strict=True):
                    ids = np.frombuffer(ids + end, "<i4")
                    yield Piece(doc_id, 0, ids, len(ids))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[definition] = WordTokenizer(definition)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple[Piece, int, int]] = []
        for window in pack_pieces(pieces(batches, _TOKENIZERS[definition]), capacity, block):
            offset = 0
            for piece in window:
                rows.append((piece, sequence, offset))
                offset += len(piece.ids)
            sequence += 1
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple[Piece, int, int]]) -> pa.RecordBatch:
    lengths = np.array([len(p.ids) for p, _, _ in rows], np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([p.ids for p, _, _ in rows]).astype(np.int32)))
    return pa.RecordBatch.from_arrays(
        [pa.array([p.doc_id for p, _, _ in rows], pa.int64()), pa.array([p.start for p, _, _ in rows], pa.int64()),
         pa.array(lengths), ids, pa.array([p.total for p, _, _ in rows], pa.int64()),
         pa.array([s for _, s, _ in rows], pa.int64()), pa.array([o for _, _, o in rows], pa.int64()),
         pa.array([zlib.crc32(p.ids.astype("<i4", copy=False)) for p, _, _ in rows], pa.int64())], schema=_ARROW)
