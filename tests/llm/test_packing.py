import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayframe.llm.packing import Piece, difference, fill_windows, pack_documents
from tests.llm.tables import documents, tokenizer

TEXTS = ["", None, "One word", "L'été à Straße! 42 don't <|endoftext|>", "the cat sat on the mat. " * 900, "again", "again"]


@pytest.mark.parametrize("capacity", [16, 2048])
def test_every_id_lies_in_one_piece_and_sequences_are_gapless(spark, capacity):
    docs = documents(spark, [(n, t) for n, t in enumerate(TEXTS)])
    rows = pack_documents(docs, tokenizer(), capacity, block=4).collect()
    plain = Tokenizer.from_file(tokenizer())
    plain.encode_special_tokens = True
    for n, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == n), key=lambda r: r["start"])
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [i for r in pieces for i in r["ids"]] == want
        assert [r["start"] for r in pieces] == np.cumsum([0, *[r["length"] for r in pieces]])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(want)}
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= capacity


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), tokenizer()).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 99), min_size=1, max_size=60), st.integers(100, 130))
def test_windows_keep_all_ids_and_are_as_few_as_possible(sizes, capacity):
    pieces = [Piece(n, 0, np.arange(size, dtype=np.int32), size) for n, size in enumerate(sizes)]
    windows = fill_windows(pieces, capacity)
    assert len(windows) == -(-sum(sizes) // capacity)
    assert all(0 < sum(len(p.ids) for p in w) <= capacity for w in windows)
    found = sorted((p.doc_id, p.start + i) for w in windows for p in w for i in range(len(p.ids)))
    assert found == [(n, i) for n, size in enumerate(sizes) for i in range(size)]


def test_differencing_balances_windows():
    sizes = np.random.default_rng(0).integers(1, 500, 400)
    sums = np.bincount(difference(sizes, 10), sizes, 10)
    assert sums.max() - sums.min() <= 5
