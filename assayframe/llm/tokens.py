"""Fast whole-text tokenisation inside Spark tasks.

Subword tokenisers that drop white space encode each word on its own, so a text's
ids are its words' ids in a row.  Distinct words are encoded once per Python
worker and remembered; the ids of a batch of texts are then taken from theirs in
one go.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words, and as many letter runs, that a worker remembers at most; forgetting changes no result.
REMEMBERED = 500_000
_RUNS = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict(zip([*_PRINTABLE, *(b for b in range(256) if b not in _PRINTABLE)],
                       [*_PRINTABLE, *range(256, 324)], strict=True))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _trimmed(memory: dict) -> dict:
    """Words learned first are the common ones and stay."""
    return dict(islice(memory.items(), REMEMBERED // 2)) if len(memory) > REMEMBERED else memory


class WordTokenizer:
    """Texts to little-endian 32-bit ids for a byte-level, lower-casing tokeniser that splits at white space.

    ``definition`` is the tokeniser's JSON text, so tasks need no file.  Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words.

        In a normalised word without apostrophe the tokeniser always splits
        between letters and other characters, so runs are remembered too: most
        new words are known letters with other punctuation.  Letters go straight
        to the merge model.
        """
        plain, whole = {}, []
        for word in words:
            if "'" not in word and (word.isascii() or word == word.lower() == unicodedata.normalize("NFC", word)):
                plain[word] = _RUNS.findall(word)
            else:
                whole.append((word, word))
        self.runs = _trimmed(self.runs)
        new = set().union(*plain.values()) - self.runs.keys()
        merge, others = self.tokenizer.model.tokenize, []
        for run in new:
            if run.isalpha():
                as_bytes = run if run.isascii() else run.encode().decode("latin-1").translate(_BYTE_CHARS)
                self.runs[run] = _packed([t.id for t in merge(as_bytes)])
            else:
                others.append((run, run))
        self.runs.update(self._whole(others))
        runs = self.runs.__getitem__
        self.words.update((word, b"".join(map(runs, parts))) for word, parts in plain.items())
        self.words.update(self._whole(whole))

    def _whole(self, named: list[tuple]) -> Iterable[tuple]:
        encoded = self.tokenizer.encode_batch_fast([text for _, text in named], add_special_tokens=False)
        return ((name, _packed(e.ids)) for (name, _), e in zip(named, encoded, strict=True))

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """Ids of each text; NULL has none."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
        words = split.flatten().dictionary_encode()
        distinct, word = words.dictionary.to_pylist(), words.indices.to_numpy()
        self.words = _trimmed(self.words)
        self._learn([w for w in distinct if w not in self.words])
        known = [self.words[w] for w in distinct]
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.array([len(i) // 4 for i in known], np.int64)
        starts, lengths = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends = np.append(0, np.cumsum(lengths))
        ids = ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        edges = ends[split.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
