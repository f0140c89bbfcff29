"""Words of whole texts as 64-bit hashes, for statistics over large corpora."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; NULL has none."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hashed(words: Sequence[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of ordered pairs of hashes."""
    mixed = first * _MIX
    mixed ^= mixed >> _HALF
    mixed = (mixed + second) * _MIX
    return mixed ^ (mixed >> _HALF)
