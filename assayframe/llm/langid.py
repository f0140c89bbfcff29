"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram binds its three letter
vectors, each rotated by its place, into one vector by element-wise product; a
text bundles the vectors of its trigrams into a sum.  A language's prototype is
the bundle of its training texts, and a text belongs to the language whose
prototype has the largest cosine with the text's own bundle.

Bundling is linear, so a prototype is built from the language's trigram counts;
only distinct trigrams per language are shuffled.

Defined cases: a NULL text and a text without letters get ``und`` with score 0;
training rows with NULL text or language teach nothing; ties go to the language
first in code-point order; with no training rows every text is ``und``; repeated
rows are predicted each; other columns are ignored.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 1024
#: Letters are folded into this many symbols; symbol 0 is the gap between words.
SYMBOLS = 512


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = 5) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))


@functools.cache
def letter_symbols() -> np.ndarray:
    """The symbol of every code point; 0 for all but letters."""
    known = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
    return np.where(known, np.arange(len(known)) % (SYMBOLS - 1) + 1, 0)


class TrigramBundles:
    """Bundles texts into hyperdimensional profiles."""

    def __init__(self, dimensions: int, seed: int) -> None:
        letters = letter_vectors(dimensions, seed)
        self.places = np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters
        self.symbols = letter_symbols()

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of the lower-cased letters, words set apart by one gap, and their counts."""
        codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self.symbols[codes]
        codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]
        if len(codes) < 2:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        codes = np.append(0, codes)
        return np.unique((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], return_counts=True)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """One vector per trigram: the product of its letters' vectors, rotated by place."""
        first, second, third = self.places
        return first[trigrams // SYMBOLS**2] * second[trigrams // SYMBOLS % SYMBOLS] * third[trigrams % SYMBOLS]

    def bundle(self, texts: list[str]) -> np.ndarray:
        """One profile per text, the sum of its trigrams' vectors; zero without letters."""
        counted = [self.counts(t) for t in texts]
        distinct = np.unique(np.concatenate([g for g, _ in counted]))
        vectors = self.bind(distinct).astype(np.float32)
        profiles = np.zeros((len(texts), vectors.shape[1]), np.float32)
        for profile, (grams, counts) in zip(profiles, counted, strict=True):
            if len(grams):
                profile[:] = counts.astype(np.float32) @ vectors[np.searchsorted(distinct, grams)]
        return profiles


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS, seed: int = 5) -> dict[str, np.ndarray]:
    """A profile per value of ``lang``, bundled from all its texts.

    Each task sends one partial sum per language; the driver gets one number per
    language and dimension.
    """
    def bundle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundles, sums = TrigramBundles(dimensions, seed), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), 256):
                    # one long text: words of different documents are apart by a gap
                    profile = bundles.bundle([" ".join(texts.iloc[at:at + 256])])[0].astype(np.float64)
                    sums[lang] = sums.get(lang, 0) + profile
        for lang, profile in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(dimensions), "x": profile})

    rows = (docs.select("lang", "text").dropna().mapInPandas(bundle, "lang string, dimension int, x double")
            .groupBy("lang", "dimension").agg(F.sum("x").alias("x")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for row in rows:
        prototypes.setdefault(row["lang"], np.zeros(dimensions))[row["dimension"]] = row["x"]
    return dict(sorted(prototypes.items()))


def language_of(text: Column, prototypes: dict[str, np.ndarray], dimensions: int = DIMENSIONS, seed: int = 5) -> Column:
    """``struct<lang_pred, score>``: the best language and its cosine, cut to 0..1."""
    names = np.array([*prototypes, UNKNOWN], object)
    known = np.array([p / (np.linalg.norm(p) or 1.0) for p in prototypes.values()]).reshape(-1, dimensions)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bundles = TrigramBundles(dimensions, seed)
        for texts in parts:
            found = []
            for at in range(0, len(texts), 256):
                profiles = bundles.bundle([t or "" for t in texts.iloc[at:at + 256]])
                norms = np.linalg.norm(profiles, axis=1)
                cosines = np.full((len(profiles), len(names)), -np.inf)
                cosines[:, -1] = np.where(norms > 0, -2.0, 2.0)  # no letters: the last name wins
                cosines[:, :-1] = profiles @ known.T / np.maximum(norms, 1e-9)[:, None]
                best = cosines.argmax(1)
                score = np.where(best == len(names) - 1, 0.0, np.clip(cosines.max(1), 0.0, 1.0))
                found.append(pd.DataFrame({"lang_pred": names[best], "score": score}))
            yield pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})

    return predict(text)


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, language_of(docs["text"], prototypes).alias("_language")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "_language.*")


def _letters(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[^\p{L}]+", " "))


def learn_repeats(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> dict[str, float]:
    """The chance that two trigrams of a language are equal, from all texts that ``prototypes`` was learned from."""
    sizes = (docs.filter(F.col("lang").isin(list(prototypes))).groupBy("lang")
             .agg(F.sum(F.length(_letters(F.col("text")))).alias("n")).collect())
    return {r["lang"]: float(np.mean(prototypes[r["lang"]] ** 2) / r["n"] ** 2) for r in sizes if r["n"]}


def in_known_language(text: Column, language: Column, repeats: dict[str, float], share: float = 0.25) -> Column:
    """Whether ``language``, found by :func:`language_of`, is the text's language and not just the nearest one.

    ``n`` trigrams drawn from a language whose trigrams repeat with chance ``r`` have an
    expected score of about ``sqrt(n * r / (1 + (n - 1) * r))``.  A text of any length
    must reach ``share`` of that.  Of ordinary texts with eight or more letters fewer
    than 1% fail; texts of a few foreign letters can pass by chance.
    """
    repeat = F.coalesce(*[F.when(language["lang_pred"] == lang, F.lit(r)) for lang, r in repeats.items()],
                        F.lit(None).cast("double"))
    n = F.length(_letters(text))
    return F.coalesce(language["score"] >= share * F.sqrt(n * repeat / (1 + (n - 1) * repeat)), F.lit(False))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id, written as text, falls into one of ``folds`` folds."""
    return F.crc32(doc_id.cast("string")) % folds == fold
