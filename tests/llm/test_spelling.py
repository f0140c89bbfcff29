"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from assayframe.llm import spelling
from tests.llm.tables import documents


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], least: int, occurrences: int, ratio: int) -> set[tuple]:
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least and n >= occurrences}
    others = {w: sorted((-counts[v], v) for v in counts if near(v, w)) for w in counts}
    forms = {w: o[0][1] if o and -o[0][0] >= ratio * counts[w] else None for w, o in others.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, n, forms[w], root(w), len(others[w]), counts.get(forms[w])) for w, n in counts.items()}


def found(docs, *settings) -> list[tuple]:
    return [tuple(r) for r in spelling.spelling_variants(docs, *settings).collect()]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉ", k=rng.randint(2, 7))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "Aaaaa", "éaaaa", "aaaaé"]
    weights = [3 ** rng.randint(0, 7) for _ in words]
    texts = [rng.choice([" ", "1", "\n", "-", "Ā"]).join(rng.choices(words, weights, k=100)) for _ in range(80)]
    texts += [None, "", "ab", texts[0], texts[0]]
    docs = documents(spark, list(enumerate(texts)))
    for settings in ((3, 2, 3), (1, 1, 2), (5, 3, 10)):
        expected = plain_variants(texts, *settings)
        rows = found(docs, *settings)
        assert len(rows) == len(expected) and set(rows) == expected
        assert any(r[3] not in (r[0], r[2]) for r in rows) or settings[0] == 5  # chains of forms


def test_long_runs_of_letters(spark):
    rng = random.Random(6)
    words = []
    for size in (spelling.WRITTEN - 1, spelling.WRITTEN, 2000):
        word = "".join(rng.choices("ab", k=size))
        words += [word, word[:9] + "c" + word[9:], word[:20] + "c" + word[21:], word[1:], word[:-1], word + "c", "b" + word[::-1]]
    texts = [" ".join(w for n, w in enumerate(words) for _ in range(1 + 3 ** (n % 4)))] + ["x" * 100_000] * 2
    assert set(found(documents(spark, list(enumerate(texts))), 7, 2, 3)) == plain_variants(texts, 7, 2, 3)


def test_tables_without_words(spark):
    assert found(documents(spark, [])) == found(documents(spark, [(1, None), (2, "short words only")])) == []
