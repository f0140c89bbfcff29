"""Lexical search against scores computed document by document."""

import math
import random
import re
from collections import Counter

from assayframe.llm import lexical_search
from tests.llm.tables import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").encode().lower().decode())


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, size = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    found = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in terms_of(text)}
        scores = []
        for doc_id, c in counted:
            length = 100 - 50 + (50 * c.total() * n_docs) // size
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t in terms & c.keys())
            scores += [(-score, doc_id)] if score > 0 else []
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(2)
    words = ["The", "the", "été", "ÉTÉ", "river", "x1", "a", "b", " ", " ", "K", "ab", "İ", *(f"w{n}" for n in range(60))]

    def text(longest: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "_", "\x00", "--"]) for _ in range(rng.randint(0, longest)))

    docs = [(n, text(40)) for n in range(600)] + [(700, None), (701, ""), (702, "...")] + [(800 + n, "the river") for n in range(9)]
    docs += [(900, "river " * 100_000)]
    items = [(n, text(12)) for n in range(20)] + [(30, None), (31, "--"), (32, "unheard"), (1, "river w1"), (33, "river")]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 7)
    assert [tuple(r) for r in lexical_search.search(documents(spark, docs).repartition(5), table, 7).sort("item_id", "rank").collect()] == expected
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)  # several automata
    monkeypatch.setattr(lexical_search, "CELLS", 900)  # few documents at a time
    assert [tuple(r) for r in lexical_search.search(documents(spark, docs), table, 7).sort("item_id", "rank").collect()] == expected


def test_nulls_repeats_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "river"), (None, "town")], "item_id long, text string")
    docs = documents(spark, [(5, "river"), (5, "river"), (None, "river"), (2, "river town"), (3, "boat"), (4, "boat")])
    found = lexical_search.search(docs, items).collect()
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["item_id"] == 1] == [5, 5, None, 2]
    assert [r["doc_id"] for r in found if r["item_id"] is None] == [2]
    assert lexical_search.search(documents(spark, []), items).isEmpty()
    assert lexical_search.search(docs, items.limit(0)).isEmpty()
