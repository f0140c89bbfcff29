import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assayframe.llm import ngram_lm
from tests.llm.tables import documents

TEXTS = ["a b a b a c", "A  b\ta", None, "", "b c\nd", "a b a c", "x y a b", "a b a b a c", "é z"] * 3


@pytest.mark.parametrize("block_chars", [20, 8_000_000])
def test_counts_and_base_scores_equal_plain_ones(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ngram_lm, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(ngram_lm, "SHARD_CHARS", 2 * block_chars)
    docs = documents(spark, list(enumerate(TEXTS)))
    rows = ngram_lm.score_documents(docs, F.col("doc_id") % 4 != 0, F.col("doc_id") % 4 == 1).collect()
    tokens = [[*(t or "").lower().split(), None] for t in TEXTS]
    counts = Counter(w for n, words in enumerate(tokens) if n % 4 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))


def test_scores_mix_pair_word_and_equal_shares(spark, monkeypatch):
    weights = np.tile([0.5, 0.3, 0.2], (ngram_lm.BUCKETS + 1, 1))
    monkeypatch.setattr(ngram_lm, "learn_weights", lambda cells, distinct: weights)
    texts = ["a b a", "b a c", "a b", "", "a unseen b", "c a"]
    rows = ngram_lm.score_documents(documents(spark, list(enumerate(texts))), F.col("doc_id") < 4, F.col("doc_id") == 0).collect()
    tokens = [[None, *t.split(), None] for t in texts]
    words = Counter(w for t in tokens[:4] for w in t[1:])
    pairs = Counter(p for t in tokens[:4] for p in pairwise(t))
    for r in rows:
        want = sum(math.log10(0.5 * pairs[v, w] / max(words[v], 1) + 0.3 * words[w] / words.total() + 0.2 / (len(words) + 1))
                   for v, w in pairwise(tokens[r["doc_id"]]))
        assert r["score"] == pytest.approx(want)


def test_weights_reach_the_maximum_of_the_likelihood():
    """Two thirds of the tokens are explained by pairs alone and one third by words alone."""
    cells = pd.DataFrame({"bucket": [3, 3], "n": [20_000, 10_000], "after": [20_000 * 0.5, 0.0], "alone": [0.0, 10_000 * 0.5]})
    weights = ngram_lm.learn_weights(cells, 10**9)
    assert weights[3] == pytest.approx([2 / 3, 1 / 3, 0], abs=1e-3)
    assert weights.sum(1) == pytest.approx(1) and weights[0, 0] == 0


def test_pairs_seen_in_training_score_higher(spark):
    learned = ["one two three four five six"] * 20 + ["two one four three six five"]
    docs = documents(spark, list(enumerate([*learned, "one two three four five six", "six three one five two four"])))
    rows = ngram_lm.score_documents(docs, F.col("doc_id") < len(learned), F.col("doc_id") % 3 == 0)
    score = {r["doc_id"]: (r["score"], r["base_score"]) for r in rows.collect()}
    same, mixed = score[len(learned)], score[len(learned) + 1]
    assert same[1] == pytest.approx(mixed[1]) and same[0] > mixed[0] and same[0] > same[1]


def test_without_training_or_documents(spark):
    assert ngram_lm.score_documents(documents(spark, []), F.lit(True), F.lit(True)).count() == 0
    row = ngram_lm.score_documents(documents(spark, [(1, "a b")]), F.lit(False), F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)


def test_rows_without_ids_are_scored(spark):
    docs = documents(spark, [(n, "a b c") for n in range(20)] + [(None, "a b"), (None, None)])
    found = ngram_lm.score_documents(docs, F.col("doc_id") % 7 != 2, F.col("doc_id") % 7 == 3).collect()
    assert sorted(r["n_tokens"] for r in found if r["doc_id"] is None) == [1, 3] and len(found) == 22
    assert {r["train_tokens"] for r in found} == {17 * 4}
