import numpy as np
import pytest

from assayframe.llm import embedding_dedup, minhash
from assayframe.llm.components import connected_components
from tests.llm.brute import components
from tests.llm.tables import documents


def texts() -> list:
    """Made-up texts: chains of near copies, exact copies, short and empty ones."""
    rng = np.random.default_rng(4)
    made = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for _ in range(6):
        words = [f"w{n}" for n in rng.integers(0, 500, 60)]
        for _ in range(25):
            made.append(" ".join(words))
            words = list(words)
            words[rng.integers(60)] = f"v{rng.integers(500)}"
        made += [made[-1], made[-1].upper()]
    return [*made, "long " + "text " * 30_000]


@pytest.mark.parametrize(("width", "block"), [(2, 512), (2, 4), (5, 512)])
def test_documents_equal_a_comparison_of_all_pairs(spark, width, block):
    made = texts()
    rows = minhash.near_duplicates(documents(spark, list(enumerate(made))), width, block=block).collect()
    sets = []
    for text in made:
        words = (text or "").lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    want = components(range(len(made)), links)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        n: (len(sets[n]), c, c == n) for n, c in want.items()}


def test_dropping_keeps_one_row_per_group_and_id(spark):
    docs = documents(spark, [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (5, None), (6, ""), (7, "other words here")])
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 6, 7]
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(7, n) for n in range(200, 260)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5)], "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(200, 260)], 7)}


def vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=8)
        rows += [centre + rng.normal(size=8) * spread for spread in (0, 0, 0.03, 0.05, 0.08, 0.1, 0.2, 0.5)]
    made = [(n, [float(x) for x in v], int(n % 2)) for n, v in enumerate(np.repeat(np.float32(rows), 2, axis=0))]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 3, [2.0] * 3, [1e30] * 8, [1.0] * 8]
    return made + [(1000 + n, v, 0) for n, v in enumerate(odd)] + [(2000, made[0][1], None), (2001, made[0][1], None)]


@pytest.mark.parametrize(("cell_rows", "block"), [(4096, 1024), (5, 4)])
def test_vectors_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_rows, block):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    rows = vectors()
    table = spark.createDataFrame(rows, "id long, vector array<float>, label int")
    found = embedding_dedup.near_duplicate_vectors(table, block=block).collect()
    whole = {i: np.array(v) for i, v, label in rows
             if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}

    def cosine(a, b):
        a, b = a / abs(a).max(), b / abs(b).max()
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    links = [(a, b) for a in whole for b in whole
             if a != b and labels[a] == labels[b] and len(whole[a]) == len(whole[b]) and cosine(whole[a], whole[b]) >= 0.98]
    want = components(labels, links)
    counts = {i: sum(a == i for a, _ in links) for i in labels}
    assert {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (counts[i], want[i], want[i] == i) for i in labels}
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_documents_without_ids(spark):
    docs = documents(spark, [(1, "a b c d e f"), (None, "a b c d e f"), (None, "x y z"), (None, None)])
    found = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect()}
    assert found == {(1, 5): (1, True), (None, 5): (1, False), (None, 2): (None, True), (None, 0): (None, True)}
