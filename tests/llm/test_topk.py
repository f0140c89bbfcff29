import numpy as np
import pytest
from pyspark.sql import functions as F

from assayframe.llm.topk import search


@pytest.mark.parametrize(("candidates", "queries"), [(1 << 14, 1 << 11), (60, 7)])
def test_search_equals_sorting_all_scores(spark, candidates, queries):
    rng = np.random.default_rng(6)
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(np.float32(rng.normal(size=(300, 6))))]
    rows += [(n + 300, rows[0][1]) for n in range(40)]  # ties at the boundary
    rows += [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (510, [0.0] * 6),
             (520, [1.0, 2.0]), (521, [3.0, 4.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = search(table, F.col("id") % 10 == 0, 10, 1024, candidates, queries).collect()
    whole = {i: np.floor(np.array(v, np.float64) * 1024).astype(np.int64) for i, v in rows
             if v and None not in v and np.isfinite(v).all()}
    want = set()
    for i, query in whole.items():
        if i % 10 == 0:
            scores = sorted((-int(v @ query), j) for j, v in whole.items() if j != i and len(v) == len(query))[:10]
            want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert search(table.limit(0), F.lit(True)).count() == 0
