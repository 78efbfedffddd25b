"""Top-k search against a full comparison."""

import numpy as np
import pytest

from stitchlake.llm import vector_search
from stitchlake.llm.vector_search import exact_top_k


def expected(rows, asked, k):
    usable = [(i, np.array(v)) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and len(v) == 6]
    out = []
    for q, v in usable:
        if q in asked:
            best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("cell_rows", [8, 4096])
def test_equals_full_comparison(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_search, "CELL_ROWS", cell_rows)
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.integers(-5, 6, 6) + 20 * (i % 3)]) for i in range(200)]
    rows += [(1000 + i, [7.0] * 6) for i in range(60)]  # one vector many times: ties
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, []), (None, [1.0] * 6), (305, [1.0] * 4),
             (306, [0.0] * 6)]
    df = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, id int, score double")
    got = sorted((x.query_id, x.rank, x.id, int(x.score)) for x in exact_top_k(df, df.filter("vec_id % 10 = 0"), 5).collect())
    assert got == expected(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 5)


def test_fewer_rows_than_wanted_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<double>")
    assert sorted((x.query_id, x.rank, x.id, x.score) for x in exact_top_k(df, df.filter("vec_id = 0")).collect()) == [(0, 1, 2, 15.0), (0, 2, 1, 2.0)]
    assert exact_top_k(df.limit(0), df).count() == 0
    assert exact_top_k(df, df.limit(0)).count() == 0
