"""Hard negatives against a full comparison."""

import math

import numpy as np
import pytest

from stitchlake.llm import hard_negatives as module
from stitchlake.llm.hard_negatives import embedding_hard_negatives, hard_negatives


def expected(rows, anchors, length, positives=5, negatives=5):
    usable = [(i, np.array(v), c) for i, v, c in rows
              if i is not None and c is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and len(v) == length]
    out = []
    for a, v, own in usable:
        if a in anchors:
            scored = sorted((-int(v @ w), i, c) for i, w, c in usable if i != a)
            for s, p, _ in [x for x in scored if x[2] == own][:positives]:
                hard = [x for x in scored if x[2] != own and -80 * s <= -100 * x[0] <= -100 * s][:negatives]
                out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("leaf_rows, searches", [(8, 5), (4096, 4096)])
def test_equals_full_comparison(spark, monkeypatch, leaf_rows, searches):
    monkeypatch.setattr(module, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(module, "SEARCHES", searches)
    monkeypatch.setattr(module, "LEAF_SAMPLE", 4)
    r = np.random.default_rng(1)
    rows = [(i, [float(x) for x in r.integers(-5, 6, 6) + 9 * np.eye(6)[i % 6]], int(r.integers(0, 4))) for i in range(400)]
    rows += [(1000 + i, [7.0] * 6, i % 2) for i in range(60)]  # one vector many times: ties
    odd = float("nan")
    rows += [(410, None, 1), (420, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (430, [odd] * 6, 1), (440, [], 1), (None, [1.0] * 6, 1), (450, [1.0] * 4, 1),
             (460, [0.0] * 6, 1), (470, [2.0] * 6, None), (480, [3.0] * 6, 99)]
    df = spark.createDataFrame([(*x, 1, 2.0) for x in rows], "vec_id long, embedding array<double>, label int, rank int, score double")
    got = sorted(tuple(map(int, x)) for x in hard_negatives(df, df["vec_id"] % 10 == 0).collect())
    assert got == expected(rows, {i for i, _, _ in rows if i is not None and i % 10 == 0}, 6)
    assert len(got) > 500


def test_tree_leaves_out_far_leaves():
    r = np.random.default_rng(3)
    v = module.lengthen(np.concatenate([r.normal(c, 1, (300, 5)) for c in (0, 60, -60, 120)]), 5 * 130 ** 2)
    root, nodes, leaves = module.build_tree(v, 40)
    home = np.zeros(len(v), int)
    for node in nodes:
        node.near, node.far = np.full((len(node.splits),) * 2, np.inf), np.full((len(node.splits),) * 2, -np.inf)
    for node, rows, d, child in module.descend(root, v):
        if isinstance(node, int):
            home[rows] = node
            continue
        for c in np.unique(child):
            node.near[:, c], node.far[:, c] = d[child == c].min(axis=0), d[child == c].max(axis=0)
    asked, inner, outer = v[::50], np.full(24, 1.0), np.full(24, 2.5)
    reached = {(leaf, int(q)) for leaf, places in module.leaves_in_reach(root, asked, inner, outer) for q in places}
    d = module.distances(asked, v)
    needed = {(home[i], q) for q, i in zip(*np.nonzero((d >= 1) & (d <= 2.5)), strict=True)}
    assert needed <= reached and len(reached) < leaves * len(asked) / 2


def test_repeated_ids_few_rows_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [2.0, 2.0], 1), (1, [2.0, 2.0], 1), (2, [1.0, 2.0], 2)],
                               "vec_id long, embedding array<double>, label int")
    assert [tuple(x) for x in hard_negatives(df, df["vec_id"] == 0).collect()] == [(0, 1, 1, 2, 6.0, 5.0)]
    assert hard_negatives(df, df["vec_id"] == 9).count() == 0
    assert hard_negatives(df.limit(0), df["vec_id"] == 0).count() == 0


def test_stored_embeddings(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = []
    for x in spark.read.parquet(f"{base}/embeddings.parquet").collect():
        label = (x.label + 1) % 10 if x.label is not None and x.vec_id % 7 == 0 else x.label
        rows.append((x.vec_id, x.embedding and [c if c is None or not math.isfinite(c) else math.floor(256 * c) for c in x.embedding], label))
    got = sorted(map(tuple, embedding_hard_negatives(spark, base).collect()))
    assert got == expected(rows, {i for i, _, _ in rows if i % 100 == 0}, 64) and got
