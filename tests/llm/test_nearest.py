"""Exact search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from alertlake.llm import nearest


def plain_top(rows, asked, k=5):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, v in rows:
        if asked(q):
            scores = sorted((-int(sum(a * b for a, b in zip(v, w))), i) for i, w in rows if i != q)[:k]
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_embeddings(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        whole = [(i, v if v is None or any(x is None or not np.isfinite(x) for x in v)
                  else [float(np.floor(256 * x)) for x in v]) for i, v in rows]
        got = nearest.embedding_neighbours(spark, folder).collect()
        assert sorted(tuple(r) for r in got) == plain_top(whole, lambda i: i % 50 == 0)


def test_many_small_blocks(spark, monkeypatch):
    """Clusters, ties, copies, odd rows; several blocks and groups; node pairs that can be dropped."""
    monkeypatch.setattr(nearest, "BLOCK", 60)
    monkeypatch.setattr(nearest, "GROUP", 20)
    monkeypatch.setattr(nearest, "_LEAF", 8)
    rng = np.random.default_rng(3)
    centers = rng.integers(-40, 40, (6, 5))
    rows = [(i, (centers[i % 6] + rng.integers(-2, 3, 5)).astype(float).tolist()) for i in range(400)]
    rows += [(i, [9.0] * 5) for i in range(400, 500)]
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf"), 1.0]), (None, [1.0]), (504, [3.0]), (505, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<double>, score string")
    got = nearest.top_by_inner_product(table, F.col("vec_id") % 7 == 0, k=4).collect()
    assert sorted(tuple(r) for r in got) == plain_top(rows, lambda i: i % 7 == 0, k=4)


def test_no_vectors_in_the_cross_comparison(spark, docs_folder, capsys):
    """Blocks and queries are paired up by their balls alone, which are written before any vector is fetched."""
    nearest.embedding_neighbours(spark, docs_folder).explain()
    text = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in text and "NestedLoop" not in text and "Cartesian" not in text


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, vector array<double>")
    got = nearest.top_by_inner_product(table, F.lit(True)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert nearest.top_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_tree_covers_its_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(6, 3)), 500, axis=0) + rng.normal(size=(3000, 3)) / 100
    order, root = nearest.cover_tree(vectors)
    assert sorted(order) == list(range(3000)) and root.children
    nodes = [root]
    while nodes:
        n = nodes.pop()
        assert np.linalg.norm(vectors[order[n.first:n.last]] - n.center, axis=1).max() <= n.radius + 1e-9
        assert not n.children or [n.first, *(c.last for c in n.children)] == [*(c.first for c in n.children), n.last]
        nodes += n.children
