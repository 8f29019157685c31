"""Approximate search against all cosines."""

import numpy as np
from pyspark.sql import functions as F

from alertlake.llm import approximate


def plain_top(rows, asked, k=5):
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v is not None and all(
        x is not None and np.isfinite(x) for x in v) and any(v)]
    width = max((len(v) for _, v in sound), default=0)
    ids = np.array([i for i, _ in sound])
    x = np.array([np.pad(v, (0, width - len(v))) for _, v in sound])
    x = x / np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for row in np.flatnonzero([asked(i) for i in ids]):
        scores = np.round(x @ x[row], 12)
        best = [b for b in np.lexsort((ids, -scores)) if b != row][:k]
        out[int(ids[row])] = [(int(ids[b]), float(scores[b])) for b in best]
    return out


def found_top(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, expected):
    assert set(got) == set(expected) and all(len(got[q]) == len(expected[q]) for q in got)
    return np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / max(1, len(expected[q])) for q in expected])


def test_embeddings(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder, docs_folder.replace("sf0.01", "sf0.1"):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert recall(found_top(approximate.similar_embeddings(spark, folder)), plain_top(rows, lambda i: i % 50 == 0)) >= 0.9


def test_cells_copies_and_odd_rows(spark, monkeypatch):
    """Clusters over many cells and blocks, a vector with hundreds of copies, ties, and rows that take no part."""
    monkeypatch.setattr(approximate, "BLOCK", 80)
    monkeypatch.setattr(approximate, "GROUP", 30)
    monkeypatch.setattr(approximate, "_LEAF", 16)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(8, 12)) * 3
    rows = [(i, (centers[i % 8] + rng.normal(size=12) / 2).tolist()) for i in range(1200)]
    rows += [(i, centers[0].tolist()) for i in range(1200, 1700)]
    rows += [(1700, None), (1701, [1.0, None]), (1702, [float("nan")]), (1703, [float("inf")]), (1704, [0.0] * 12), (1705, []), (None, [1.0]), (1708, [3.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<double>, score string")
    got = found_top(approximate.nearest_by_cosine(table, F.col("vec_id") % 6 == 0))
    expected = plain_top(rows, lambda i: i % 6 == 0)
    assert recall(got, expected) >= 0.95
    assert [i for i, _ in got[1500]] == [1200, 1201, 1202, 1203, 1204]  # copies tie, so the smallest ids win
    assert all(abs(s - dict(expected[q]).get(i, s)) < 1e-9 for q in got for i, s in got[q])


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, vector array<double>")
    got = approximate.nearest_by_cosine(table, F.lit(True)).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]
    assert approximate.nearest_by_cosine(table.limit(0), F.lit(True)).count() == 0
    assert approximate.nearest_by_cosine(table, F.lit(False)).count() == 0


def test_chi_square_quantile():
    x = np.random.default_rng(0).chisquare(16, 200_000)
    assert abs((x < approximate.chi_square_quantile(0.9, 16)).mean() - 0.9) < 0.005


def test_search_stops_early():
    """Far leaves are never read once the stopping test holds."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(1, 20)) * 5 + rng.normal(size=(300, 20)) / 10 for _ in range(8)])
    project = rng.normal(size=(20, approximate.DIMENSIONS))
    index = approximate.Projected(np.arange(2400), vectors, project)
    q = vectors[5]
    point = q / np.linalg.norm(q) @ project
    boxes = index.tree.distances(point[None])[0]
    reads = []
    index.points = type("Read", (), {"__getitem__": lambda self, rows, p=index.points: (reads.append(len(rows)), p[rows])[1]})()
    ids, _ = index.search(q, point, boxes, np.inf, 5, approximate.chi_square_quantile(0.95, approximate.DIMENSIONS))
    assert 5 in ids and sum(reads) < 1200
