"""Ranked search against a plain sum over all documents."""

import math
import re
from collections import Counter

import numpy as np

from alertlake.llm import ranking


def plain_ranks(docs, queries, k=10):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in
                       re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in set(queries):
        if item is not None and text is not None:
            asked.setdefault(item, Counter()).update(terms(text))
    out = []
    for item, q in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * c for t, c in q.items()}
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_ranks_equal_a_plain_sum(spark, monkeypatch):
    """Many strata and parts, copies that tie, odd rows, repeated query terms and several blocks of queries."""
    monkeypatch.setattr(ranking, "PART_DOCS", 90)
    rng = np.random.default_rng(2)
    vocabulary = np.array(["the", "Of", "net", "straße", "日本", "x1", "ärger", "q", "A", "seldom"] + [f"w{i}" for i in range(60)])
    share = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(i, text(int(rng.pareto(1) * 12) + 1)) for i in range(500)] + [(i, "net, net! of") for i in range(500, 560)]
    docs += [(560, None), (561, ""), (562, " .,\t\x7f"), (563, "the " * 3000), (None, "net")]
    queries = [(i, text(int(rng.integers(1, 30)))) for i in range(25)]
    queries += [(25, "net net of"), (25, "net net of"), (26, "absent"), (27, None), (None, "net"), (28, "seldom"), (28, "q q"), (29, "?")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = plain_ranks(docs, queries)
    assert rows_of(ranking.rank_documents(table, asked)) == expected
    assert rows_of(ranking.rank_documents(table, asked, query_chars=400)) == expected


def test_benchmark(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        rows = lambda name: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(
            "doc_id" if name == "documents" else "item_id", "text").collect()]
        assert rows_of(ranking.benchmark_rankings(spark, folder)) == plain_ranks(rows("documents"), rows("benchmark"))


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.limit(0), asked).count() == 0
    assert ranking.rank_documents(docs, asked.limit(0)).count() == 0


def test_poor_strata_are_not_visited():
    """A query's best stratum is enough where no other can reach its scores."""
    ids, m = np.arange(40), np.repeat([25, 900], 20)
    index = ranking.Strata(ids, m, np.ones(40, int), np.zeros(40, int), np.repeat([9, 1], 20))
    index.docs[20:] = -10**9  # reading the second stratum would fail
    found, scores = index.best(np.array([0]), np.array([7]), 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and len(set(scores)) == 1
