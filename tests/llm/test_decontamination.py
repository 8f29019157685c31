"""Contamination against a comparison of every document with every test item."""

import random
import re
from collections import Counter

import numpy as np

from alertlake.llm.decontamination import (Index, contaminated_documents, find_contamination, without_contamination)


def grams(text):
    w = re.findall(r"\w+", text.lower())
    return set(zip(w, w[1:], w[2:], w[3:], w[4:]))


def test_documents(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        items = [(r.item_id, grams(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
        want = set()
        for d in docs:
            held = grams(d.text or "")
            want |= {(d.doc_id, i) for i, g in items if g and len(g & held) >= 0.9 * len(g)}
        got = contaminated_documents(spark, folder).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and want
        assert all(0.6 <= r.score <= 1.000001 for r in got)


# Made-up test items.
ITEMS = [(1, "Which river flows through the old town of Bern? It is the Aare, a tributary of the Rhine."),
         (2, "Name the largest moon of Saturn and its discoverer"), (3, ""), (4, None), (5, "...")]


def test_question_and_answer_must_both_be_there(spark):
    filler = " ".join(random.Random(1).choices("some other words that mean little here".split(), k=500))
    question, answer = ITEMS[0][1].split("? ")
    texts = [f"{filler} {ITEMS[0][1].upper()} {filler}", f"{filler} {question}", f"{answer} {filler}", None, "",
             f"{ITEMS[1][1]}", f"{question} {filler} {answer}", f"{filler} {ITEMS[0][1]} {ITEMS[1][1]}", filler * 40]
    docs = spark.createDataFrame([(i, t, 1.0, "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, score double, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for chars in 1 << 25, 10:  # one index, and one pass per few items
        found = {(r.doc_id, r.item_id) for r in find_contamination(docs, items, chars).collect()}
        assert found == {(0, 1), (5, 2), (7, 1), (7, 2)}
        kept = without_contamination(docs, items, chars)
        assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6, 8}
    assert find_contamination(docs, items.limit(0)).count() == find_contamination(docs.limit(0), items).count() == 0


def test_one_index_and_many_give_equal_scores(spark, docs_folder):
    docs, items = (spark.read.parquet(f"{docs_folder}/{name}.parquet") for name in ("documents", "benchmark"))
    one, many = (sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in find_contamination(docs, items, chars).collect()) for chars in (1 << 25, 4000))
    assert one == many != []


def test_items_in_texts_without_spaces(spark):
    """Made-up questions in Chinese and Japanese, and one between typographic marks."""
    items = [(1, "\u54ea\u6761\u6cb3\u6d41\u7ecf\u8fd9\u5ea7\u53e4\u8001\u7684\u57ce\u5e02\uff1f\u963f\u52d2\u6cb3\u3002"), (2, "\u6771\u4eac\u306e\u3044\u3061\u3070\u3093\u9ad8\u3044\u5c71\u306f\u4f55\u3067\u3059\u304b"),
             (3, "which river flows through the old town")]
    texts = ["\u4eca\u5929\u5929\u6c14\u5f88\u597d" * 20 + items[0][1] + "\u6211\u4eec\u53bb\u516c\u56ed" * 20, "\u3048\u3048\u3068" * 9 + items[1][1] + "\u3042", f"he asked\u2014\u201c{items[2][1]}\u201d\u2026and left", "\u57ce\u5e02" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 3)]


def test_one_changed_word_hides_no_item():
    # A made-up item with a short last sentence.
    words = [f"w{i}" for i in range(40)]
    item = lambda w: " ".join(w[:33]) + ". " + " ".join(w[33:])
    index = Index.build([(1, item(words)), (2, "another item that has nothing to do with it")])
    for k in range(len(words)):
        assert list(index.contained("before it " + item([*words[:k], "changed", *words[k + 1:]]) + " after it")) == [1], k


def test_blocks_lose_no_item():
    rng = random.Random(2)
    vocabulary = [b"w%d" % i for i in range(300)]
    items = [(i, b" ".join(rng.choices(vocabulary, k=12)).decode()) for i in range(500)]
    index = Index.build(items)
    for _, text in items[::7]:
        words = set(text.encode().split()) | set(rng.choices(vocabulary, k=10))
        scores = Counter()
        for w in words:
            for hits in index.postings[index.terms[w]].values():
                scores.update(dict(hits))
        terms = np.array([index.terms[w] for w in words])
        found = index.search(np.full(len(terms), 3), terms)
        assert {i for i, _ in found[3]} == {i for i, x in scores.items() if x >= 0.6}
