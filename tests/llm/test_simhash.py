"""SimHash groups against all pairs of fingerprints."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from alertlake.llm import simhash
from alertlake.llm.components import components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints):
    """{id: smallest id reachable} for {id: fingerprint}."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[i] > group[j] and (prints[i] ^ prints[j]).bit_count() <= 4:
                    group[i], changed = group[j], True
    return group


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "One", "one", "a b c", "a b c d e", "É é É é x", "same " * 9, "word " * 70_000,
             "A\x0bB\x0cC\x1cD e", "a b c", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_fingerprint_is_spark_xxhash64(spark):
    text = "Über den Wolken"
    assert simhash.fingerprint(text) == spark.sql("SELECT xxhash64('Über den wolken')").first()[0] % 2**64


def test_documents(spark, docs_folder):
    rows = spark.read.parquet(f"{docs_folder}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in rows}
    assert all(prints[r.doc_id] == plain_fingerprint(r.text) for r in rows[:60])
    got = {r.doc_id: r.component_id for r in simhash.document_duplicates(spark, docs_folder).collect()}
    assert got == plain_groups(prints)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Chains of near fingerprints in one bucket, split into slices of two."""
    monkeypatch.setattr(simhash, "SLICE", 2)
    rng = random.Random(3)
    prints, x = [], 7
    for _ in range(40):
        x ^= sum(1 << b for b in rng.sample(range(30), rng.choice([3, 5])))
        prints.append(x)
    found = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long")
    group = {r.node: r.component for r in components(simhash.fingerprint_links(found)).collect()}
    ids = plain_groups({p: p for p in set(prints)})
    assert {p: group.get(p, p) for p in ids} == ids


def test_keys_cover_every_close_pair():
    rng = np.random.default_rng(1)
    for rows in 10, 10**6, 10**10:
        masks = simhash.block_masks(rows, 4)
        for _ in range(300):
            flips = rng.choice(64, 4, replace=False)
            d = sum(1 << int(b) for b in flips)
            assert any(not d & (m % 2**64) for m in masks)


def test_components_of_a_long_path(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(edges.union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long")))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 0) for i in range(201)} | {(500, 500), (501, 500)}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
