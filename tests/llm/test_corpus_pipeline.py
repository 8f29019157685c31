"""The corpus pipeline: every stage's decision takes effect, and clean documents come through."""

from pyspark.sql import functions as F

import corpus_pipeline
from alertlake.llm import decontamination, simhash


def test_stages(spark, docs_folder):
    docs = spark.read.parquet(f"{docs_folder}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{docs_folder}/labels.parquet").collect()}
    first = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.settled(stage(spark, docs, docs_folder), "pipeline-test")
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == first.columns and after <= before
        gone = before - after
        if name == "toxicity":
            assert gone and all(labels.get(i, 1) for i in gone)
        elif name == "near-duplicates":
            assert gone and len(after) == len({r.component_id for r in simhash.near_duplicates(docs).collect()})
        elif name == "decontamination":
            benchmark = spark.read.parquet(f"{docs_folder}/benchmark.parquet")
            assert gone and not decontamination.find_contamination(docs, benchmark).count()
        else:
            assert not gone
            assert not [r for r in docs.collect() if "@mail" in (r.text or "")]
    encoded = corpus_pipeline.encode(spark, docs, docs_folder).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.decoded for r in encoded} == texts


def test_empty_table(spark, docs_folder):
    docs = spark.read.parquet(f"{docs_folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, docs_folder)
    assert docs.count() == 0


def test_odd_rows_and_clashing_columns(spark, odd_folder):
    """Nulls, repeated rows and columns named like the stages' own ones come through every stage."""
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    names = ["fingerprint", "component_id", "score", "item_id", "k1", "part", "parts", "row", "hidden", "terms", "email", "toxic"]
    # Made-up rows: without an id, without a text, and twice the same.
    extra = spark.createDataFrame([(None, "a text without an id, by nobody in particular"), (-1, None), (-2, "twice the same short text, word for word")] * 2,
                                  "doc_id long, text string")
    docs = docs.unionByName(extra, allowMissingColumns=True).withColumns({n: F.concat(F.lit(n), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) for n in names})
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.settled(stage(spark, docs, odd_folder), "pipeline-test")
        assert docs.columns == columns
    kept = docs.collect()
    assert all(r[n] == n + ("" if r.doc_id is None else str(r.doc_id)) for r in kept for n in names)
    assert sum(r.doc_id is None for r in kept) == 2 and sum(r.doc_id == -2 for r in kept) == 2
    assert corpus_pipeline.encode(spark, docs, odd_folder).count() == len(kept)
