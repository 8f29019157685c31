"""From raw documents to token ids: the preparation of a training corpus in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the side tables (labels,
benchmark), and returns the documents that it keeps with all their columns.  The last returns
their encoding.  Between stages the documents are written as Parquet, so each starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlake.llm import decontamination, pieces, private_data, simhash, toxicity
from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.fitted(docs, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return simhash.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contamination(docs, read_table(spark, folder, "benchmark"))


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    return private_data.sanitised(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private data", hide_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
