"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and the beginnings of its words, all hashed into ``BUCKETS``.  The model
has a weight and a short vector per bucket; the product of two vectors is the weight of their meeting
in one text, such as an insult beside the name of a group, which a sum of single weights misses.

Every bucket takes part in training.  Its input is scaled by how clearly its texts differ in toxicity
from the others, so that the many neutral words of a text can't outweigh the few that matter.
Training uses at most ``TRAIN_ROWS`` labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table

TRAIN_ROWS, BUCKETS = 8000, 1 << 15
FACTORS = 4
#: Chi-squared value at which a term's input has half its full size; with few texts a sixth of the largest possible value.
#: The input falls with the third power below it, or the thousands of neutral terms of a very long text would add up.
HALF = 30.0
#: Pull of all weights towards zero, steps and rows per step of training.
PULL, STEPS, ROWS = 1e-3, 300, 256
_PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_BEGINNINGS = (3, 4, 5, 6)
#: Words that a worker remembers, and the most bytes of one.
_CACHE, _SHORT = 300_000, 40


def word_terms(word: bytes) -> set[int]:
    """Buckets of a lower-case word and of its beginnings of three to six letters."""
    letters = word.decode("utf-8")
    terms = {word} | {f"^{letters[:n]}".encode() for n in _BEGINNINGS if len(letters) >= n}
    return {zlib.crc32(t) % BUCKETS for t in terms}


def words(text: str | None) -> set[bytes]:
    """The distinct words of a text in lower case; ASCII characters other than letters and digits part them."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_PARTING).split())


@dataclass
class Model:
    """``weight`` has a number and ``factor`` a short vector for each bucket; most are 0."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        known: dict[bytes, tuple[int, ...]] = {}
        counts = (self.weight != 0) | self.factor.any(axis=1)

        def buckets(word: bytes) -> tuple[int, ...]:
            found = tuple(i for i in word_terms(word) if counts[i])
            if len(word) <= _SHORT:
                if len(known) >= _CACHE:
                    known.clear()
                known[word] = found
            return found

        def score(text: str | None) -> float:
            held: set[int] = set()
            for w in words(text):
                at = known.get(w)
                held.update(buckets(w) if at is None else at)
            at = np.fromiter(held, np.int64, len(held))
            v = self.factor[at]
            pairs = (v.sum(axis=0) ** 2 - (v * v).sum(axis=0)).sum() / 2
            return float(_logistic(self.bias + self.weight[at].sum() + pairs))

        return score


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def term_scales(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each bucket a number from 0 to 1 that grows with the chi-squared value (corrected for continuity) of its presence."""
    n, bad = len(texts), float(toxic.sum())
    at, row = np.concatenate(texts), np.repeat(np.arange(n), [len(t) for t in texts])
    held, toxic_held = np.bincount(at, minlength=BUCKETS).astype(float), np.bincount(at, toxic[row], BUCKETS)
    apart = np.abs(toxic_held * n - held * bad) - n / 2
    chi2 = n * np.maximum(0, apart) ** 2 / np.maximum(1, held * (n - held) * bad * (n - bad))
    return chi2**3 / (chi2**3 + min(HALF, n / 6) ** 3)


def fit(texts: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fit to the buckets and labels of texts by logistic loss with Adam.  Without both labels the score is their share."""
    n = len(texts)
    share = (toxic.sum() + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    if toxic.sum() in (0, n):
        return Model(bias, np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    scale = term_scales(texts, toxic)
    texts = [t[scale[t] > 0] for t in texts]  # a term that tells nothing has no input
    rng = np.random.default_rng(0)
    # The first column holds the weights, the others the vectors; the bias is the weight of a bucket in every text.
    own = np.hstack((np.zeros((BUCKETS + 1, 1)), rng.normal(0, 0.05, (BUCKETS + 1, FACTORS))))
    own[-1] = [bias] + [0] * FACTORS
    mean, square = np.zeros_like(own), np.zeros_like(own)
    order = np.concatenate([rng.permutation(n) for _ in range(1 + STEPS * ROWS // n)])
    for step in range(1, STEPS + 1):
        rows = order[(step - 1) * ROWS:step * ROWS]
        at, row = np.concatenate([texts[i] for i in rows]), np.repeat(np.arange(len(rows)), [len(texts[i]) for i in rows])
        here = own[at] * scale[at, None]
        total = np.stack([np.bincount(row, column, len(rows)) for column in here.T], axis=1)
        alone = np.bincount(row, (here[:, 1:] ** 2).sum(axis=1), len(rows))
        wrong = (_logistic(own[-1, 0] + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - alone) / 2) - toxic[rows]) / len(rows)
        by_term = wrong[row] * scale[at]
        others = np.hstack((np.ones((len(at), 1)), total[row, 1:] - here[:, 1:]))
        slope = np.stack([np.bincount(at, by_term * column, BUCKETS + 1) for column in others.T], axis=1) + PULL * own
        slope[-1] = [wrong.sum()] + [0] * FACTORS
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        rate = 0.05 * min(1.0, 2 * (1 - step / STEPS) + 0.02)
        own -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
    ready = own[:-1] * scale[:, None]
    return Model(float(own[-1, 0]), ready[:, 0], ready[:, 1:])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic; rows with a null are left out).

    With more than ``rows`` labels, those with the smallest hashes of their ids are used.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set().union(*map(word_terms, words(t.as_py())))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *batch.columns[1:]], ["terms", "toxic", "place"])

    # At most ``rows`` pairs of numbers, so sending them to every task is safe.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.xxhash64("doc_id", "text").alias("place"))
    held = settled(sample.mapInArrow(each, "terms array<int>, toxic int, place long"), "toxicity").orderBy("place").limit(rows).toArrow()
    if not held.num_rows:
        return fit([np.zeros(0, np.int64)], np.array([0.5]))
    lists = held.column("terms").combine_chunks()
    ends = np.cumsum(lists.value_lengths().to_numpy())
    return fit(np.split(lists.flatten().to_numpy(), ends[:-1]), held.column("toxic").to_numpy().astype(float))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: likelier toxic) of every document, from its whole text alone.

    Null and empty texts get the score of a text without any term.
    """
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            found = pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t.as_py()) < limit for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(each, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; its label is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, folder: str) -> Model:
    """The model from those ``docs`` that have a label in ``folder`` and aren't held out."""
    return train(docs, read_table(docs.sparkSession, folder, "labels").where(~is_held_out(F.col("doc_id"))))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, fitted(docs, folder))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
