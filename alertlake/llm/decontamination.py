"""Benchmark decontamination: find test items that a training corpus contains.

The test items form an inverted index with BM25 weights, each item's weights scaled so that its
own text scores 1.  Every passage of every document is a query.  Postings are kept in blocks of
items with the largest weight of each block, so whole blocks whose sum of largest weights stays
below the threshold are passed over (block-max WAND).  Items above the threshold are then
compared word by word: both the question and the answer must be there, or most of the whole item,
as where the answer starts is only a guess.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table

#: Share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: Share of five-word shingles that must be in the passage: of question and answer each, or of the whole item.
OVERLAP = 0.8
SHINGLE = 5
#: Characters of test items in one index; larger benchmarks take several passes over the corpus.
INDEX_CHARS = 4 << 20
_K1, _B = 1.2, 0.75
#: Items come in blocks of at least this many, and at most so many blocks.
_BLOCK_ITEMS, _BLOCKS = 8, 64
#: Passages that are searched at once.
_PASSAGES = 256
#: ASCII characters other than letters and digits part words, and so do marks beyond ASCII.
_PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_MARKS = "\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
#: Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their characters is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_SPECIAL, _MARK, _ALONE = re.compile(f"[{_MARKS}{_UNSPACED}]"), re.compile(f"[{_MARKS}]"), re.compile(f"([{_UNSPACED}])")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+|(?<=[\u3002\uff01\uff1f])")


def _words(text: str) -> list[bytes]:
    if not text.isascii() and _SPECIAL.search(text):
        text = _ALONE.sub(r" \1 ", _MARK.sub(" ", text))
    return text.lower().encode("utf-8", "replace").translate(_PARTING).split()


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[k:] for k in range(min(SHINGLE, len(words)))))) if words else set()


@dataclass(frozen=True)
class Statistics:
    """What BM25 needs to know of all test items: how many have words, how many words on average, and how many hold each term."""

    items: int
    mean: float
    held: dict[bytes, int]

    @staticmethod
    def of(texts: list[list[bytes]]) -> Statistics:
        texts = [t for t in texts if t]
        return Statistics(len(texts), sum(map(len, texts)) / max(1, len(texts)), Counter(chain.from_iterable(map(set, texts))))


@dataclass
class Index:
    """BM25 index of test items, searched by passages."""

    ids: list[int]
    question: list[set] = field(default_factory=list)
    answer: list[set] = field(default_factory=list)
    whole: list[set] = field(default_factory=list)
    longest: int = 0
    #: Number of each term, and its postings: {block of items: [(item, weight)]}.
    terms: dict[bytes, int] = field(default_factory=dict)
    postings: list[dict[int, list[tuple[int, float]]]] = field(default_factory=list)
    #: The largest weight of each term (row) in each block of items (column).
    largest: np.ndarray | None = None

    @staticmethod
    def build(items: list[tuple[int, str]], known: Statistics | None = None) -> Index:
        """Index (id, text) items, which may be a part of all that ``known`` counts.

        An item's last sentence is its answer, all before it the question; a single sentence is cut in
        the middle.  Items without words can't be found.
        """
        known = known or Statistics.of([_words(text) for _, text in items])
        index, texts = Index([]), []
        for item, text in items:
            sentences = [w for s in _SENTENCE.split(text) if (w := _words(s))]
            words = list(chain.from_iterable(sentences))
            if not words:
                continue
            cut = len(words) - len(sentences[-1]) if len(sentences) > 1 else len(words) // 2
            index.ids.append(item)
            texts.append(Counter(words))
            index.question.append(_shingles(words[:cut]))
            index.answer.append(_shingles(words[cut:]))
            index.whole.append(_shingles(words))
            index.longest = max(index.longest, len(words))
        n, held = known.items, known.held
        size = max(_BLOCK_ITEMS, -(-len(texts) // _BLOCKS))
        index.terms = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(texts)))}
        index.postings = [defaultdict(list) for _ in index.terms]
        index.largest = np.zeros((len(index.terms), -(-len(texts) // size)), np.float32)
        for i, t in enumerate(texts):
            norm = _K1 * (1 - _B + _B * t.total() / known.mean)
            raw = {w: math.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * c * (_K1 + 1) / (c + norm) for w, c in t.items()}
            whole = sum(raw.values())
            for w, x in raw.items():
                k = index.terms[w]
                index.postings[k][i // size].append((i, x / whole))
                index.largest[k, i // size] = max(x / whole, index.largest[k, i // size])
        return index

    def search(self, passages: np.ndarray, terms: np.ndarray) -> dict[int, list[tuple[int, float]]]:
        """{passage: [(item position, score)]} for all scores of ``THRESHOLD`` or more.

        The two arrays name the passage and the term of each word that some item has.
        """
        keys = np.unique(passages * len(self.terms) + terms)
        passages, terms = np.divmod(keys, len(self.terms))
        starts = np.flatnonzero(np.diff(passages, prepend=-1))
        bounds = np.add.reduceat(self.largest[terms], starts, axis=0)
        found = defaultdict(list)
        for k, block in np.argwhere(bounds >= THRESHOLD - 1e-4).tolist():
            scores: dict[int, float] = defaultdict(float)
            for t in terms[starts[k]:starts[k + 1] if k + 1 < len(starts) else None].tolist():
                for i, x in self.postings[t].get(block, ()):
                    scores[i] += x
            if hits := [(i, x) for i, x in scores.items() if x >= THRESHOLD]:
                found[int(passages[starts[k]])] += hits
        return found

    def contained(self, text: str | None) -> dict[int, float]:
        """{item id: best score} of the items that a text contains."""
        words = _words(text or "")
        if not words or not self.ids:
            return {}
        get = self.terms.get
        terms = np.array([get(w, -1) for w in words])
        at = np.flatnonzero(terms >= 0)
        # Passages of twice the longest item, each starting in the middle of the one before: an item is whole in one.
        step, best = self.longest, {}
        last = max(0, (len(words) - 1) // step - 1)
        for first in range(0, last + 1, _PASSAGES):
            near = at[np.searchsorted(at, first * step):np.searchsorted(at, (first + _PASSAGES + 1) * step)]
            if not len(near):
                continue
            passages = np.concatenate((near // step, near // step - 1))
            inside = (passages >= first) & (passages <= min(last, first + _PASSAGES - 1))
            for k, hits in self.search(passages[inside], np.tile(terms[near], 2)[inside]).items():
                passage = words[k * step:(k + 2) * step]
                held = _shingles(passage)
                for i, score in hits:
                    if (self._overlaps(self.whole[i], passage, held)
                            or self._overlaps(self.question[i], passage, held) and self._overlaps(self.answer[i], passage, held)):
                        best[self.ids[i]] = max(score, best.get(self.ids[i], 0.0))
        return best

    @staticmethod
    def _overlaps(part: set, passage: list[bytes], held: set) -> bool:
        """Whether a passage has enough of a part's shingles; a part of fewer words is one shorter shingle."""
        size = len(next(iter(part), ()))
        if size < SHINGLE:
            held = set(zip(*(passage[k:] for k in range(size)))) if size else set()
        return len(part & held) >= OVERLAP * len(part)


def _indexes(benchmark: DataFrame, index_chars: int) -> tuple[int, Iterator[Index]]:
    """Indexes over all test items, each of about ``index_chars`` characters: how many, and one at a time.

    Statistics are counted over all items, so an item's score doesn't depend on the others in its index.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = 1 + chars // index_chars

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, words), pa.int64()),
                                              pa.array([list(set(w)) for w in words], pa.list_(pa.binary()))], ["part", "n", "terms"])

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)).alias("part")
    counted = settled(items.select(part, "text").mapInArrow(split, "part long, n long, terms array<binary>").where("n > 0"), "decontamination")
    number, mean = counted.agg(F.count("*"), F.avg("n")).first()
    terms = counted.select("part", F.explode("terms").alias("term"))
    held = settled(terms.groupBy("term").agg(F.count("*").alias("items"), F.collect_set("part").alias("parts")), "decontamination")

    def built() -> Iterator[Index]:
        for k in range(slices):
            own = dict(held.where(F.array_contains("parts", F.lit(k).cast("long"))).select("term", "items").toLocalIterator())
            known = Statistics(number, mean or 0.0, {bytes(t): n for t, n in own.items()})
            yield Index.build(sorted((r.item_id, r.text) for r in items.where(part == k).toLocalIterator()), known)

    return slices, built()


def find_contamination(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` for every test item (item_id, text) that a document contains.

    Null and empty texts contain nothing, and items without words or with a null are in no document.
    Repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(index):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(k, *hit) for k, t in enumerate(batch.column(1)) for hit in index.value.contained(t.as_py()).items()]
                at, items, scores = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, pa.int64()), pa.array(scores, pa.float64())],
                    ["doc_id", "item_id", "score"])
        return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, item_id long, score double")

    slices, indexes = _indexes(benchmark, index_chars)
    found = None
    for index in indexes:
        part = search(spark.sparkContext.broadcast(index))
        # With several indexes each pass is finished before the next index is built, so the driver holds one.
        part = part if slices == 1 else settled(part, "decontamination")
        found = part if found is None else found.union(part)
    return found


def without_contamination(docs: DataFrame, benchmark: DataFrame, index_chars: int = INDEX_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, with all their columns."""
    spark = docs.sparkSession
    ship_package(spark)
    at = docs.columns.index("text")

    def clean(index):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.value.contained(t.as_py()) for t in batch.column(at)], pa.bool_()))
        return each

    slices, indexes = _indexes(benchmark, index_chars)
    for index in indexes:
        docs = docs.mapInArrow(clean(spark.sparkContext.broadcast(index)), docs.schema)
        docs = docs if slices == 1 else settled(docs, "decontamination")
    return docs


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
