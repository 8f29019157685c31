"""Ranked lexical search over an index that is stratified by document length.

A document's length enters its score only through a small whole number ``m``.  Documents with
equal ``m`` form a stratum; in it a term's documents are kept by how often they hold the term, so
what one occurrence count adds to a score is worked out once for all of them.  The highest such
contributions bound a stratum's scores for a query.  Strata are visited in the order of their
bounds, until no other can hold a document good enough.

All arithmetic on scores is in whole numbers, so results are the same on every cluster.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table

#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARS = 4 << 20
#: Documents of one part of the index.
PART_DOCS = 50_000
#: Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z are lower-cased.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order, in UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``doc_id``, ``n`` (all its terms), and which of ``numbers`` it has how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            kept, sizes, terms, counts, ends = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                words = terms_of(text.as_py())
                if words:
                    found, often = np.unique(np.fromiter(map(get, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                    first = int(found[0] < 0)
                    kept.append(row)
                    sizes.append(len(words))
                    terms.append(found[first:])
                    counts.append(often[first:])
                    ends.append(ends[-1] + len(found) - first)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x or [[]]).astype(np.int32)))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, n long, terms array<int>, counts array<int>")


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, in one row."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


class Strata:
    """One part of the index: documents by stratum, and each term's documents by stratum and count."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.ids = ids
        of_stratum, stratum = np.unique(m, return_inverse=True)
        self.strata = len(of_stratum)
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((-counts, stratum[doc], terms))
        self.docs, terms, counts, stratum = doc[order], terms[order], counts[order].astype(np.int64), stratum[doc[order]]
        new_list = np.ones(len(order), bool)
        new_list[1:] = (terms[1:] != terms[:-1]) | (stratum[1:] != stratum[:-1])
        new_group = new_list.copy()
        new_group[1:] |= counts[1:] != counts[:-1]
        self.start = np.flatnonzero(new_group)
        self.size = np.diff(self.start, append=len(order))
        #: Per group of equal term, stratum and count: its stratum, what it adds, and whether that is the term's most there.
        self.stratum, self.most = stratum[self.start], new_list[self.start]
        tf = counts[self.start]
        self.adds = 1_000_000_000 * tf // (1000 * tf + 8 * of_stratum[self.stratum].astype(np.int64))
        self.term = terms[self.start]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query, best first, ties to the smaller id."""
        first, last = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        groups = _spread(first, last - first)
        adds, stratum = self.adds[groups] * np.repeat(weights, last - first), self.stratum[groups]
        bounds = np.zeros(self.strata, np.int64)
        np.add.at(bounds, stratum[self.most[groups]], adds[self.most[groups]])
        order = np.argsort(-bounds, kind="stable")
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
        while at < len(order) and bounds[order[at]] > 0 and (len(ids) < k or bounds[order[at]] >= scores[-1]):
            visited = np.zeros(self.strata, bool)
            visited[order[at:at + step]] = True
            here = visited[stratum]
            sizes = self.size[groups[here]]
            total = np.zeros(len(self.ids), np.int64)
            np.add.at(total, self.docs[_spread(self.start[groups[here]], sizes)], np.repeat(adds[here], sizes))
            found = np.flatnonzero(total)
            if len(found) > k:  # all that tie with the last one stay until ids decide
                found = found[total[found] >= np.partition(total[found], -k)[-k]]
            ids, scores = np.concatenate((ids, self.ids[found])), np.concatenate((scores, total[found]))
            kept = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[kept], scores[kept]
            at, step = at + step, 2 * step
        return ids, scores


def _rank_block(docs: DataFrame, queries: dict[int, Counter], k: int) -> DataFrame:
    """Ranks for a bounded number of queries, written to disk."""
    spark = docs.sparkSession
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries.values() for t in q))}
    counted = settled(_count_terms(docs, numbers), "ranking")
    n, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term at most
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(numbers[t], 0) + 1)))
    asked = [(item, np.array([numbers[t] for t in q], np.int32), np.array([weight(t) * c for t, c in q.items()], np.int64))
             for item, q in queries.items()]
    shared = spark.sparkContext.broadcast(asked)
    m = F.expr(f"25 + (75 * n * {n}L) div {max(total, 1)}L")
    # Neighbouring strata share a part, and a stratum of many documents is dealt over several parts.
    parts = counted.select("doc_id", m.alias("m"), "terms", "counts").repartitionByRange(1 + n // PART_DOCS, "m", "doc_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], own)]).combine_chunks()
        if not table.num_rows:
            return
        numpy = lambda c: c.combine_chunks().to_numpy(zero_copy_only=False)
        lists = [table.column(c).combine_chunks() for c in ("terms", "counts")]
        index = Strata(numpy(table.column("doc_id")), numpy(table.column("m")), lists[0].value_lengths().to_numpy(),
                       *(x.flatten().to_numpy() for x in lists))
        for item, terms, weights in shared.value:
            ids, scores = index.best(terms, weights, k)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    own = pa.schema([("doc_id", pa.int64()), ("m", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = parts.mapInArrow(search, "item_id long, doc_id long, score long").withColumn("rank", F.row_number().over(first))
    return settled(found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"), "ranking")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents (doc_id, text) of each query (item_id, text).

    Only scores above 0 count, and equal scores are ordered by id.  Null and empty texts hold no
    terms and are never found.  Queries are taken in blocks of about ``query_chars`` characters,
    each in one pass over the documents.  Equal query rows are one; different texts of one item
    are one query.  Rows without an id are left out.  Ids are whole numbers.
    """
    ship_package(docs.sparkSession)
    items = queries.select("item_id", "text").dropna().distinct()
    blocks = 1 + items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // query_chars
    found = None
    for block in range(blocks):
        asked: dict[int, Counter] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            asked.setdefault(row.item_id, Counter()).update(terms_of(row.text))
        ranked = _rank_block(docs.where(F.col("doc_id").isNotNull()), asked, k)
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_rankings(spark, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
