"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

A fingerprint is cut into blocks.  Two that differ in at most ``max_bits`` bits agree in all
but ``max_bits`` of the blocks, so they meet under at least one choice of agreeing blocks.
Rows with such a key in common are compared bit by bit.  Equal fingerprints are one row here,
however many documents have them, and large buckets are dealt out in pairs of slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.components import components
from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table

#: Fingerprints of one bucket that a task compares at once; larger buckets are split.
SLICE = 2048
_CHUNK = 1 << 15


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words; zero without words.

    A-Z are lower-cased and white space is ASCII white space.  A text with fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    firsts, lasts = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, _CHUNK):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(firsts[k:k + _CHUNK], lasts[k:k + _CHUNK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every document."""
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, fingerprint long")


def block_masks(rows: int, max_bits: int) -> list[int]:
    """Masks of the block choices under which fingerprints meet, as signed longs.

    More rows get more, longer keys, so a bucket of unrelated fingerprints stays small.
    """
    blocks = max_bits + 1
    while blocks < 12 and rows / 2 ** (64 * (blocks - max_bits) / blocks) > 256:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(x) for x in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _clusters(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """(fingerprint, least fingerprint it hangs together with) for those that have a neighbour."""
    left = np.sort(bits)
    while len(left) > 1:
        first, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count((left ^ queue.pop()).view(np.uint64)) <= max_bits
            if near.any():
                for x in left[near]:
                    yield int(x), int(first)
                    queue.append(x)
                left = left[~near]


def _links(max_bits: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket's rows may span batches."""
        held, rest = None, np.empty(0, np.int64)
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            bits = batch.column(3).to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(bits)]
            found: list[tuple[int, int]] = []
            for i, j in zip(cuts, cuts[1:]):
                if i == j:
                    continue
                key = keys[i].tobytes()
                if key != held:
                    found += _clusters(rest, max_bits)
                    held, rest = key, bits[i:j]
                else:
                    rest = np.concatenate((rest, bits[i:j]))
            yield _pairs(found)
        yield _pairs(list(_clusters(rest, max_bits)))
    return each


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Within a bucket only a star per connected group is returned, not every close pair; the
    connected components are the same.
    """
    masks = block_masks(distinct.count(), max_bits)
    keys = F.array(*[F.struct(F.lit(i).cast("long").alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v"))
                     for i, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.k", "key.v")
    sizes = keyed.groupBy("k", "v").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / SLICE)
    own = F.pmod(F.xxhash64("fingerprint"), slices)
    # Slices meet in pairs: a slice goes to each pair that it is part of, (i, j) with i < j.
    pair = F.explode(F.when(slices == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), slices - 1), lambda x: x != own),
        lambda x: F.least(x, own) * slices + F.greatest(x, own))))
    dealt = keyed.join(sizes, ["k", "v"]).select("k", "v", pair.alias("pair"), "fingerprint")
    return (dealt.repartition("k", "v", "pair").sortWithinPartitions("k", "v", "pair")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id among all documents reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts have fingerprint zero and link like any
    other.  Repeated rows stay; other columns of ``docs`` are ignored.  Rows without an id link too, but
    never name a group: one that has no other rows has a null ``component_id``.
    """
    ship_package(docs.sparkSession)
    marked = settled(fingerprints(docs, words), "simhash")
    least = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash")
    groups = settled(components(fingerprint_links(least.select("fingerprint"), max_bits)), "simhash")
    linked = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    ids = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = settled(linked.join(ids, "component").select("fingerprint", "component_id"), "simhash")
    return marked.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without those that have a near-duplicate of smaller id in their group.  Rows without an id stay."""
    surplus = near_duplicates(docs, words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def document_duplicates(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
