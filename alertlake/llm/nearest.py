"""Exact top-k search by inner product, with cover trees over queries and data.

Vectors are dealt into cells around pivots and cells are cut into blocks of bounded size.  A
block and a group of queries meet only if the block could hold a score as high as the worst k-th
score of the group; where they meet, a tree over each side drops pairs of nodes by the same test.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import matrix, settled
from alertlake.sources.tables import read_table

#: Rows of a data block and of a group of queries.
BLOCK, GROUP = 8192, 2048
#: Vectors from which the pivots and the first bounds come, and the most pivots.
SAMPLE, PIVOTS = 4096, 128
_LEAF = 512
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Vectors ``first`` to ``last`` of a tree's order, all within ``radius`` of ``center``."""

    first: int
    last: int
    center: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order in which nodes hold the vectors, and the root.

    A node's children cover it with half its radius.  Where that takes more than a few children, it is a leaf.
    """
    order = np.arange(len(vectors))

    def grow(first: int, last: int, center: np.ndarray) -> Node:
        own = vectors[order[first:last]]
        near = np.sqrt(((own - center) ** 2).sum(axis=1))
        node = Node(first, last, center, float(near.max(initial=0.0)), [])
        if last - first <= _LEAF or not node.radius:
            return node
        centers, nearest = [center], np.zeros(len(own), np.int64)
        while near.max() > node.radius / 2:
            if len(centers) == 8:
                return node
            centers.append(own[near.argmax()])
            far = np.sqrt(((own - centers[-1]) ** 2).sum(axis=1))
            nearest[far < near] = len(centers) - 1
            near = np.minimum(near, far)
        order[first:last] = order[first:last][np.argsort(nearest, kind="stable")]
        cuts = first + np.concatenate(([0], np.cumsum(np.bincount(nearest, minlength=len(centers)))))
        node.children = [grow(int(a), int(b), c) for a, b, c in zip(cuts, cuts[1:], centers) if a < b]
        return node

    return order, grow(0, len(vectors), vectors[0])


def _bound(a: Node, b: Node) -> float:
    """No vector of ``a`` has a larger inner product with one of ``b``."""
    most = a.center @ b.center + np.linalg.norm(a.center) * b.radius + np.linalg.norm(b.center) * a.radius + a.radius * b.radius
    return float(most) + 1e-9 * (1 + abs(float(most)))


class Search:
    """Best ``k`` data vectors for each query of a group, over any number of blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
        order, self.root = cover_tree(vectors)
        self.ids, self.vectors, self.least, self.k = ids[order], vectors[order], least[order].copy(), k
        self.scores = np.full((len(ids), k), _NONE)
        self.found = np.zeros((len(ids), k), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        order, root = cover_tree(vectors)
        ids, vectors = ids[order], vectors[order]
        pairs = [(_bound(self.root, root), self.root, root)]
        while pairs:
            bound, q, x = pairs.pop()
            if bound < self.least[q.first:q.last].min():
                continue
            if q.children and (not x.children or q.radius >= x.radius):
                pairs += sorted(((_bound(c, x), c, x) for c in q.children), key=lambda p: p[0])
            elif x.children:
                pairs += sorted(((_bound(q, c), q, c) for c in x.children), key=lambda p: p[0])
            else:
                self._compare(slice(q.first, q.last), ids[x.first:x.last], vectors[x.first:x.last])

    def _compare(self, rows: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = (self.vectors[rows] @ vectors.T).astype(np.int64)
        scores[self.ids[rows, None] == ids] = _NONE
        k, n = self.k, len(ids)
        if n > k:  # the position by id breaks ties, so that a partial sort finds the right ones
            rank = np.empty(n, np.int64)
            rank[np.argsort(ids, kind="stable")] = np.arange(n - 1, -1, -1)
            keyed = np.where(scores == _NONE, _NONE, scores * n + rank)
            best = np.argpartition(keyed, n - k, axis=1)[:, n - k:]
            scores, ids = np.take_along_axis(scores, best, 1), ids[best]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores, ids = np.hstack((self.scores[rows], scores)), np.hstack((self.found[rows], ids))
        best = np.lexsort((ids, -np.maximum(scores, _NONE + 1)), axis=1)[:, :k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


def _pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Vectors of a sample that are far from each other."""
    chosen = [sample[0]]
    near = ((sample - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < most and near.max() > 0:
        chosen.append(sample[near.argmax()])
        near = np.minimum(near, ((sample - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def top_by_inner_product(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` best other vectors of each query.

    ``vectors`` has ``vec_id`` and ``vector`` (doubles with whole values); ``is_query`` is a condition on
    it.  Ties go to the smaller id.  Null vectors and those with a null, NaN or infinite component take
    no part, and shorter vectors count as ending in zeros.  Scores must stay below 2**49.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = settled(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
                     .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound), "nearest")
    rows, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = points.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vec_id", "vector").toArrow().combine_chunks()
    result = "query_id long, rank int, vec_id long, score long"
    if not rows or not width:
        return spark.createDataFrame([], result)
    sample_ids, sampled = sample.column(0).to_numpy(), matrix(sample.column(1).combine_chunks(), width)
    pivots = _pivots(sampled, int(min(PIVOTS, 1 + rows // BLOCK)))
    shared = spark.sparkContext.broadcast((pivots, sample_ids, sampled))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nearest pivot of each vector; for queries also a score that ``k`` others reach."""
        pivots, sample_ids, sampled = shared.value
        for batch in batches:
            own, asked = matrix(batch.column(1), width), batch.column(2).to_numpy(zero_copy_only=False)
            cell = ((pivots**2).sum(axis=1) - 2 * own @ pivots.T).argmin(axis=1)
            least = np.full(len(own), _NONE)
            if asked.any() and len(sampled) > k:
                scores = own[asked] @ sampled.T
                scores[batch.column(0).to_numpy()[asked][:, None] == sample_ids] = -np.inf
                kth = np.partition(scores, -k, axis=1)[:, -k]
                least[asked] = np.where(np.isfinite(kth), kth, 0).astype(np.int64) if np.isfinite(kth).all() else _NONE
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(least)],
                                             ["vec_id", "vector", "is_query", "cell", "least"])

    placed = settled(points.mapInArrow(place, "vec_id long, vector array<double>, is_query boolean, cell long, least long"), "nearest")

    def pack(rows: DataFrame, size: int) -> DataFrame:
        """One row per block: its members' ids, vectors and bounds, and the ball that holds them."""
        parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
        dealt = rows.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

        def pack_one(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            own = matrix(table.column("vector").combine_chunks(), width)
            center = own.mean(axis=0)
            radius = float(np.sqrt(((own - center) ** 2).sum(axis=1).max()))
            number = table.column("cell")[0].as_py() << 40 | table.column("part")[0].as_py()
            return pa.table([[x] for x in (number, table.column("vec_id").to_numpy().tobytes(), own.tobytes(),
                                           table.column("least").to_numpy().tobytes(), center.tolist(), radius,
                                           table.column("least").to_numpy().min())], names=names)

        names = ["number", "ids", "vectors", "bounds", "center", "radius", "worst"]
        ddl = ", ".join(f"{n} {t}" for n, t in zip(names, ["long", "binary", "binary", "binary", "array<double>", "double", "long"]))
        return settled(dealt.groupBy("cell", "part").applyInArrow(pack_one, ddl), "nearest")

    blocks, groups = pack(placed, BLOCK), pack(placed.where("is_query"), GROUP)
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    norm = lambda a: F.sqrt(product(a, a))
    # Only the balls of blocks and groups are compared with each other; the vectors of those that meet follow.
    balls = blocks.select(F.col("number").alias("block"), "center", "radius")
    asked = groups.select(F.col("number").alias("group"), F.col("center").alias("q_center"), F.col("radius").alias("q_radius"), "worst")
    most = (product("center", "q_center") + norm("center") * F.col("q_radius") + norm("q_center") * F.col("radius")
            + F.col("radius") * F.col("q_radius"))
    pairs = settled(balls.join(asked, most + 1 + F.abs(most) * 1e-9 >= F.col("worst")).select("block", "group"), "nearest")
    data = pairs.join(blocks.select(F.col("number").alias("block"), "ids", "vectors"), "block")
    pairs = pairs.select(*[F.col(c).alias(c) for c in pairs.columns])  # other columns than those of the data side
    queries = pairs.join(groups.select(F.col("number").alias("group"), "ids", "vectors", "bounds"), "group")

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        get = lambda table, name, kind=np.int64: np.frombuffer(table.column(name)[0].as_buffer(), kind)
        found = Search(get(queries, "ids"), get(queries, "vectors", np.float64).reshape(-1, width), get(queries, "bounds"), k)
        found.add(get(data, "ids"), get(data, "vectors", np.float64).reshape(-1, width))
        held = found.scores > _NONE
        return pa.table({"query_id": np.repeat(found.ids, held.sum(axis=1)), "vec_id": found.found[held], "score": found.scores[held]})

    # Every block offers k rows per query at most, so a query's window stays small.
    offers = queries.groupBy("block", "group").cogroup(data.groupBy("block", "group")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.when(sound, whole).alias("vector"))
    return top_by_inner_product(vectors, F.col("vec_id") % 50 == 0)
