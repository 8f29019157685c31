"""Approximate nearest neighbours by cosine, through random projections to a few dimensions.

A projection by normally distributed numbers is stable: the squared distance of two vectors after
it, divided by that before, follows a chi-square distribution with as many degrees of freedom as
the projection has dimensions.  A kd-tree over the projected vectors yields a query's neighbours in
order of projected distance, and each is verified on the original vectors.  Once any vector nearer
than the worst one found would, with the wanted certainty, have turned up by now, the search stops.

The top of the kd-tree deals the vectors into cells.  A query first searches its own cell, then those
that the same test can't rule out.  Equal vectors are indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.deploy import ship_package
from alertlake.llm.tables import matrix, settled
from alertlake.sources.tables import read_table

#: Dimensions of the projection; an even number.
DIMENSIONS = 16
#: Chance that a neighbour isn't missed by the stopping test.
CERTAINTY = 0.97
#: Vectors in one task's index and queries searched in it at once, the most cells, and vectors from which cells are laid out.
BLOCK, GROUP, CELLS, SAMPLE = 16384, 4096, 1024, 16384
_LEAF = 256


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with chance ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < share:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


class KdTree:
    """Splits of space at medians, ``depth`` times over; its leaves are numbered from 0 and boxed in."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, wide = depth, points.shape[1]
        self.axis, self.cut = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        self.low, self.high = np.full((2**depth, wide), -np.inf), np.full((2**depth, wide), np.inf)
        held = [points]
        for node in range(2**depth - 1):
            own = held[node]
            axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            right = own[:, axis] > cut
            held += [own[~right], own[right]]
            # The leaves below this node, and the side of the cut that each lies on.
            level = (node + 1).bit_length() - 1
            span = 2 ** (depth - level)
            first = (node + 1 - 2**level) * span
            left_half, right_half = slice(first, first + span // 2), slice(first + span // 2, first + span)
            self.high[left_half, axis] = np.minimum(self.high[left_half, axis], cut)
            self.low[right_half, axis] = np.maximum(self.low[right_half, axis], cut)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (2**self.depth - 1)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point (row) to the box of each leaf (column)."""
        total = np.zeros((len(points), len(self.low)))
        for d in range(points.shape[1]):
            p = points[:, d, None]
            total += np.maximum(0, np.maximum(self.low[:, d] - p, p - self.high[:, d])) ** 2
        return total


class Projected:
    """Vectors of one cell, found by their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, project: np.ndarray):
        units = vectors / _norms(vectors)[:, None]
        points = units @ project
        self.tree = KdTree(points, max(0, math.ceil(math.log2(max(1, len(ids) / _LEAF)))))
        leaf = self.tree.leaf(points)
        order = np.argsort(leaf, kind="stable")
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.norms = _norms(self.vectors)
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(leaf, minlength=2**self.tree.depth))))

    def search(self, vector: np.ndarray, point: np.ndarray, boxes: np.ndarray, worst: float, k: int, stop: float):
        """Ids and cosines of up to ``k`` vectors, best first.

        ``boxes`` has the query's squared distances to the leaves, ``worst`` the squared distance of the
        k-th neighbour known from elsewhere, and ``stop`` the chi-square value of the stopping test.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        norm = float(_norms(vector[None])[0])
        order, at, step = np.argsort(boxes, kind="stable"), 0, 1
        waiting, far = np.zeros(0, np.int64), np.zeros(0)
        while True:
            rows = np.concatenate([np.arange(self.ends[x], self.ends[x + 1]) for x in order[at:at + step]])
            waiting = np.concatenate((waiting, rows))
            far = np.concatenate((far, ((self.points[rows] - point) ** 2).sum(axis=1)))
            at, step = at + step, 2 * step
            # All vectors whose projection is nearer than the next leaf have been seen, so these are the next neighbours.
            seen = boxes[order[at]] if at < len(order) else np.inf
            ready = far <= min(seen, worst * stop)
            rows = waiting[ready]
            found = (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * norm)
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, found))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = min(worst, max(0.0, 2 - 2 * float(scores[-1])) + 1e-12)
            if at >= len(order) or seen > worst * stop:
                return ids, scores
            waiting, far = waiting[~ready], far[~ready]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def nearest_by_cosine(vectors: DataFrame, is_query, k: int = 5, certainty: float = CERTAINTY) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine): up to ``k`` near vectors for each query, best first.

    ``vectors`` has ``vec_id`` (whole numbers, each once) and ``vector`` (doubles); ``is_query`` is a condition on it.
    A query isn't its own neighbour, and ties go to the smaller id.  Vectors that are null, zero or
    hold a null, NaN or infinite component take no part, and shorter ones count as ending in zeros.
    Each true neighbour is found with a chance of about ``certainty``.  Cells are laid out from
    ``SAMPLE`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = settled(vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asked"), F.xxhash64("vector").alias("k1"),
                                    F.xxhash64(F.lit("second"), "vector").alias("k2"))
                     .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound & F.exists("vector", lambda x: x != 0)),
                     "approximate")
    # One row for equal vectors, with the k + 1 smallest of their ids: no query needs more of them.
    equal = Window.partitionBy("k1", "k2").orderBy("vec_id")
    one = settled(points.select("vec_id", "vector", "k1", "k2", F.row_number().over(equal).alias("row")).where(F.col("row") <= k + 1)
                  .groupBy("k1", "k2").agg(F.min("vec_id").alias("one"), F.min_by("vector", "vec_id").alias("vector"),
                                           F.collect_list("vec_id").alias("ids")), "approximate")
    asked = settled(points.where("asked").select("vec_id", "k1", "k2").join(one.select("k1", "k2", "one"), ["k1", "k2"])
                    .select(F.col("vec_id").alias("query_id"), "one"), "approximate")
    rows, width = one.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    project = np.random.default_rng(0).normal(size=(width, DIMENSIONS))
    stop = chi_square_quantile(certainty, DIMENSIONS)
    sample = matrix(one.orderBy(F.xxhash64("one")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks(), width)
    cells = KdTree(sample / _norms(sample)[:, None] @ project, min(CELLS.bit_length() - 1, (rows // BLOCK).bit_length()))
    shared = spark.sparkContext.broadcast((project, cells))

    def units(column: pa.Array) -> np.ndarray:
        own = matrix(column, width)
        return own / _norms(own)[:, None]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, cells = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.leaf(units(batch.column(1)) @ project))], ["one", "vector", "cell"])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each further cell that may hold a neighbour of a query."""
        project, cells = shared.value
        for batch in batches:
            boxes = cells.distances(units(batch.column(1)) @ project)
            near = boxes <= stop * batch.column(3).to_numpy()[:, None]
            near[np.arange(len(boxes)), batch.column(2).to_numpy()] = False
            row, cell = np.nonzero(near)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(cell),
                                              batch.column(3).take(pa.array(row))], ["one", "vector", "cell", "worst"])

    placed = settled(one.select("one", "vector").mapInArrow(place, "one long, vector array<double>, cell long"), "approximate")

    def compare(queries: pa.Table, data: pa.Table) -> pa.Table:
        if not queries.num_rows or not data.num_rows:
            return pa.table({"one": pa.array([], pa.int64()), "near": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        project, _ = shared.value
        columns = lambda t, *names: [t.column(n).combine_chunks() for n in names]
        ids, held = columns(data, "one", "vector")
        index = Projected(ids.to_numpy(), matrix(held, width), project)
        ids, held, worst = columns(queries, "one", "vector", "worst")
        own, worst = matrix(held, width), worst.to_numpy()
        at = own / _norms(own)[:, None] @ project
        boxes = index.tree.distances(at)
        found = [index.search(own[i], at[i], boxes[i], worst[i], k + 1, stop) for i in range(len(own))]
        return pa.table({"one": np.repeat(ids.to_numpy(), [len(f[0]) for f in found]), "near": np.concatenate([f[0] for f in found]),
                         "score": np.concatenate([f[1] for f in found])})

    def visit(queries: DataFrame, job: str) -> DataFrame:
        """The best k + 1 vectors for each query (one, vector, cell, worst) in the cell that it names."""
        # One row per cell, so at most CELLS of them.
        sizes = F.broadcast(placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                            .join(queries.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).alias("groups")), "cell"))
        piece = lambda n: F.pmod(F.xxhash64("one"), F.col(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        data = placed.join(sizes, "cell").withColumn("block", piece("blocks")).withColumn("group", every("groups"))
        dealt = queries.join(sizes, "cell").withColumn("group", piece("groups")).withColumn("block", every("blocks"))
        key = ["cell", "block", "group"]
        return settled(dealt.select(*key, "one", "vector", "worst").groupBy(*key)
                       .cogroup(data.select(*key, "one", "vector").groupBy(*key))
                       .applyInArrow(compare, "one long, near long, score double"), job)

    nearest = Window.partitionBy("one").orderBy(F.desc("score"), "near")
    best = lambda found: found.withColumn("row", F.row_number().over(nearest)).where(F.col("row") <= k + 1)
    queries = settled(placed.join(asked.select("one").distinct(), "one", "left_semi"), "approximate")
    home = visit(queries.withColumn("worst", F.lit(float("inf"))), "approximate")
    # What the own cell offers bounds the search of all others.
    known = best(home).groupBy("one").agg(F.when(F.count("*") == k + 1, F.greatest(F.lit(0.0), 2 - 2 * F.min("score")) + 1e-12).alias("worst"))
    further = settled(queries.join(known, "one", "left").select("one", "vector", "cell", F.coalesce("worst", F.lit(float("inf"))).alias("worst"))
                      .mapInArrow(other_cells, "one long, vector array<double>, cell long, worst double"), "approximate")
    found = best(home.union(visit(further, "approximate"))).select("one", "near", "score")
    # Back from distinct vectors to all ids that share them.
    pairs = found.join(one.select(F.col("one").alias("near"), "ids"), "near").select("one", "score", F.explode("ids").alias("near"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best(pairs).select("one", "score", F.col("near").alias("vec_id")).join(asked, "one").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_embeddings(spark, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0)
