"""Exact top-k search by inner product in M-trees.

An M-tree needs a metric, and the inner product is none. One more component gives
every row the same length R: the square root of R^2 - |x|^2. With a zero there for
the query, their distance is the square root of |q|^2 + R^2 - 2 q.x, so the nearest
rows are those with the highest products.

Rows and queries are dealt out to a grid of groups of bounded size. Each group
builds the tree over its rows and searches it best first for each of its queries;
the best of all groups are then merged.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huckline.llm.text import read_table
from huckline.session import share_package

TOP = 5


class Page:
    """A node: its entries' vectors, radii (0 for rows) and distances to the node's own routing vector."""

    __slots__ = ("vectors", "radii", "from_parent", "children", "rows")

    def __init__(self, vectors, radii, from_parent, children=None, rows=None):
        self.vectors, self.radii, self.from_parent, self.children, self.rows = vectors, radii, from_parent, children, rows


class MTree:
    """Rows in pages of up to ``page`` entries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page: int = 1024, fanout: int = 16):
        self.ids, self.page, self.fanout = ids, page, fanout
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        self.square = float(squares.max(initial=0))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.square - squares, 0))])
        # Products of whole numbers are exact as doubles below 2^53, and BLAS is faster with them.
        self.vectors = vectors.astype(float) if self.square < 2**52 else vectors
        self.random = np.random.default_rng(3)
        self.root = self.build(np.arange(len(ids)), np.zeros(self.points.shape[1]))

    def distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - point) ** 2).sum(axis=1))

    def build(self, rows: np.ndarray, parent: np.ndarray) -> Page:
        if len(rows) <= self.page:
            return Page(self.vectors[rows], np.zeros(len(rows)), self.distances(rows, parent), rows=rows)
        pivots = self.random.choice(rows, self.fanout, replace=False)
        nearest = np.argmin([self.distances(rows, self.points[p]) for p in pivots], axis=0)
        if np.bincount(nearest).max() == len(rows):  # all alike: any even split will do
            nearest = np.arange(len(rows)) % self.fanout
        used = np.unique(nearest)
        parts, pivots = [rows[nearest == k] for k in used], pivots[used]
        return Page(self.vectors[pivots], np.array([self.distances(x, self.points[p]).max() for x, p in zip(parts, pivots)]),
                    self.distances(pivots, parent), children=[self.build(x, self.points[p]) for x, p in zip(parts, pivots)])

    def search(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, -id), but for rows with the query's own id.

        ``slack`` covers the rounding of distances, so no row that ties is lost.
        """
        square = float((query.astype(float) ** 2).sum())
        query = query.astype(self.vectors.dtype)
        slack = 1e-7 * (square**0.5 + self.square**0.5) + 1e-9
        away = lambda products: np.sqrt(np.maximum(square + self.square - 2 * products.astype(float), 0))
        best: list[tuple[int, int]] = []
        limit = np.inf
        # The root's routing vector is the origin, which every point is R away from.
        queue = [(0.0, 0, square**0.5, self.root)]
        n = 0
        while queue and queue[0][0] <= limit:
            _, _, to_parent, page = heappop(queue)
            # By the triangle inequality, without computing any distance.
            near = np.flatnonzero(np.abs(to_parent - page.from_parent) - page.radii <= limit)
            if not len(near):
                continue
            products = (page.vectors if len(near) == len(page.radii) else page.vectors[near]) @ query
            if page.children:
                for i, far in zip(near, away(products)):
                    if (bound := max(far - page.radii[i], 0.0)) <= limit:
                        n += 1
                        heappush(queue, (bound, n, far, page.children[i]))
                continue
            ids = self.ids[page.rows[near]]
            chosen = np.flatnonzero((ids != own) & (products >= best[0][0] if len(best) == k else True))
            for i in chosen:
                found = (int(products[i]), -int(ids[i]))
                if len(best) < k:
                    heappush(best, found)
                elif found > best[0]:
                    heapreplace(best, found)
            if len(best) == k:
                limit = float(away(np.array(best[0][0]))) + slack
        return sorted(best, reverse=True)


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of every component, for vectors in which all are finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def top_products(embeddings: DataFrame, is_query: Column, k: int = TOP, scale: int = 256, shard_rows: int = 16384, block_queries: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query gets all other rows if those are fewer. Components are
    scaled and rounded down first, so scores are whole numbers, which must fit in
    64 bits. Rows without an id, null vectors and vectors with a null or non-finite
    component take no part. Vectors are compared with those of the same length.
    Of rows that share an id each is a candidate, one is a query, and none is a
    candidate for that id's query.
    """
    share_package(embeddings.sparkSession)
    rows = whole_vectors(embeddings, scale)
    queries = whole_vectors(embeddings.where(is_query), scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards, blocks = 1 + rows.count() // shard_rows, 1 + queries.count() // block_queries
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", F.size("vector").alias("dims"), dealt(shards).alias("shard"), every(blocks).alias("block"))
    queries = queries.select("*", F.size("vector").alias("dims"), dealt(blocks).alias("block"), every(shards).alias("shard"))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        matrix = lambda x: x.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        found = []
        if len(rows) and len(queries):
            tree = MTree(rows.column("vec_id").to_numpy(), matrix(rows))
            for own, query in zip(queries.column("vec_id").to_pylist(), matrix(queries)):
                found += [(own, -i, score) for score, i in tree.search(own, query, k)]
        columns = [*zip(*found)] or [(), (), ()]
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), columns)})

    place = ["dims", "shard", "block"]
    found = rows.groupBy(*place).cogroup(queries.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
