"""Near copies among embeddings, found by hashing to the E8 lattice.

A table projects every unit vector at random to eight dimensions and takes the
nearest point of the lattice and the points beside it that come next, three of the
240 around it. Vectors that share a point in any table meet, and their cosine is
computed. At a cosine of 0.98 about one pair in a hundred shares none.

Meeting only settles which vectors hang together. All links are then counted within
those components, so a link can be missed only if its two ends hang together by no
path. Pairs never leave a task: it returns one row for each vector with a count.

Equal vectors are one spot with a number of copies. A crowded cell or component is
cut into blocks, and each two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from huckline.llm.components import components
from huckline.llm.text import mixed, read_table, written
from huckline.session import share_package

COSINE = 0.98
TABLES = 3
#: How many of the lattice points beside the nearest one a vector is also kept under.
BESIDE = 3
#: Spread of the projections; lattice points are about one apart for each dimension.
SPREAD = 1.25


@lru_cache(maxsize=1)
def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead from a point to those around it."""
    pairs = [np.bincount([i, j], [s, t], 8) for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    halves = [x for x in product((0.5, -0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array([*pairs, *halves])


def even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered point with an even sum, for each row."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    # One number has to go the other way: the one for which that costs least.
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def lattice_points(x: np.ndarray, beside: int) -> np.ndarray:
    """The nearest point of the lattice and the next ``beside`` around it, doubled to whole numbers."""
    # The lattice is the points with an even sum, and the same moved by a half in each dimension.
    whole, half = even_point(x), even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    point = np.where(nearer[:, None], whole, half)
    ways = shortest_vectors()
    order = np.argpartition(-((x - point) @ ways.T), beside, axis=1)[:, :beside]
    return np.rint(2 * np.concatenate([point[:, None], point[:, None] + ways[order]], axis=1)).astype(np.int64)


def cells(units: np.ndarray, tables: int, beside: int) -> np.ndarray:
    """For each unit vector, a number for every lattice point that it is kept under."""
    found = []
    for table in range(tables):
        random = np.random.default_rng([table, units.shape[1]])
        points = lattice_points(units @ random.normal(0, SPREAD, (units.shape[1], 8)) + random.random(8), beside)
        number = np.full(points.shape[:2], table + 1, np.uint64)
        for k in range(8):
            number = mixed(number * np.uint64(0x9E3779B97F4A7C15) + points[:, :, k].view(np.uint64))
        found.append(number)
    return np.concatenate(found, axis=1).view(np.int64)


def unit_rows(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, in double precision and of length 1."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    # The largest component first becomes 1, so that no square overflows.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def placed(embeddings: DataFrame, tables: int, beside: int) -> DataFrame:
    """vec_id, label, vector, spot (a digest of label and vector) and cells of every row that can have links."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding")
    usable = F.col("label").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                             F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    schema = StructType([*rows.schema.fields]).add("spot", BinaryType()).add("cells", ArrayType(LongType()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = batch.column("vector"), batch.column("label").to_pylist()
            sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            spots, numbers = [None] * len(batch), [None] * len(batch)
            for size in {*sizes.tolist()} - {0}:
                rows = np.flatnonzero(sizes == size)
                chosen = vectors.take(pa.array(rows))
                raw = chosen.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1) + 0.0  # no negative zeros
                for row, values, found in zip(rows, raw, cells(unit_rows(chosen), tables, beside)):
                    spots[row] = xxhash.xxh3_128_digest(labels[row].encode() + b"\0" + values.tobytes())
                    numbers[row] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spots, pa.binary()), pa.array(numbers, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "spot", "cells"])

    return rows.mapInArrow(work, schema)


def links_within(vectors: np.ndarray, copies: np.ndarray, blocks: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the first row it hangs together with, and how many copies it is linked to.

    If there are rows of two blocks, only those of different blocks are compared.
    """
    near = vectors @ vectors.T >= cosine
    if blocks.min() != blocks.max():
        near &= blocks[:, None] != blocks
    np.fill_diagonal(near, False)
    first, before = np.arange(len(vectors)), None
    if near.any():
        while not np.array_equal(first, before):
            before = first
            first = np.minimum(first, np.where(near, first, len(first)).min(axis=1))
            first = first[first]
    return first, near @ copies


def linked(groups: DataFrame, points: DataFrame, cosine: float, block: int = 1024, bin_rows: int = 16384) -> DataFrame:
    """Compares the spots of every group and returns spot, near and n_links wherever there is a link.

    ``groups`` has (grp, spot) rows. ``near`` is a spot that it hangs together with;
    a spot has a row for each comparison, and its links are the sum.
    """
    sizes = groups.groupBy("grp").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("spot"), F.col("blocks")).cast("int")
    rows = groups.join(sizes, "grp").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Each two blocks meet once, and each block meets itself.
    rows = written(rows.select("spot", "own", F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("cell")), "meetings")
    bins = 1 + rows.count() // bin_rows
    rows = rows.join(points.select("spot", "label", "vector", "copies"), "spot").withColumn("bin", F.pmod("cell", F.lit(bins)))

    def work(table: pa.Table) -> pa.Table:
        table = table.append_column("size", pa.compute.list_value_length(table.column("vector")))
        # A cell's number may be shared by chance, but never across labels or lengths.
        table = table.sort_by([(x, "ascending") for x in ("cell", "label", "size", "spot")]).combine_chunks()
        spot, own, copies, cell, size = (table.column(x).to_numpy() for x in ("spot", "own", "copies", "cell", "size"))
        label = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        new = (np.diff(cell) != 0) | (np.diff(label) != 0) | (np.diff(size) != 0)
        starts = np.append(0, np.flatnonzero(new) + 1)
        vectors, found = table.column("vector").combine_chunks(), []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(table)]):
            if end - start > 1:
                first, links = links_within(unit_rows(vectors.slice(start, end - start)), copies[start:end], own[start:end], cosine)
                some = np.flatnonzero(links)
                found.append((spot[start:end][some], spot[start:end][first[some]], links[some]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["spot", "near", "n_links"])

    return rows.groupBy("bin").applyInArrow(work, "spot long, near long, n_links long")


def near_embeddings(embeddings: DataFrame, cosine: float = COSINE, tables: int = TABLES, beside: int = BESIDE) -> DataFrame:
    """Links between vectors of one label with a cosine of ``cosine`` or more, and what hangs together by them.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id reachable by links, its own included) and kept (whether that is its own).

    Rows without a label and vectors that are null, empty, zero or hold a null or
    non-finite component have no links. Vectors of different lengths have none either.
    Each repeated row counts as a vector of its own. A row without a vec_id counts as
    a link, is never kept, and has a component_id only if another row gives one. Further columns are
    not read. The work for a component grows with the square of its different vectors.
    """
    share_package(embeddings.sparkSession)
    rows = written(placed(embeddings, tables, beside), "placed")
    spots = rows.where(F.col("spot").isNotNull()).groupBy(F.col("spot").alias("digest")).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), *[F.first(x).alias(x) for x in ("label", "vector", "cells")])
    points = written(spots.withColumn("spot", F.monotonically_increasing_id()), "spots")
    met = linked(points.select(F.explode("cells").alias("cell"), "label", "spot").select(F.xxhash64("cell", "label").alias("grp"), "spot"), points, cosine)
    roots = written(components(met.select(F.col("spot").alias("a"), F.col("near").alias("b"))), "roots")
    links = linked(roots.select(F.col("root").alias("grp"), F.col("node").alias("spot")), points, cosine).groupBy("spot").agg(F.sum("n_links").alias("links"))
    known = points.select("spot", "digest", "vec_id", "copies").join(roots.withColumnRenamed("node", "spot"), "spot", "left").withColumn("root", F.coalesce("root", "spot"))
    least = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = known.join(least, "root").join(links, "spot", "left").select(
        F.col("digest").alias("spot"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = rows.where(F.col("spot").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = rows.select("vec_id", "spot").join(written(found, "links"), "spot").select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def corpus_near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings of the corpus."""
    return near_embeddings(read_table(spark, folder, "embeddings"))
