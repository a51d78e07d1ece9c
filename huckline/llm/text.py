"""What the text operators share: reading tables, Arrow batches in bounded slices,
words and their hashes, work tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huckline.session import fresh_workspace, share_package

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def key_columns() -> tuple[Column, Column]:
    """doc_id and the hash of the text, which together name a document."""
    return F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text and text_key, the hash that tells rows of one doc_id apart.

    Rows equal in both are copies of each other and get the same result.
    """
    doc_id, text_key = key_columns()
    return documents.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"), text_key.alias("text_key"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on doc_id and text_key that also matches null ids."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffle files go as soon as the query has ended."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder.

    It cuts the lineage: what a lost executor held is read again, not computed
    again. The session's checkpoint folder decides where it lies.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text; a longer row stands alone."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset:][: len(batch) + 1])
        edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most, prepend=0)).tolist()
        for start, end in zip([0, *edges], [*edges, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """UTF-8 of every text of the batch."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def map_texts(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``work`` over slices of bounded size of every partition of ``df``."""
    share_package(df.sparkSession)
    return df.mapInArrow(lambda batches: work(sliced(batches)), schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, at the place of the first.

    Windows of 1, 2, 4, ... words are each made of two halves, and ``length``
    is put together from those, so the cost grows with log(length).
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    joined = lambda a, b: mixed(a[: len(b)] * np.uint64(0x9E3779B97F4A7C15) + b)
    power, size, out, done = hashes, 1, None, 0
    while True:
        if length & size:
            out = power if out is None else joined(out, power[done:])
            done += size
        size *= 2
        if size > length:
            return out[: len(hashes) - length + 1]
        power = joined(power, power[size // 2:])
