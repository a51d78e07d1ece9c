"""Near copies by SimHash fingerprints, searched with Golay-code fuzzy hashing.

The perfect Golay code has 4,096 codewords of 23 bits, and every 23-bit word lies
within 3 bits of one. Two words that differ in up to 2 bits have a word between
them, one bit or less from each, so its codeword lies within 4 bits of both. A
word's keys are therefore the numbers of all codewords within 4 bits: one or six.

A 64-bit fingerprint has three segments. If two fingerprints differ in up to 2
bits, some segment is equal in both (three segments, two errors), and the next
one has at most 2 errors. The equal segment with each key of the next one makes
the keys that candidates meet by; their distance is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.components import components
from huckline.llm.text import as_bytes, keyed, map_texts, read_table, written

SHINGLE = 3
DISTANCE = 2
#: The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101
#: First bit and length of a fingerprint's segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def remainders(words: np.ndarray) -> np.ndarray:
    """Of 23-bit words divided by the generator polynomial; 0 for codewords."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ GOLAY << bit - 11, words)
    return words


@lru_cache(maxsize=1)
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the patterns of up to 4 bits that have it (6 columns), and how many there are."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    by = remainders(patterns)
    order = np.argsort(by, kind="stable")
    counts = np.bincount(by, minlength=2048)
    table = np.zeros((2048, 6), np.int64)
    table[by[order], np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts)] = patterns[order]
    return table, counts


def codeword_numbers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers (upper 12 bits) of the codewords within 4 bits of each word, and which columns are used."""
    table, counts = error_patterns()
    rest = remainders(words)
    return (words[:, None] ^ table[rest]) >> 11, np.arange(6) < counts[rest, None]


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Bit by bit, what more than half of the shingles' hashes have; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    rows = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, rows), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k: k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_key and fp, the fingerprint as a signed 64-bit number, of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(x, shingle) for x in as_bytes(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), found], ["doc_id", "text_key", "fp"])

    return map_texts(keyed(documents), work, "doc_id long, text_key long, fp long")


def meeting_keys(prints: DataFrame) -> DataFrame:
    """(key, fp): for each segment, its bits with every codeword number of the next segment."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [(fp >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
            for k in range(3):
                numbers, used = codeword_numbers(parts[(k + 1) % 3])
                keys = (k << 35 | parts[k][:, None] << 12 | numbers)[used]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(fp.view(np.int64), used.sum(axis=1)))], ["key", "fp"])

    return prints.select("fp").mapInArrow(work, "key long, fp long")


def near_links(prints: DataFrame, distance: int = DISTANCE, crowd: int = 16) -> DataFrame:
    """(a, b) links that join all fingerprints up to ``distance`` bits apart, directly or through others.

    ``prints`` holds distinct fingerprints in ``fp``. Where a key is shared by up
    to ``crowd`` of them, their pairs are verified. In a larger crowd pairs would
    grow with its square. There every fingerprint names the words one bit from it:
    two that name the same word are at most 2 bits apart, so linking each to the
    smallest that names the word links them all, with 65 rows for each. For a
    ``distance`` of 1 each is linked to the words it names that are fingerprints.
    """
    if not 0 <= distance <= 2:
        raise ValueError("Golay keys are sure to meet only up to a distance of 2")
    keys = written(meeting_keys(prints), "keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = written(keys.join(sizes, "key"), "candidates")
    pairs = met.where(F.col("n") <= crowd).groupBy("key").agg(F.sort_array(F.collect_list("fp")).alias("near"))
    close = lambda x, y: (x < y) & (F.bit_count(x.bitwiseXOR(y)) <= distance)
    pairs = pairs.select(F.explode(F.flatten(F.transform("near", lambda x: F.transform(F.filter("near", lambda y: close(x, y)), lambda y: F.struct(x.alias("a"), y.alias("b")))))).alias("x"))
    crowded = met.where(F.col("n") > crowd).select("fp").distinct()
    flips = [F.lit(0)] + [F.lit(1 << k if k < 63 else -1 << 63) for k in range(64)]
    # Up to 1 bit apart, one of the two names the other itself; equal ones are one row already.
    named = crowded.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(x.cast("long")) for x in flips])).alias("word"))
    if distance < 2:
        others = crowded.select(F.col("fp").alias("word"))
        stars = named.join(others, "word").select(F.col("word").alias("a"), F.col("fp").alias("b")).where("a < b")
        stars = stars.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    else:
        least = named.groupBy("word").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1")
        stars = named.join(least, "word").select("a", F.col("fp").alias("b")).where("a != b")
    return pairs.select("x.a", "x.b").unionByName(stars).distinct()


def as_hex(fp: Column) -> Column:
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, text_key, fingerprint (16 hex digits), component_id (smallest
    doc_id of the group) and first (whether this document stands for its group).

    Documents are alike if a chain of fingerprints links them, each at most
    ``distance`` bits from the next. Fewer words than a shingle has are one
    shingle; null, empty and blank texts have fingerprint zero and are alike. A row
    without a doc_id stands for its group only if no other has one; component_id
    is null then. Rows equal in doc_id and text get the same result.
    """
    docs = written(fingerprints(documents, shingle), "fingerprints")
    # A struct with the null flag in front, so that null ids come last.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    prints = written(docs.groupBy("fp").agg(F.min(row).alias("row")), "prints")
    roots = components(near_links(prints, distance))
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "row", F.coalesce("root", "fp").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("row").alias("top"))
    groups = written(grouped.join(firsts, "root").select("fp", "top"), "groups")
    return docs.join(groups, "fp").select(
        "doc_id", "text_key", as_hex(F.col("fp")).alias("fingerprint"), F.col("top.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("top.doc_id")) & (F.col("text_key") == F.col("top.text_key"))).alias("first"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document of the corpus."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
