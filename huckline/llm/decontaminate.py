"""Benchmark passages in training documents, found in a positional inverted index.

The index is split by documents: a row holds the postings of a few megabytes of
text, term by term, for the terms that the benchmark uses. It is stored, and the
terms' counts over the whole corpus are taken from it. A phrase is looked up from
its rarest term on: the postings, moved back by the term's place in the phrase,
are the places where the phrase could begin, and every further term strikes out
those where it does not follow. Allowing each term a few words to either side of
its place gives the proximity matches; without that, exact ones remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.text import as_bytes, keyed, map_texts, read_table, same_document, written

WINDOW = 10
SLACK = 2
#: Digits, lower-case letters and all bytes beyond ASCII make up words; A-Z are lower-cased.
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))

INDEX = """doc_ids array<bigint>, text_keys array<bigint>, n_words array<int>, starts array<bigint>,
    terms array<int>, counts array<int>, places binary"""
MATCHES = "doc_id long, text_key long, spots array<int>, items array<string>, near_items array<string>"


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(LETTERS).split() if text else []


class Phrases(NamedTuple):
    """Every window of a block of items: a row of term numbers, padded with -1."""

    terms: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[str]  # of each window


def phrases_of(items: list[tuple[str | None, bytes | None]], window: int) -> Phrases:
    terms: dict[bytes, int] = {}
    rows, names = [], []
    for name, text in items:
        numbers = [terms.setdefault(x, len(terms)) for x in terms_of(text)]
        for k in range(max(1, len(numbers) - window + 1) if numbers else 0):
            rows.append((numbers[k: k + window] + [-1] * window)[:window])
            names.append(name or "")
    windows = np.array(rows, np.int32).reshape(-1, window)
    return Phrases(terms, windows, (windows >= 0).sum(axis=1), names)


def build_index(documents: DataFrame, terms: dict[bytes, int], gap: int) -> DataFrame:
    """The stored index of (doc_id, text, text_key) rows for the given terms.

    Word places run on through the documents of an index row, ``gap`` places
    apart, so that no phrase reaches from one document into the next.
    """
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            words = [terms_of(x) for x in as_bytes(batch)]
            sizes = [*map(len, words)]
            starts = [0, *accumulate(x + gap for x in sizes)][:-1]
            found = [np.fromiter(map(number, x, repeat(-1)), np.int32, len(x)) for x in words]
            places = np.concatenate([np.flatnonzero(x >= 0) + start for x, start in zip(found, starts)]).astype(np.uint32)
            numbers = np.concatenate([x[x >= 0] for x in found])
            order = np.argsort(numbers, kind="stable")
            present, counts = np.unique(numbers, return_counts=True)
            one = lambda x, kind: pa.array([x], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [one(batch.column("doc_id").to_pylist(), pa.int64()), one(batch.column("text_key").to_pylist(), pa.int64()), one(sizes, pa.int32()), one(starts, pa.int64()),
                 one(present, pa.int32()), one(counts, pa.int32()), pa.array([places[order].tobytes()], pa.binary())],
                ["doc_ids", "text_keys", "n_words", "starts", "terms", "counts", "places"])

    return written(map_texts(documents, work, INDEX), "postings")


class Postings:
    """One row of the index."""

    def __init__(self, terms: list[int], counts: list[int], places: bytes, n_terms: int):
        self.places = np.frombuffer(places, np.uint32).astype(np.int64)
        self.ends = np.zeros(n_terms + 1, np.int64)
        self.ends[np.array(terms, int) + 1] = counts
        self.ends = self.ends.cumsum()
        self.present = np.append(np.diff(self.ends) > 0, True)  # the padding, -1, is always there

    def of(self, term: int) -> np.ndarray:
        return self.places[self.ends[term]: self.ends[term + 1]]

    def starts(self, phrase: np.ndarray, order: np.ndarray, slack: int) -> np.ndarray:
        """Where ``phrase`` begins, each term at most ``slack`` words off its place; ``order``: rarest term first."""
        found = self.of(phrase[order[0]]) - order[0]
        for k in order[1:]:
            if not len(found):
                break
            others = self.of(phrase[k])
            nearest = np.searchsorted(others, found + k - slack)
            found = found[(nearest < len(others)) & (others[np.minimum(nearest, len(others) - 1)] <= found + k + slack)]
        return found


def find_phrases(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    """Matches in every document that has any: covered word places, items matched exactly and nearly."""
    rows = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms").agg(F.sum("x.counts").alias("n")).collect()
    totals = np.zeros(len(phrases.terms) + 1, np.int64)
    totals[[r["terms"] for r in rows]] = [r["n"] for r in rows]
    totals[-1] = np.iinfo(np.int64).max
    orders = np.argsort(totals[phrases.windows], axis=1, kind="stable")
    shared = index.sparkSession.sparkContext.broadcast((phrases._replace(terms={}), orders, len(phrases.terms)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, windows, lengths, names), orders, n_terms = shared.value
        for batch in batches:
            for row in range(len(batch)):
                one = lambda name: batch.column(name)[row]
                postings = Postings(one("terms").as_py(), one("counts").as_py(), one("places").as_py(), n_terms)
                doc_starts = np.array(one("starts").as_py())
                hits: dict[int, tuple[set, set, set]] = {}
                for k in np.flatnonzero(postings.present[windows].all(axis=1)):
                    order = orders[k][: lengths[k]]
                    near = postings.starts(windows[k], order, slack)
                    if not len(near):
                        continue
                    exact = postings.starts(windows[k], order, 0) if slack else near
                    for at in near:
                        hits.setdefault(int(np.searchsorted(doc_starts, max(at, 0), "right")) - 1, (set(), set(), set()))[2].add(names[k])
                    for at in exact:
                        doc = int(np.searchsorted(doc_starts, at, "right")) - 1
                        spots, items, _ = hits[doc]
                        spots.update(range(at - doc_starts[doc], at - doc_starts[doc] + lengths[k]))
                        items.add(names[k])
                if hits:
                    docs = [*hits]
                    ids, keys = one("doc_ids").as_py(), one("text_keys").as_py()
                    spots, items, near_items = zip(*((sorted(a), sorted(b), sorted(c - b)) for a, b, c in hits.values()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[x] for x in docs], pa.int64()), pa.array([keys[x] for x in docs], pa.int64()), pa.array(spots, pa.list_(pa.int32())),
                         pa.array(items, pa.list_(pa.string())), pa.array(near_items, pa.list_(pa.string()))],
                        ["doc_id", "text_key", "spots", "items", "near_items"])

    return index.select("doc_ids", "text_keys", "starts", "terms", "counts", "places").mapInArrow(work, MATCHES)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK, block_words: int = 1_000_000) -> DataFrame:
    """What every document shares with the benchmark.

    Returns doc_id, text_key, n_words, n_hit (words inside an exact occurrence of
    ``window`` consecutive words of an item), items (ids of the items with such
    occurrences, sorted as strings) and near_items (ids of those that only match
    with words up to ``slack`` off their place). An item shorter than a window is
    one window.

    Null and empty texts, and texts without words, match nothing; so do such
    items. An item without an id is reported as the empty string, items of one id
    as one. Rows equal in doc_id and text get one result each. The benchmark is
    taken in blocks of about ``block_words`` words: only a block's phrases are
    sent to all tasks, however large the benchmark is.
    """
    documents = keyed(documents)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\u0080-\U0010ffff]+")))).first()[0] or 0
    n_blocks = 1 + size // block_words
    base = matches = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        phrases = phrases_of([(r["item_id"], r["text"] and r["text"].encode()) for r in rows], window)
        index = build_index(documents, phrases.terms, window + 2 * slack + 1)
        base = base or index
        found = find_phrases(index, phrases, slack)
        matches = found if matches is None else matches.unionByName(found)
    docs = base.select(F.inline(F.arrays_zip("doc_ids", "text_keys", "n_words"))).toDF("doc_id", "text_key", "n_words")
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    matches = matches.groupBy("doc_id", "text_key").agg(F.size(union("spots")).alias("n_hit"), union("items").alias("items"), union("near_items").alias("near"))
    none = F.array().cast("array<string>")
    return docs.join(matches, same_document(docs, matches), "left").select(
        docs["doc_id"], docs["text_key"], F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce(F.array_except("near", "items"), none).alias("near_items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of the corpus, with a digest of the items' ids."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
