"""Removal of passages that occur more than once in a corpus, found by fixed-block anchors.

Every document is laid out in blocks of 18 words that do not overlap; these are
the anchors. However a passage of 35 words lies in a document, it holds one whole
block of it, so another copy of the passage matches that anchor with one of its
rolling 18-word windows. Rolling windows are looked up among the anchors; around
each hit the windows of full length are compared, and those that recur join up to
maximal repeats, whose words are removed.

Looking up means meeting by hash. Windows are too many for a row each, so a row
holds, packed, the hashes that one chunk of documents sends to one bucket. The
answer names places in the chunk, and the chunk's directory turns them into
places in documents. A chunk sends each hash once, however many of its documents
share a passage.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huckline.llm.text import as_bytes, key_columns, keyed, map_texts, mixed, read_table, same_document, window_hashes, word_hashes, written

WINDOW = 35
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
DIRECTORY = "doc_ids array<bigint>, text_keys array<bigint>, starts array<int>, waiting binary"
SENT = f"chunk long, bucket int, anchors int, hashes binary, places binary, {DIRECTORY}"
ANSWER = f"chunk long, places binary, {DIRECTORY}"
RUNS = "doc_id long, text_key long, runs binary"


def as_runs(places: np.ndarray) -> np.ndarray:
    """(first, last) of every run of consecutive numbers in the sorted ``places``."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return np.stack([places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)]], axis=1)


def covered(runs: np.ndarray, n: int, before: int = 0, after: int = 0) -> np.ndarray:
    """Which of ``n`` places lie in a run, widened by so many places to either side."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.maximum(runs[:, 0] - before, 0), 1)
    np.add.at(steps, np.minimum(runs[:, 1] + after + 1, n), -1)
    return steps[:-1].cumsum() > 0


def settled(hashes: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a chunk knows by itself, so that it sends each hash just once.

    Returns which places equal another anchor of the chunk, the one place of each
    distinct hash that is sent, an anchor if there is one, and (place, sent place) for
    the others that have to wait for that one's answer.
    """
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    known = np.bincount(number, anchors, len(first))[number] > anchors
    places = np.flatnonzero(anchors)
    groups, at = np.unique(number[places], return_index=True)
    first[groups] = places[at]
    waiting = np.flatnonzero(~known & (first[number] != np.arange(len(hashes))))
    return known, first, np.stack([waiting, first[number[waiting]]], axis=1)


def packed(chunk: int, n_buckets: int, batch: pa.RecordBatch, starts: list[int], hashes: np.ndarray, buckets: np.ndarray, anchors: np.ndarray, places: np.ndarray, known: np.ndarray, waiting: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that gets any of the hashes, anchors first, and the chunk's directory.

    That also has the ``known`` places and those ``waiting`` for the answer to another.
    """
    order = np.lexsort((~anchors, buckets))
    sizes = np.bincount(buckets, minlength=n_buckets)
    first = np.bincount(buckets[anchors], minlength=n_buckets)
    used = np.flatnonzero(sizes)
    ends = sizes.cumsum()
    hashes, places = hashes[order], places[order].astype(np.uint32)
    cut = lambda x: [x[ends[b] - sizes[b]: ends[b]].tobytes() for b in used]
    only_last = lambda x, kind: pa.array([None] * len(used) + [x], pa.list_(kind))
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * (len(used) + 1), pa.int64()), pa.array([*used, chunk % n_buckets], pa.int32()), pa.array([*first[used], 0], pa.int32()),
         pa.array(cut(hashes) + [None], pa.binary()), pa.array(cut(places) + [known.astype(np.uint32).tobytes()], pa.binary()),
         only_last(batch.column("doc_id").to_pylist(), pa.int64()), only_last(batch.column("text_key").to_pylist(), pa.int64()), only_last(starts, pa.int32()),
         pa.array([None] * len(used) + [waiting.astype(np.uint32).tobytes()], pa.binary())],
        ["chunk", "bucket", "anchors", "hashes", "places", "doc_ids", "text_keys", "starts", "waiting"])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """For every slice: its number, unique in the job, the word hashes, and where each document's words start."""
    for k, batch in enumerate(batches):
        found = [word_hashes(x.split()) if x else np.empty(0, np.uint64) for x in as_bytes(batch)]
        yield TaskContext.get().partitionId() << 24 | k, batch, np.concatenate(found), np.cumsum([0, *map(len, found)])


def whole_windows(hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows that do not reach into the next document, and their places."""
    windows = window_hashes(hashes, length)
    left = np.repeat(starts[1:], np.diff(starts))[: len(windows)] - np.arange(len(windows))
    places = np.flatnonzero(left >= length)
    return windows[places], places


def met(df: DataFrame, send: Callable, kind: type, name: str, alike: Callable) -> DataFrame:
    """Sends packed hashes to their buckets and returns the runs of places that ``alike`` picks, by document."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.filter(table.column("hashes").is_valid())
        hashes = [np.frombuffer(x.as_buffer(), kind) for x in rows.column("hashes")]
        picked = alike(hashes, rows.column("anchors").to_pylist())
        places = [np.frombuffer(x.as_buffer(), np.uint32)[hit].tobytes() for x, hit in zip(rows.column("places"), picked)]
        told = pa.table({"chunk": rows.column("chunk"), "places": pa.array(places, pa.binary())})
        told = told.filter(pa.array([bool(x) for x in places], pa.bool_()))
        directory = table.filter(table.column("hashes").is_null()).select(["chunk", "places", "doc_ids", "text_keys", "starts", "waiting"])
        return pa.concat_tables([directory, told], promote_options="default")

    def by_document(table: pa.Table) -> pa.Table:
        found = [x.as_buffer() for x in table.column("places") if x.is_valid]
        directory = table.filter(table.column("doc_ids").is_valid())
        out = [], [], []
        if found:
            places = np.concatenate([np.frombuffer(x, np.uint32) for x in found])
            waiting = np.frombuffer(directory.column("waiting")[0].as_buffer(), np.uint32).reshape(-1, 2)
            places = np.unique(np.append(places, waiting[np.isin(waiting[:, 1], places), 0])).astype(np.int64)
            ids, keys, starts = (directory.column(x)[0].as_py() for x in ("doc_ids", "text_keys", "starts"))
            edges = np.searchsorted(places, [*starts, 1 << 32])
            for k in np.flatnonzero(np.diff(edges)):
                runs = as_runs(places[edges[k]: edges[k + 1]] - starts[k])
                for column, value in zip(out, (ids[k], keys[k], runs.astype(np.uint32).tobytes())):
                    column.append(value)
        return pa.table({"doc_id": pa.array(out[0], pa.int64()), "text_key": pa.array(out[1], pa.int64()), "runs": pa.array(out[2], pa.binary())})

    answers = map_texts(df, send, SENT).groupBy("bucket").applyInArrow(answer, ANSWER)
    # Rows equal in doc_id and text have equal runs.
    return written(answers.groupBy("chunk").applyInArrow(by_document, RUNS).dropDuplicates(["doc_id", "text_key"]), name)


def anchor_hits(documents: DataFrame, block: int, n_buckets: int) -> DataFrame:
    """Where rolling windows equal an anchor other than themselves."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch, words, starts in chunks(batches):
            hashes, places = whole_windows(words, starts, block)
            in_document = places - np.repeat(starts[:-1], np.diff(starts))[places]
            anchors = in_document % block == 0
            known, sent, waiting = settled(hashes, anchors)
            rest = hashes[sent]
            # The bucket's number and 32 more bits: a chance hit only means a window compared in vain.
            yield packed(chunk, n_buckets, batch, starts[:-1].tolist(), rest.astype(np.uint32), (rest >> np.uint64(32)).astype(np.int64) % n_buckets, anchors[sent], places[sent], places[known], places[waiting])

    def alike(hashes: list[np.ndarray], anchors: list[int]) -> list[np.ndarray]:
        index, counts = np.unique(np.concatenate([x[:n] for x, n in zip(hashes, anchors)] or [np.empty(0, np.uint32)]), return_counts=True)
        if not len(index):
            return [np.zeros(len(x), bool) for x in hashes]
        out = []
        for x, n in zip(hashes, anchors):
            at = np.minimum(np.searchsorted(index, x), len(index) - 1)
            # An anchor finds itself, so it needs a second one.
            out.append((index[at] == x) & (counts[at] > (np.arange(len(x)) < n)))
        return out

    return met(documents, send, np.uint32, "anchors", alike)


def repeated_windows(documents: DataFrame, hits: DataFrame, window: int, block: int, n_buckets: int) -> DataFrame:
    """Where windows start that hold an anchor hit and whose words also start elsewhere."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch, words, starts in chunks(batches):
            hashes, places = whole_windows(words, starts, window)
            runs = [np.frombuffer(x, np.uint32).reshape(-1, 2).astype(np.int64) + start for x, start in zip(batch.column("runs").to_pylist(), starts)]
            near = covered(np.concatenate(runs), len(words), before=window - block)[places]
            # A second, independent hash deals the windows out, so two that meet agree in more than 64 bits.
            second, _ = whole_windows(mixed(words + np.uint64(1)), starts, window)
            hashes, second, places = hashes[near], second[near], places[near]
            # Both hashes together, as for windows that meet in a bucket.
            known, sent, waiting = settled(mixed(hashes) ^ second, np.ones(len(hashes), bool))
            buckets = (second[sent] >> np.uint64(1)).astype(np.int64) % n_buckets
            yield packed(chunk, n_buckets, batch, starts[:-1].tolist(), hashes[sent], buckets, np.zeros(len(sent), bool), places[sent], places[known], places[waiting])

    def alike(hashes: list[np.ndarray], _: list[int]) -> list[np.ndarray]:
        index, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
        return [counts[np.searchsorted(index, x)] > 1 for x in hashes]

    touched = documents.join(hits, same_document(documents, hits)).select(documents["doc_id"], documents["text_key"], "text", "runs")
    return met(touched, send, np.uint64, "repeats", alike)


def without_words(text: bytes, runs: np.ndarray, window: int) -> tuple[bytes, list[bytes], int]:
    """The text without the words that the windows cover, the words left, and the number removed."""
    spans = [x.span() for x in WORD.finditer(text)]
    gone = covered(runs, len(spans), after=window - 1)
    kept = np.flatnonzero(~gone)
    left = as_runs(kept) if len(kept) else []
    return b" ".join(text[spans[a][0]: spans[b][1]] for a, b in left), [text[slice(*spans[k])] for k in kept], int(gone.sum())


def remove_repeats(documents: DataFrame, window: int = WINDOW, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Every document without the words that lie in a repeated window.

    A window is ``window`` consecutive words of one document; it is repeated if
    the same words also start at another place of the corpus, this document
    included. All copies are removed.

    Returns the columns of ``documents``, its text replaced, and after them n_words,
    n_removed and kept_sha256 (of the words left, one space between them), which
    replace columns of those names. A document without repeats keeps its text as it
    is; of others, what stood between two removed passages is joined by a space.
    Null texts stay null and have no words. Repeated rows of 35 words or more are
    repeats of each other. ``bucket_bytes`` is the amount of text whose hashes meet
    in one task.
    """
    block = (window + 1) // 2
    whole, documents = documents.drop("n_words", "n_removed", "kept_sha256"), keyed(documents)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + size // bucket_bytes
    hits = anchor_hits(documents.where("text IS NOT NULL"), block, n_buckets)
    repeats = repeated_windows(documents, hits, window, block, n_buckets)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(as_bytes(batch), batch.column("runs").to_pylist()):
                words, removed = (text or b"").split(), 0
                n = len(words)
                if runs:
                    text, words, removed = without_words(text, np.frombuffer(runs, np.uint32).reshape(-1, 2).astype(np.int64), window)
                rows.append((text, n, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
            text, n_words, n_removed, digest = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digest)],
                                             ["row", "text", "n_words", "n_removed", "kept_sha256"])

    # All columns but the text travel as one, whatever they are called.
    names = whole.columns
    rest = [F.col(f"`{x}`") for x in whole.columns if x != "text"]
    whole = whole.select(F.struct(*rest).alias("row"), *(x.alias(name) for x, name in zip(key_columns(), ("doc_id", "text_key"))), F.col("text").cast("string").alias("text"))
    joined = whole.join(repeats, same_document(whole, repeats), "left").select("row", "text", "runs")
    schema = StructType([joined.schema["row"]]).add("text", "string").add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    cleaned = map_texts(joined, work, schema)
    return cleaned.select(*("text" if x == "text" else F.col("row").getField(x).alias(x) for x in names), "n_words", "n_removed", "kept_sha256")


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digest of what is left of every document of the corpus."""
    return remove_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
