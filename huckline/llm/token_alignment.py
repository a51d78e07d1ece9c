"""How the tokens of two vocabularies line up in every text, and which pairs go together.

Tokens overlap if they share bytes, and tokens that overlap, directly or through
others, form a group. Every token points to the overlapping token that reaches
farthest right; replacing each pointer by its target's pointer until nothing
changes leaves every token at the last one of its group.

Neither vocabulary merges across a space between two other characters, so a group
never crosses one. Texts are cut there, and each distinct piece of a chunk of texts
is aligned once.

Counting pairs over the whole corpus takes two steps. Every chunk first sends each
distinct pair once, with its number of links; later it gets back the corpus's count
of just those pairs. No task and no driver ever holds all pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huckline.llm.bpe import byte_letters, vocabulary_bytes
from huckline.llm.text import keyed, read_table, sliced, written
from huckline.session import share_package

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
CUT = re.compile(r"(?<=\S) (?=\S)")
#: A space at which a text may not be cut, unless the text starts with it.
UNCUT = re.compile(r" (?:\s|$|(?<=\s ))")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "chunk long, pairs array<long>, times array<int>, seen array<long>, seen_times array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def pieces(text: str) -> list[str]:
    """The text cut at its spaces between two other characters, which are left out."""
    return CUT.split(text) if text[0] == " " or UNCUT.search(text) else text.split(" ")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` numbers each, all in one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """For every token, first those of A, the B token (counted on after A's) that ends its group.

    Both arrays hold the tokens' end offsets over the same bytes.
    """
    # An A token's farthest overlap is the B token with its last byte, which ends no earlier.
    from_a = len(a_end) + np.searchsorted(b_end, a_end)
    from_b = np.searchsorted(a_end, b_end)
    # Where both end together, the B token is the last and points to itself.
    from_b = np.where(a_end[from_b] == b_end, len(a_end) + np.arange(len(b_end)), from_b)
    to = np.concatenate([from_a, from_b])
    while not np.array_equal(to, further := to[to]):
        to = further
    return to


def flat(lists: list[list[int]], dtype: type = np.int64) -> np.ndarray:
    """All lists' numbers, one after the other."""
    return np.fromiter(chain.from_iterable(lists), dtype)


class Aligner:
    """Two vocabularies, and what they make of the pieces of text met lately.

    ``index`` numbers the pieces; the other attributes hold, in that order, whether
    both token lists spell the piece, its numbers of tokens, groups and links, its
    groups as text and, one piece after the other, its linked pairs. A pair is one
    number, A's id times the size of B plus B's id. Once more than ``most`` pieces
    are known, all are forgotten, so memory stays bounded.
    """

    def __init__(self, first: bytes, second: bytes, most: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self.a = Tokenizer.from_buffer(first)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        names = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(map(byte_of.__getitem__, x)) if byte_of.keys() >= set(x) else b"" for x in names]
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        if any(re.search(r"\S ", x.decode(errors="replace")) for x in (*self.a_bytes, *self.b_bytes)):
            raise ValueError("a vocabulary with entries of several words can't be cut at spaces")
        self.lengths = [np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes)]
        ids = [*map(str, range(max(len(self.a_bytes), len(self.b_bytes))))]
        #: Every id as text after a comma, after a bar and after a semicolon.
        self.written = np.array([[mark + x for x in ids] for mark in ",|;"], object)
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.text: list[str] = []
        self.good = np.empty(0, bool)
        self.n_a, self.n_b, self.n_groups, self.n_links, self.pairs = np.empty((5, 0), np.int64)

    def numbers(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of every text's pieces, after aligning those not met before."""
        if len(self.index) > self.most:
            self.forget()
        known = len(self.index)
        rows = [[*map(self.index.__getitem__, pieces(text))] if text else [] for text in texts]
        if new := [*islice(self.index, known, None)]:
            self.align(new)
        return rows

    def align(self, words: list[str]) -> None:
        """Aligns pieces, each taken with a space in front. Those that can't be spelled get no tokens."""
        spaced = [" " + x for x in words]
        lists = [x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)], self.b.encode(words, num_threads=1)
        good = np.ones(len(words), bool)
        for ids, table in zip(lists, (self.a_bytes, self.b_bytes)):
            spelled = lambda x: b"".join(map(table.__getitem__, x))
            if spelled(chain.from_iterable(ids)) != "".join(spaced).encode():
                good &= [spelled(x) == text.encode() for x, text in zip(ids, spaced)]
        if not good.all():
            lists = [[x if ok else [] for x, ok in zip(ids, good)] for ids in lists]
        (n_a, a), (n_b, b) = ((np.fromiter(map(len, x), np.int64, len(words)), flat(x)) for x in lists)
        a_end, b_end = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        last = last_of_group(a_end, b_end)
        # A token starts a group if it ends up elsewhere than the one before it.
        starts = [np.diff(x, prepend=-1) != 0 for x in (last[: len(a)], last[len(a):])]
        marks = np.concatenate([np.where(starts[0], 2, 0), np.where(starts[1], 1, 0)])
        order = np.argsort(last, kind="stable")
        texts = self.written[marks, np.concatenate([a, b])][order].tolist()
        until = np.cumsum(n_a + n_b).tolist()
        self.text += ["".join(texts[i:j]) for i, j in zip([0, *until], until)]
        # A's token overlaps the B tokens from the one with its first byte to the one with its last.
        low = np.searchsorted(b_end, a_end - self.lengths[0][a], side="right")
        met = np.searchsorted(b_end, a_end) - low + 1
        of = np.repeat(np.arange(len(words)), n_a)
        total = lambda x: np.bincount(of, x, len(words)).astype(np.int64)
        for name, x in (("good", good), ("n_a", n_a), ("n_b", n_b), ("n_groups", total(starts[0])), ("n_links", total(met)),
                        ("pairs", np.repeat(a, met) * len(self.b_bytes) + b[ranges(low, met)])):
            setattr(self, name, np.concatenate([getattr(self, name), x]))


@lru_cache(maxsize=1)
def aligner(first: bytes, second: bytes) -> Aligner:
    """One for each Python worker."""
    return Aligner(first, second)


def counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs (or the sum of its ``times``)."""
    if times is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sums = np.diff(np.append(starts, len(keys))) if times is None or not len(keys) else np.add.reduceat(times, starts)
    return keys[starts], sums


def nested(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from its lists' values, one after the other, and their lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def align_chunk(texts: list[str | None], tool: Aligner) -> dict[str, np.ndarray | list[str]]:
    """Counts and groups of every text, its distinct pairs and how often each is linked."""
    rows = tool.numbers(texts)
    if not tool.good.all():
        rows = [x if tool.good[x].all() else [] for x in rows]
    words = flat(rows)
    of = np.repeat(np.arange(len(rows)), [*map(len, rows)])
    out = {name: np.bincount(of, getattr(tool, name)[words], len(rows)).astype(np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    out["text"] = ["".join(map(tool.text.__getitem__, x))[1:] for x in rows]
    links = tool.n_links[words]
    linked = tool.pairs[ranges((np.cumsum(tool.n_links) - tool.n_links)[words], links)]
    # Text and pair in one number, so that one sort orders both.
    keys, out["times"] = counted(np.repeat(of, links) << 32 | linked)
    out["pairs"], out["sizes"] = keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(rows))
    return out


def align_texts(documents: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """The alignment of every text, stored with what is needed to count its pairs.

    The first row of a chunk also holds the chunk's distinct pairs in ``seen``.
    """
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast((first, second))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, chunk = aligner(*shared.value), TaskContext.get().partitionId() << 32
        for chunk, batch in enumerate(sliced(batches, most=8 << 20), chunk):
            found = align_chunk(batch.column("text").to_pylist(), tool)
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in found["text"]]
            seen, sums = counted(found["pairs"], found["times"])
            once = np.append(len(seen), np.zeros(len(batch) - 1, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[x]) for x in ("n_a", "n_b", "n_groups", "n_links")), pa.array(digests),
                 pa.array(np.full(len(batch), chunk)), nested(found["pairs"], found["sizes"], pa.int64()), nested(found["times"], found["sizes"], pa.int32()),
                 nested(seen, once, pa.int64()), nested(sums, once, pa.int64())],
                [x.split()[0] for x in ALIGNED.split(", ")])

    return keyed(documents).mapInArrow(work, ALIGNED)


def alignments(documents: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Per document, how its tokens in two vocabularies line up and how typical its pairs are.

    ``first`` is a byte-level vocabulary file of the tokenizers library, ``second`` a
    sentencepiece model; by default the two in the folder that TOKENIZER_DIR names.
    Both read the text with one space in front.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between offsets at
    which tokens of both end), n_links (overlapping tokens), n_best (links whose pair
    is the most frequent one of its second id in the corpus, ties included), count_sum
    (the corpus's counts of all links' pairs) and groups_sha256. A text that is null,
    empty or that a vocabulary can't spell has zeros and an empty digest. Repeated
    rows count and are returned each; null ids stay null; other columns are not read.
    """
    named = lambda path, name: vocabulary_bytes(path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    first, second = named(first, FIRST), named(second, SECOND)
    size = sentencepiece.SentencePieceProcessor(model_proto=second).get_piece_size()
    aligned = written(align_texts(documents, first, second), "alignments")
    seen = aligned.where(F.size("seen") > 0).select(F.col("chunk").alias("asker"), F.explode(F.arrays_zip("seen", "seen_times")).alias("x")).select("asker", F.col("x.seen").alias("pair"), F.col("x.seen_times").alias("n"))
    totals = written(seen.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % size), "pairs")
    highest = totals.groupBy("b").agg(F.max("count").alias("highest"))
    judged = totals.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = seen.select("asker", "pair").join(judged, "pair")

    def add(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("pair").to_numpy())
        count, best = (answers.column(x).to_numpy()[order] for x in ("count", "best"))
        lists = texts.column("pairs").combine_chunks()
        of = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
        at = np.searchsorted(answers.column("pair").to_numpy()[order], lists.flatten().to_numpy())
        times = texts.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
        if len(of):
            np.add.at(sums[0], of, times * best[at])
            np.add.at(sums[1], of, times * count[at])
        out = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return out.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column("groups_sha256", texts.column("groups_sha256"))

    texts = aligned.drop("seen", "seen_times")
    return texts.groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(add, RESULT)


def align_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document of the corpus."""
    return alignments(read_table(spark, folder, "documents"))
