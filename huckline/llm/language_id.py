"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each bit a binary classifier on
hashed letter n-grams tells the languages with +1 from those with -1: it adds up
the log odds of a text's n-grams, whose counts come from all labelled documents.
Decoding compares the bits' log odds with every codeword under the logistic loss,
each bit weighted by how well it separates the languages, and takes the nearest
codeword. If the runner-up is almost as near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.text import as_bytes, map_texts, read_table
from huckline.session import share_package

FEATURES = 1 << 14
UNKNOWN = "und"
#: Bytes of ASCII that are no letters count as a gap between words; letters are lower-cased.
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def ngram_places(text: bytes) -> np.ndarray:
    """The hashed place of every three-byte n-gram of the text's words, gaps included."""
    x = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    packed = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to six languages get every way to part them in two. More get seeded random
    bits, enough of them that rows differ widely, each parting the languages.
    """
    if n < 2:
        return np.ones((n, 0))
    if n <= 6:
        return np.array([(1, *x) for x in product((1, -1), repeat=n - 1)][1:]).T.astype(float)
    bits = np.random.default_rng(7).choice([1.0, -1.0], (n, 15 * int(np.ceil(np.log2(n)))))
    bits = bits[:, np.abs(bits.sum(axis=0)) < n]
    return bits


class LanguageCode(NamedTuple):
    """What a prediction needs; its size follows the number of languages, not of documents."""

    languages: list[str]
    words: np.ndarray  # languages x bits
    odds: np.ndarray  # n-grams x bits
    weights: np.ndarray  # bits

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, share of the evidence for it (0 to 1) and whether the runner-up is close."""
        if not self.languages:
            return UNKNOWN, 0.0, True
        places = ngram_places(text)
        # Neighbouring n-grams overlap, so a third of them counts as independent.
        bits = self.odds[places].sum(axis=0, dtype=float) / 3
        loss = np.logaddexp(0, -self.words * bits) @ self.weights
        share = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(share[best] / share.sum())
        return self.languages[best], score, score < 0.6


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """(lang, place, n) over whole texts, added up within each task before they are shuffled."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), as_bytes(batch)):
                counts = totals.setdefault(lang, np.zeros(FEATURES, np.int64))
                counts += np.bincount(ngram_places(text), minlength=FEATURES)
        for lang, counts in totals.items():
            places = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places, pa.int32()), pa.array(counts[places])],
                                             ["lang", "place", "n"])

    return map_texts(labelled, work, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, most_languages: int = 500) -> LanguageCode:
    """Learns from every row of (lang, text) in which both are given and the text has a letter.

    The driver gets one count for each language and n-gram place: at most
    ``most_languages`` times 16,384 numbers. With more labels than that the input
    is no language column, and an error says so.
    """
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counted = ngram_counts(labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))))
    rows = counted.groupBy("lang").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("n")).orderBy("lang").limit(most_languages + 1).collect()
    if len(rows) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    shares = np.full((len(rows), FEATURES), 0.5)
    for row, found in zip(shares, rows):
        row[found["places"]] += found["n"]
    shares /= shares.sum(axis=1, keepdims=True)
    words = codewords(len(rows))
    side = lambda sign: ((words == sign).T / np.maximum((words == sign).sum(axis=0), 1)[:, None]) @ shares  # bits x n-grams
    plus, minus = side(1), side(-1)
    odds = np.log(plus / minus)
    apart = ((plus - minus) * odds).sum(axis=1)  # the bit's mean evidence for an n-gram
    weights = apart / apart.sum() if len(apart) else apart
    return LanguageCode([r["lang"] for r in rows], words, odds.T.astype(np.float32), weights * max(1, np.log2(max(len(rows), 2))))


def identify_languages(documents: DataFrame, code: LanguageCode) -> DataFrame:
    """The columns of ``documents`` with lang_pred, score and ambiguous after them.

    Only the text is looked at. A null text, or one without a letter, is ``und``
    with score 0. Columns of these three names that the input has are replaced.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    known = documents.drop("lang_pred", "score", "ambiguous")
    if not code.languages:
        return known.selectExpr("*", f"'{UNKNOWN}' AS lang_pred", "0D AS score", "true AS ambiguous")
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(code)

    @F.pandas_udf(schema)
    def predict(texts):
        return pd.DataFrame([shared.value.predict(x.encode()) for x in texts], columns=["lang_pred", "score", "ambiguous"])

    # A text without letters gets an empty one, and its prediction is put aside.
    lettered = has_letter(F.col("text"))
    text = F.when(lettered, F.col("text").cast("string")).otherwise("")
    # The input's columns travel as one, whatever they are called.
    found = documents.select(F.struct(*[F.col(f"`{x}`") for x in known.columns]).alias("document"), predict(text).alias("found"), lettered.alias("lettered"))
    return found.select("document.*",
                        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
                        (~F.col("lettered") | F.col("found.ambiguous")).alias("ambiguous"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``part`` when divided by ``parts``; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string")) % parts == part, F.lit(False))


def predict_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    code = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "text", "held_out"), code).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
