"""Prepares a corpus for training a language model, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns what it keeps. All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huckline.llm.bpe import encode_documents
from huckline.llm.decontaminate import find_contamination
from huckline.llm.language_id import UNKNOWN, identify_languages, learn_languages
from huckline.llm.simhash import near_duplicates
from huckline.llm.substring_dedup import remove_repeats
from huckline.llm.text import key_columns, read_table, written


def with_names(documents: DataFrame) -> DataFrame:
    """Each row as one column, so its columns may have any names, and two without nulls that name the document.

    Those are its id as text and its text's hash.
    """
    doc_id, text_key = key_columns()
    return documents.select(F.struct("*").alias("document"), F.coalesce(doc_id.cast("string"), F.lit("")).alias("id"), text_key.alias("text_key"))


def named(found: DataFrame) -> DataFrame:
    """The same two columns of an operator's result, once for each document."""
    return found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text_key").distinct()


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter, null and empty texts among them, and those whose language is ambiguous."""
    found = identify_languages(documents.select("text", F.struct("*").alias("document")), learn_languages(documents))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("document.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near copies, the one with the smallest id.

    Texts without words are near copies of each other. A document without an id stays
    only if no other of its group has one.
    """
    kept = named(near_duplicates(documents).where("first"))
    # Rows equal in id and text are copies too. The window shares the join's partitioning.
    copy = F.row_number().over(Window.partitionBy("id", "text_key").orderBy("id"))
    return with_names(documents).join(kept, ["id", "text_key"], "left_semi").withColumn("copy", copy).where("copy = 1").select("document.*")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Removes passages that occur more than once; n_chars follows the text. Null texts stay null."""
    rest = F.struct(*[F.col(f"`{x}`") for x in documents.columns if x != "text"])
    cut = remove_repeats(documents.select("doc_id", "text", rest.alias("document")))
    new = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return cut.select(*[new.get(x, F.col("document").getField(x)).alias(x) for x in documents.columns])


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    leaks = named(find_contamination(documents, read_table(spark, folder, "benchmark")).where("n_hit > 0"))
    return with_names(documents).join(leaks, ["id", "text_key"], "left_anti").select("document.*")


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to. Null and empty texts have none."""
    return encode_documents(documents).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next reads it."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name)
    return documents
