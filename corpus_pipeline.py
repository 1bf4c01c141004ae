"""Prepares the documents for training: filtered, without duplicates or leaks, and tokenised.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, root)`` and returns a DataFrame
that is written before the next step reads it, so a lost executor never repeats earlier steps.  All
steps but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.byte_bpe import encode_documents, read_ranks
from wxlake.llm.decontamination import drop_leaking
from wxlake.llm.near_duplicates import drop_near_duplicates
from wxlake.llm.repeated_passages import drop_repeats
from wxlake.llm.text import read_table, saved
from wxlake.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, does not reject."""
    return drop_toxic(docs, read_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages of over 50 words that occur more than once, and their new lengths.

    Of 1,000 runs of 51 words, 999 have 150 bytes or more.
    """
    clean = drop_repeats(docs, span=150, words=51)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    return drop_leaking(docs, read_table(spark, root, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("tokens", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the documents under ``root``; returns the tokenised corpus."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
