"""Preparation of a text corpus for training: from raw documents to packed token sequences.

Poor and toxic texts go, one document of each group of near copies stays,
secrets are blanked out, and what is left is packed into sequences.  Every
stage takes the documents its predecessor kept and a folder of tables, from
which the toxicity stage learns its lexicon.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import packing, quality, secret_scan, simhash, toxicity
from gridlens.llm.bpe import tokenizer_file
from gridlens.llm.texts import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text passes the quality rules."""
    return quality.keep_good(docs)


def toxicity_filter(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic by the lexicon learned from the labelled documents."""
    return toxicity.keep_civil(docs, toxicity.lexicon_of(spark, tables_dir))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: word shingles of 4, at most 4 differing bits."""
    return simhash.without_near_copies(docs, shingle=4, radius=4)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each secret in their text replaced by its kind."""
    return secret_scan.without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near copies", near_copies),
    ("secrets", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
