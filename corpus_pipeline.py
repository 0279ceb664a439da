"""From raw documents to packed training sequences, one stage after the other.

Every stage is a function of (spark, docs, tables_dir) that returns a
DataFrame; it is written as Parquet and read again as the ``docs`` of the next
one. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.llm import exact_dedup, packing, pseudonyms, quality_rules, shingle_join, tables


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the proven cutoffs."""
    return quality_rules.keep_good(docs, tables.read(spark, tables_dir, "labels"))


def single_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def single_versions(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def without_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    return pseudonyms.pseudonymised(docs, pseudonyms.session_key(spark))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", single_copies),
    ("near-duplicate join", single_versions),
    ("pseudonyms", without_personal_values),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
