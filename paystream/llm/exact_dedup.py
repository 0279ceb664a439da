"""Exact de-duplication of documents whose texts differ at most in white space.

Texts are grouped by a 128-bit hash together with the text itself, so the
aggregate compares bytes inside a hash group and a hash collision can never
join two texts. Copies collapse within each task before the shuffle, so a
group holding a large part of all rows costs one row per task.

Defined results: a null text counts as empty; rows that repeat an id and its
text count as copies of each other and one of them stays; rows without an id
stay only where no copy has one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables

# every run of white space but a single space; replacing just these is enough
_WHITE_RUN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _WHITE_RUN, " ")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("_text")).withColumn("_hash", F.unhex(F.md5("_text")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which copy stays, how many there are, whether this one stays."""
    rows = _digests(docs, id_col, text_col)
    groups = (
        rows.groupBy("_hash", "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = (
        rows.select("doc_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
        .groupBy("doc_id", "_hash", "text_sha256")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        members.join(groups, ["_hash", "text_sha256"])
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    stay = duplicate_groups(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _WHITE_RUN, " ")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), F.sha2(text, 256).alias("_sha"))
    joined = rows.alias("d").join(stay.alias("s"), F.expr("d._id <=> s._id AND d._sha = s._sha"), "left_semi")
    return joined.dropDuplicates(["_id", "_sha"]).select("_row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents, and which of them stay."""
    return duplicate_groups(tables.read(spark, tables_dir, "documents"))
