"""Cut documents into shards of nearly equal bytes without separating equal texts.

Method: minimax contiguous partition. Texts fall into a fixed number of atomic
groups by their hash, so equal texts always share a group. The groups are laid
out largest first; a binary search finds the smallest capacity at which the
greedy check needs no more shards than asked for, and the first shard is cut
there. The search repeats for the groups that remain, so one oversized group
(a text copied into a third of all rows) fills a shard of its own and the
others still come out even.

Only the fixed list of group sizes (65,536 numbers at most) reaches the driver,
whatever the size of the input.

Defined results: a null text has no bytes; a null id is kept as a row like any
other; repeated rows are separate rows of one group; an empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import tables
from paystream.llm.ranks import number_within

GROUPS = 1 << 16
ROW_OVERHEAD = 16
SHARDS = 40


def _cut(sums: list[int], start: int, capacity: int) -> int:
    """Where a shard that begins at group ``start`` must end to stay within ``capacity``."""
    return bisect_right(sums, sums[start] + capacity, lo=start) - 1


def _fits(sums: list[int], start: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        start = _cut(sums, start, capacity)
        if start == len(sums) - 1:
            return True
    return False


def smallest_capacity(sums: list[int], start: int, shards: int) -> int:
    """The least capacity at which ``shards`` contiguous shards hold all groups from ``start`` on.

    ``sums`` are the running totals of the group sizes, beginning with 0.
    """
    low, high = 0, sums[-1] - sums[start]
    while low < high:
        middle = (low + high) // 2
        if _fits(sums, start, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of every group, for groups laid out in the given order."""
    sums = [0, *accumulate(sizes)]
    start, out = 0, []
    for shard in range(shards):
        end = _cut(sums, start, smallest_capacity(sums, start, shards - shard))
        out += [shard] * (end - start)
        start = end
    return out


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, shard, slot``; slots are gapless within a shard."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("_group"),
    )
    rows = tables.keep(rows, "shard-rows")
    groups = rows.groupBy("_group").agg(F.sum("size").alias("size")).toPandas()
    groups = groups.sort_values(["size", "_group"], ascending=[False, True])
    placed = pd.DataFrame({"_group": groups["_group"], "shard": contiguous_shards(groups["size"].tolist(), shards)})
    # at most GROUPS rows of two integers
    plan = F.broadcast(spark.createDataFrame(placed.astype("int32"), "_group int, shard int"))
    return number_within(rows.join(plan, "_group"), ["shard"], ["doc_id", "text_crc32", "size"], "slot").drop("_group")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents themselves as one folder per shard."""
    placed = shard_by_bytes(docs, shards, id_col, text_col).select(F.col("doc_id").alias(id_col), "shard").distinct()
    docs.join(placed, id_col).write.partitionBy("shard").parquet(path)


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of all documents with nearly equal bytes."""
    placed = shard_by_bytes(tables.read(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
