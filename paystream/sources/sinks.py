"""Idempotent table writers for micro-batches.

Plain Parquet has no MERGE, so every keyed sink is an anti-join followed by
an append: a batch inserts only keys the table does not hold yet. A retried
batch (after a crash between the write and the checkpoint commit) and a
replay from a fresh checkpoint therefore add nothing, and a file stream
reading the table downstream never sees a row twice.

The anti-join reads only the key columns of the table, and first narrows
them to the keys of the batch, so history is not shuffled:

* position keys (partition, offset) grow with time, so the table scan is
  filtered to the batch's offset range in each topic partition and Parquet
  statistics skip old files;
* transaction ids are random. The cleaning stream keeps the ids it has seen in
  its state and names the new ones by position, so it too reads only offset
  ranges. Single inserts semi-join the table's id column with their ids.

Each table has one kind of writer (these batch appends), so batch readers
and file-stream readers see the same files. The design assumes one writer
per table; use a transactional table format where several writers share one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.schemas import POSITION_COLUMNS
from paystream.sources.tables import scan_or_empty

# Most topic partitions whose offset ranges are pushed to the scan one by one.
MAX_RANGE_TERMS = 1024


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_table(spark: SparkSession, path: str, initial: DataFrame | None, schema: T.StructType) -> None:
    """Create the table on first use, from ``initial`` rows or empty."""
    if table_exists(spark, path):
        return
    rows = initial if initial is not None else spark.createDataFrame([], schema)
    rows.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def within_offsets(batch: DataFrame, positions: Sequence[str] = POSITION_COLUMNS) -> Column | None:
    """A filter for the offsets that a batch spans in each topic partition, or None for an empty batch."""
    partition_col, offset_col = positions
    # one row per topic partition in the batch: bounded by the topic's partition count
    bounds = batch.groupBy(partition_col).agg(F.min(offset_col).alias("lo"), F.max(offset_col).alias("hi")).collect()
    if not bounds:
        return None
    if len(bounds) > MAX_RANGE_TERMS:
        return F.col(offset_col).between(min(b["lo"] for b in bounds), max(b["hi"] for b in bounds))
    return reduce(or_, [(F.col(partition_col) == F.lit(b[partition_col])) & F.col(offset_col).between(b["lo"], b["hi"]) for b in bounds])


def insert_new_positions(rows: DataFrame, path: str, schema: T.StructType, positions: Sequence[str] = POSITION_COLUMNS,
                         finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append rows whose topic position the table lacks; copies within the batch land once.

    ``finish`` turns the new rows into those of the table. It runs behind the
    comparison, so costly columns are computed for new rows only and are not
    shuffled, and on every core, however few files the batch came in.
    """
    positions = list(positions)
    in_range = within_offsets(rows, positions)
    if in_range is None:
        return
    existing = scan_or_empty(rows.sparkSession, path, schema).filter(in_range).select(*positions)
    new = rows.repartition(*positions).dropDuplicates(positions).join(existing, on=positions, how="left_anti")
    append(finish(new) if finish else new, path)


def insert_named(named: DataFrame, source: DataFrame, path: str, schema: T.StructType, key: str = "transaction_id",
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the ``source`` rows that ``named`` lists by key and topic position, unless the table holds them.

    Source and table are read only within the offsets that ``named`` spans.
    ``finish`` adds the columns that the source lacks, to the listed rows only.
    """
    on = [key, *POSITION_COLUMNS]
    # dealt out as the joins below need it
    named = named.select(*on).repartition(*on).persist()
    try:
        in_range = within_offsets(named)
        if in_range is None:
            return
        existing = scan_or_empty(named.sparkSession, path, schema).filter(in_range).select(*on)
        rows = source.filter(in_range).join(named.join(existing, on=on, how="left_anti"), on=on, how="left_semi")
        append((finish(rows) if finish else rows).select(*schema.fieldNames()), path)
    finally:
        named.unpersist()


def insert_new_keys(batch: DataFrame, path: str, schema: T.StructType, keys: Sequence[str] = ("transaction_id",)) -> None:
    """Append rows whose key the table lacks (insert-only; existing rows are never updated).

    Every key ever written is checked. Only the batch's keys are kept between
    the two reads of the batch, not its rows.
    """
    spark = batch.sparkSession
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct().persist()
    try:
        existing = scan_or_empty(spark, path, schema).select(*keys).join(batch_keys, on=keys, how="left_semi")
        append(batch.join(existing, on=keys, how="left_anti"), path)
    finally:
        batch_keys.unpersist()
