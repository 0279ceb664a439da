"""Where the input tables live and how to read them.

A ``TableSet`` names one folder holding the landed topic and the reference
tables, each as ``<name>.parquet``. Reads are plain ``spark.read`` scans, so
filters and column selections reach the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_MESSAGES = "payment_messages"
SETTLED_TRANSACTIONS = "settled_transactions"
MERCHANT_DIRECTORY = "merchant_directory"
FAULT_LOG = "fault_log"


@dataclass(frozen=True)
class TableSet:
    """A folder of Parquet tables, ``<folder>/<name>.parquet``."""

    folder: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.{self.fmt}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.path(name))

    def messages(self, spark: SparkSession) -> DataFrame:
        return spread(self.read(spark, PAYMENT_MESSAGES), ("partition", "offset"))

    def settled(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, SETTLED_TRANSACTIONS)

    def merchants(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, MERCHANT_DIRECTORY)

    def fault_log(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, FAULT_LOG)


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A snapshot of any layer."""
    return spark.read.format(fmt).load(path)


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A snapshot of a table that may not have been written yet; missing reads as empty."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except Exception as err:  # the table has no files yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def spread(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Use every core on a scan that yields fewer partitions than the cluster has cores.

    A large unsplittable file (one Parquet row group, a gzip file) reads as one
    task; parsing its JSON then runs on one core. Hash-partitioning on
    ``keys`` spreads the work deterministically (a retried task sees the same
    rows, with no sort), and a later de-duplication on those keys reuses the
    partitioning instead of shuffling again. Scans that already yield enough
    partitions, as any large table does, are returned unchanged.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a session without a SparkContext (Spark Connect): leave the plan as it is
        return df
    if partitions < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df
