"""Tables that are replaced as a whole, kept as numbered snapshots.

Each version is written to a folder of its own, so readers never see half a
version and a crash while writing leaves the last one in place. Only folders
that Spark has marked as complete count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Complete versions a writer leaves for readers that have just opened one.
KEPT = 2


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Complete versions of a table by number, oldest first."""
    fs, folder = _folder(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [n for n in names if fs.exists(_folder(spark, f"{path}/{n}/_SUCCESS")[1])]
    return {int(n.split("-")[0]): f"{path}/{n}" for n in sorted(done, key=lambda n: int(n.split("-")[0]))}


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None before the first."""
    found = list(versions(spark, path).values())
    return spark.read.parquet(found[-1]) if found else None


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write the table as of each micro-batch; a batch that is already stored changes nothing.

    Versions that this writer made are removed once ``KEPT`` newer ones exist.
    Those of earlier runs stay until somebody removes them.
    """
    written: list[str] = []

    def write(table: DataFrame, batch_id: int) -> None:
        spark = table.sparkSession
        if batch_id in versions(spark, path):
            return
        target = f"{path}/{batch_id}-{uuid.uuid4().hex}"
        table.write.parquet(target)
        written.append(target)
        while len(written) > KEPT:
            fs, old = _folder(spark, written.pop(0))
            fs.delete(old, True)

    return write
