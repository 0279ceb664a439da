"""Session helpers for jobs launched from the command line or tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "paystream", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the input (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # stream state, such as the ids already cleaned, may outgrow memory
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a new local folder; on a
    cluster a machine-local folder would not survive a lost executor, so an
    unset setting is an error there.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this job")
        root = tempfile.mkdtemp(prefix="paystream-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return context.getCheckpointDir() or root
