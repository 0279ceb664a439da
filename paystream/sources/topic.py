"""Topic sources: the payment topic as a batch table or as a stream.

In production the topic is Kafka (``format="kafka"``); the same column layout
also arrives from a landed export of the topic (Parquet), which is what the
file-stream path reads. Both give ``key, value, topic, partition, offset,
timestamp, timestampType``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.payload import utf8_text
from paystream.schemas import TOPIC_SCHEMA

TOPIC = "card-auth-events"


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Subscribe to the topic from its first position.

    ``fmt="kafka"`` reads a live topic (``options`` carry
    ``kafka.bootstrap.servers`` and ``subscribe``); a file format reads a
    landed export. A single file is read through its folder with a name
    filter, because a file stream needs a directory.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", starting)
        return reader.options(**opts).load()
    reader = reader.schema(TOPIC_SCHEMA).options(**opts)
    if path is not None and is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or ".")
    return reader.load(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path is a single file, on any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(found) and files.getFileStatus(found).isFile()


def write_topic(messages: DataFrame, path: str | None = None, topic: str = TOPIC, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> None:
    """Append ``messages(key, value, partition, offset, timestamp)`` to a topic.

    A file format writes an export that ``topic_stream`` and batch readers take
    in. ``fmt="kafka"`` needs the connector and ``kafka.bootstrap.servers`` in
    ``options``; the broker then numbers the messages in the order it receives
    them, so each partition is sent by one task, sorted by offset.
    """
    key, value = (F.col(c).cast("binary").alias(c) for c in ("key", "value"))
    if fmt == "kafka":
        sent = messages.repartition("partition").sortWithinPartitions("partition", "offset")
        sent.select(key, value, "partition", F.lit(topic).alias("topic")).write.format(fmt).options(**(options or {})).save()
        return
    rows = messages.select(key, value, F.lit(topic).alias("topic"), "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))
    rows.write.mode("append").format(fmt).options(**(options or {})).save(path)


def decode_messages(topic: DataFrame) -> DataFrame:
    """Key and value as text, with the position; nothing parsed or filtered."""
    return topic.select(
        utf8_text(F.col("key")).alias("kafka_key"),
        utf8_text(F.col("value")).alias("kafka_value"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
    )
