"""Streaming jobs as runnable units: each takes (spark, tables_dir) and returns its output table.

A run lands the topic export found in ``tables_dir`` through the streaming
pipeline into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``), seeds the cleaned table from
``settled_transactions``, runs every query with an available-now trigger, and
returns the resulting table read back as a batch DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import publish, quality
from paystream.plans.layers import PaymentLayers
from paystream.schemas import BRONZE_COLUMNS, CLASSIFIED_COLUMNS, EVENT_COLUMNS, POSITION_COLUMNS, SILVER_COLUMNS
from paystream.session import checkpoint_root
from paystream.sources.tables import PAYMENT_MESSAGES, TableSet
from paystream.sources.topic import topic_stream, write_topic
from paystream.streaming import pipeline
from paystream.streaming.pipeline import LayerPaths


def new_run(spark: SparkSession) -> LayerPaths:
    """A fresh deployment folder for one run, inside the shared checkpoint folder."""
    return LayerPaths(f"{checkpoint_root(spark).rstrip('/')}/paystream-runs/{uuid.uuid4().hex}")


def topic(spark: SparkSession, tables: TableSet) -> DataFrame:
    """The topic export as a stream. Its files may be few and large: the sinks spread each micro-batch for parsing."""
    return topic_stream(spark, tables.path(PAYMENT_MESSAGES), options={"maxBytesPerTrigger": pipeline.BATCH_BYTES})


def ingest(spark: SparkSession, tables_dir: str, paths: LayerPaths | None = None) -> LayerPaths:
    """Land the topic and clean it: bronze, then silver and quarantine, each from its own checkpoint."""
    tables = TableSet(tables_dir)
    paths = paths or new_run(spark)
    pipeline.run(pipeline.stream_bronze(topic(spark, tables), paths))
    pipeline.run(pipeline.stream_silver(spark, paths, settled=tables.settled(spark)))
    pipeline.run(pipeline.stream_quarantine(spark, paths))
    return paths


def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = new_run(spark)
    pipeline.run(pipeline.stream_bronze(topic(spark, TableSet(tables_dir)), paths))
    return spark.read.parquet(paths.table("bronze")).select(*BRONZE_COLUMNS)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = ingest(spark, tables_dir)
    return pipeline.read_quarantine(spark, paths).select(*CLASSIFIED_COLUMNS)


def refine_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = ingest(spark, tables_dir)
    return spark.read.parquet(paths.table("silver")).select(*SILVER_COLUMNS)


def _gold(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    paths = ingest(spark, tables_dir)
    pipeline.run(pipeline.stream_gold(spark, paths, name))
    return pipeline.read_gold(spark, paths, name)


def stream_merchant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "merchant_metrics")


def stream_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "velocity_alerts")


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold(spark, tables_dir, "daily_summary")


def daily_close(spark: SparkSession, tables_dir: str, gate: bool = False, paths: LayerPaths | None = None) -> DataFrame:
    """Take in new messages, bring the daily summary up to date, then reconcile the layers.

    ``paths`` names the deployment folder that nightly runs share: each run
    continues from the tables and checkpoints of the one before. Without it
    the run starts from nothing in a new folder.

    Returns the one-row reconciliation. With ``gate=True`` (the nightly
    command) a failed reconciliation raises ``ReconciliationFailed`` after
    the summary has been written, so the scheduler marks the run failed.
    """
    paths = ingest(spark, tables_dir, paths)
    pipeline.run(pipeline.stream_gold(spark, paths, "daily_summary"))
    bronze = spark.read.parquet(paths.table("bronze"))
    silver = spark.read.parquet(paths.table("silver"))
    check = quality.reconcile(bronze, pipeline.read_quarantine(spark, paths), silver)
    if gate:
        quality.require_passed(check.first())
    return check


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine of a topic export to a new dead-letter folder and return what it holds."""
    target = new_run(spark).table("dead_letters")
    publish.dead_letters(PaymentLayers(spark, tables_dir).quarantine).write.parquet(target)
    return spark.read.parquet(target)


def reprocess_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean a topic export, then repair its quarantine and insert what is now valid."""
    return pipeline.reprocess_quarantine(spark, ingest(spark, tables_dir))


def republish_and_rebuild(spark: SparkSession, tables_dir: str, partitions: int = 3) -> DataFrame:
    """Publish the cleaned history to a new topic in card order, then land and clean it from there into empty tables."""
    paths = new_run(spark)
    folder = f"{paths.root}/topic"
    write_topic(publish.in_card_order(TableSet(tables_dir).settled(spark), partitions), folder)
    pipeline.run(pipeline.stream_bronze(topic_stream(spark, folder), paths))
    pipeline.run(pipeline.stream_silver(spark, paths))
    pipeline.run(pipeline.stream_quarantine(spark, paths))
    rebuilt = spark.read.parquet(paths.table("silver"))
    return rebuilt.select("transaction_id", *[c for c in EVENT_COLUMNS if c != "transaction_id"], *POSITION_COLUMNS, "kafka_timestamp", "is_late")


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = new_run(spark)
    pipeline.run(pipeline.stream_dead_letters(spark, topic(spark, TableSet(tables_dir)), paths))
    return pipeline.scan_or_empty(spark, paths.table("dead_letters"), pipeline.DEAD_LETTER_SCHEMA)


def stream_enriched_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = ingest(spark, tables_dir)
    merchants = TableSet(tables_dir).merchants(spark)
    pipeline.run(pipeline.stream_enriched_silver(spark, paths, merchants))
    return spark.read.parquet(paths.table("enriched_silver"))


def stream_card_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = ingest(spark, tables_dir)
    pipeline.run(pipeline.stream_card_profiles(spark, paths))
    return pipeline.read_card_profiles(spark, paths)


def dedup_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = new_run(spark)
    pipeline.run(pipeline.stream_bronze(topic(spark, TableSet(tables_dir)), paths))
    pipeline.run(pipeline.stream_dedup_within_watermark(spark, paths))
    return spark.read.parquet(paths.table("dedup_within_watermark"))
