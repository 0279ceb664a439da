"""Structured Streaming jobs: topic ─► bronze ─► silver + quarantine ─► gold.

Each job is a function that starts one streaming query with its own
checkpoint and returns it. With ``available_now=True`` a query drains what is
available and stops, which is how scheduled runs and tests drive them; without
it the query runs continuously on a processing-time trigger.

Sinks:

* bronze, silver, quarantine and dead letters are keyed tables written by
  ``foreachBatch`` with an anti-join insert (``paystream.sources.sinks``), so a
  retried or replayed batch adds nothing;
* gold tables use the append-mode file sink: with a watermark, each window is
  written once, when the watermark passes its end, and the checkpoint keeps
  open windows across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paystream.operators import card_activity, cleansing, enrichment, gold, landing, publish, repair
from paystream.schemas import BRONZE_SCHEMA, CLASSIFIED_SCHEMA, POSITION_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from paystream.sources import sinks, snapshots
from paystream.sources.tables import scan_or_empty

WATERMARK_DELAY = "10 minutes"

# Input of one micro-batch where the order of messages does not matter; a backlog is drained in several.
BATCH_BYTES = str(100 << 30)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class LayerPaths:
    """Folders of the tables and checkpoints one deployment uses."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trigger(writer, available_now: bool, every: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def with_watermark(stream: DataFrame, column: str = "kafka_timestamp", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bound window state: rows whose window closed before the watermark are dropped by later aggregates."""
    return stream.withWatermark(column, delay)


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool = True,
                  every: str = "30 seconds", fmt: str = "parquet") -> StreamingQuery:
    """Checkpointed append of a stream to a table; with a watermark, each window is written once."""
    w = df.writeStream.outputMode("append").format(fmt).option("path", path)
    w = w.option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(w, available_now, every).start()


def table_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a table incrementally: existing files first, then new ones as they land."""
    return spark.readStream.format(fmt).schema(schema).options(**(options or {})).load(path)


# bronze
# What the tables call the position of a topic message.
TOPIC_POSITION = dict(zip(POSITION_COLUMNS, ("partition", "offset"), strict=True))


def bronze_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Land the topic messages of a batch; those landed before are not parsed again."""

    def parsed(new: DataFrame) -> DataFrame:
        return landing.land(new.withColumnsRenamed(TOPIC_POSITION))

    def write(batch: DataFrame, batch_id: int) -> None:
        messages = batch.withColumnsRenamed({there: here for here, there in TOPIC_POSITION.items()})
        sinks.insert_new_positions(messages.select("value", "timestamp", *POSITION_COLUMNS), path, BRONZE_SCHEMA, finish=parsed)

    return write


def stream_bronze(topic: DataFrame, paths: LayerPaths, available_now: bool = True, every: str = "30 seconds",
                  writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Land every topic message as a bronze row, once per topic position."""
    w = topic.writeStream.foreachBatch(writer or bronze_writer(paths.table("bronze")))
    w = w.option("checkpointLocation", paths.checkpoint("bronze")).queryName("bronze")
    return _trigger(w, available_now, every).start()


# silver and quarantine
def first_valid_messages(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Stream of the ids that the cleaned table lacks, each with the position of its surviving message.

    The stream's state holds every id once: whether the cleaned table has it,
    and its earliest message of the first batch that brought one. The cleaned
    table is itself a source, so ids from anywhere else become known too, and a
    replay from a new checkpoint finds all ids known. The work of a batch
    follows the batch, not the ids ever written.
    """
    order = F.struct(F.current_timestamp().alias("batch_time"), *cleansing.ARRIVAL_ORDER)
    valid = landing.valid_rows(classified_bronze_stream(spark, paths)).select("transaction_id", F.lit(False).alias("_known"), order.alias("_first"))
    known = table_stream(spark, paths.table("silver"), SILVER_SCHEMA).select("transaction_id", F.lit(True).alias("_known"))
    seen = valid.unionByName(known, allowMissingColumns=True).groupBy("transaction_id")
    new = seen.agg(F.max("_known").alias("_known"), F.min("_first").alias("_first")).filter(~F.col("_known"))
    return new.select("transaction_id", *[F.col("_first")[c].alias(c) for c in POSITION_COLUMNS])


def silver_writer(paths: LayerPaths) -> Callable[[DataFrame, int], None]:
    """Insert the landed messages that a batch names; those a failed attempt has written are left out."""

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = scan_or_empty(batch.sparkSession, paths.table("bronze"), BRONZE_SCHEMA)
        sinks.insert_named(batch, landed, paths.table("silver"), SILVER_SCHEMA, finish=landing.classify)

    return write


def quarantine_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Rejected rows with their reason, once per topic position; an empty batch writes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # few rows out of many, so the batch is read once
        rejects = landing.rejected_rows(batch).persist()
        try:
            sinks.insert_new_positions(rejects, path, CLASSIFIED_SCHEMA)
        finally:
            rejects.unpersist()

    return write


def classified_bronze_stream(spark: SparkSession, paths: LayerPaths, max_bytes: str | None = None) -> DataFrame:
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else None
    return landing.classify(table_stream(spark, paths.table("bronze"), BRONZE_SCHEMA, options=options))


def stream_silver(spark: SparkSession, paths: LayerPaths, settled: DataFrame | None = None,
                  available_now: bool = True, every: str = "30 seconds",
                  writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Insert new valid transactions into the cleaned table; creates it (from ``settled``) on first use."""
    sinks.ensure_table(spark, paths.table("silver"), settled.select(*SILVER_COLUMNS) if settled is not None else None,
                       SILVER_SCHEMA)
    w = first_valid_messages(spark, paths).writeStream.outputMode("update").foreachBatch(writer or silver_writer(paths))
    w = w.option("checkpointLocation", paths.checkpoint("silver_ids")).queryName("silver")
    return _trigger(w, available_now, every).start()


def stream_quarantine(spark: SparkSession, paths: LayerPaths, available_now: bool = True, every: str = "30 seconds",
                      writer: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    rejects = landing.rejected_rows(classified_bronze_stream(spark, paths, max_bytes=BATCH_BYTES))
    w = rejects.writeStream.foreachBatch(writer or quarantine_writer(paths.table("quarantine")))
    w = w.option("checkpointLocation", paths.checkpoint("quarantine")).queryName("quarantine")
    return _trigger(w, available_now, every).start()


def read_quarantine(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """The quarantine table; before the first reject it reads as empty."""
    return scan_or_empty(spark, paths.table("quarantine"), CLASSIFIED_SCHEMA)


def reprocess_quarantine(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Repair quarantined messages and insert those now valid whose id the cleaned table lacks.

    Returns the inserted rows with the reason they had in quarantine. A second
    run finds their ids in the table and inserts nothing.
    """
    mended = landing.valid_rows(repair.repaired(read_quarantine(spark, paths)))
    silver = scan_or_empty(spark, paths.table("silver"), SILVER_SCHEMA)
    # stored, because the insert changes the table these rows are compared with
    recovered = cleansing.new_keys(cleansing.dedup_transactions(mended), silver).checkpoint()
    sinks.insert_new_keys(recovered.select(*SILVER_COLUMNS), paths.table("silver"), SILVER_SCHEMA)
    return recovered.select(*SILVER_COLUMNS, "quarantined_for")


# gold
GOLD = {
    "merchant_metrics": lambda s: gold.merchant_metrics(s),
    "velocity_alerts": lambda s: gold.velocity_alerts(s),
    "daily_summary": lambda s: gold.daily_summary(s),
}


# Processing-time trigger of each continuous gold stream.
GOLD_EVERY = {"merchant_metrics": "30 seconds", "velocity_alerts": "60 seconds", "daily_summary": "1 hour"}


def stream_gold(spark: SparkSession, paths: LayerPaths, name: str, available_now: bool = True,
                every: str | None = None) -> StreamingQuery:
    """Windowed gold aggregate over the cleaned table, appended once per closed window."""
    every = every or GOLD_EVERY[name]
    silver = with_watermark(table_stream(spark, paths.table("silver"), SILVER_SCHEMA))
    return append_stream(GOLD[name](silver), paths.table(name), paths.checkpoint(name), name, available_now, every)


def read_gold(spark: SparkSession, paths: LayerPaths, name: str) -> DataFrame:
    return spark.read.parquet(paths.table(name))


# card profiles
def stream_card_profiles(spark: SparkSession, paths: LayerPaths, available_now: bool = True, every: str = "1 minute",
                         max_files: int | None = None) -> StreamingQuery:
    """Keep one row per card current as cleaned payments arrive.

    The stream's state holds the cards' totals, so a batch reads only its own
    payments, however late they are. The stored table is written anew after
    each batch: its size follows the number of cards, not of payments.
    """
    options = {"maxFilesPerTrigger": str(max_files)} if max_files else {"maxBytesPerTrigger": BATCH_BYTES}
    silver = table_stream(spark, paths.table("silver"), SILVER_SCHEMA, options=options)
    w = card_activity.card_profiles(silver).writeStream.outputMode("complete")
    w = w.foreachBatch(snapshots.snapshot_writer(paths.table("card_profiles")))
    w = w.option("checkpointLocation", paths.checkpoint("card_profiles")).queryName("card_profiles")
    return _trigger(w, available_now, every).start()


def read_card_profiles(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """The current profiles; before the first payment there are none."""
    stored = snapshots.read_latest(spark, paths.table("card_profiles"))
    return stored if stored is not None else card_activity.card_profiles(spark.createDataFrame([], SILVER_SCHEMA))


# dead letters, enrichment, bounded-state dedup
def dead_letter_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spread = batch.repartition("partition", "offset")
        letters = publish.dead_letters(landing.rejected_rows(landing.classify(landing.land(spread)))).persist()
        try:
            sinks.insert_new_positions(letters, path, DEAD_LETTER_SCHEMA)
        finally:
            letters.unpersist()

    return write


def stream_dead_letters(spark: SparkSession, topic: DataFrame, paths: LayerPaths, available_now: bool = True,
                        every: str = "30 seconds") -> StreamingQuery:
    """Classify topic messages as they arrive and write each reject once to the dead-letter folder."""
    w = topic.writeStream.foreachBatch(dead_letter_writer(paths.table("dead_letters")))
    w = w.option("checkpointLocation", paths.checkpoint("dead_letters")).queryName("dead_letters")
    return _trigger(w, available_now, every).start()


def stream_enriched_silver(spark: SparkSession, paths: LayerPaths, merchants: DataFrame, available_now: bool = True,
                           every: str = "30 seconds") -> StreamingQuery:
    """Stream-to-static lookup of each new cleaned row in the merchant directory."""
    silver = table_stream(spark, paths.table("silver"), SILVER_SCHEMA)
    enriched = enrichment.enrich_merchants(silver, merchants)
    return append_stream(
        enriched, paths.table("enriched_silver"), paths.checkpoint("enriched_silver"), "enriched_silver", available_now, every
    )


def stream_dedup_within_watermark(spark: SparkSession, paths: LayerPaths, available_now: bool = True,
                                  every: str = "30 seconds", delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Valid bronze rows, first copy of each transaction id, with dedup state kept ``delay`` past the watermark.

    State stays bounded, unlike the cleaned table's unbounded anti-join; a copy
    arriving after its id's state expired passes again.
    """
    valid = landing.valid_rows(classified_bronze_stream(spark, paths))
    deduped = with_watermark(valid, delay=delay).dropDuplicatesWithinWatermark(["transaction_id"])
    name = "dedup_within_watermark"
    return append_stream(deduped, paths.table(name), paths.checkpoint(name), name, available_now, every)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
