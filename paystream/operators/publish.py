"""Encode tables as keyed JSON messages for a topic (replay, backfill, dead letters)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.encode import dead_letter_json, event_json
from paystream.operators.ordering import numbered, placed


def publish_events(df: DataFrame, key: str = "card_id") -> DataFrame:
    """Each row as (transaction_id, key, value): the ten event fields as JSON, NULLs omitted."""
    return df.select("transaction_id", F.col(key).cast("string").alias("key"), event_json().alias("value"))


def dead_letters(rejected: DataFrame) -> DataFrame:
    """Rejected rows as dead-letter messages keyed by transaction id, with reason and raw text."""
    return rejected.select(
        "kafka_partition",
        "kafka_offset",
        F.col("transaction_id").alias("key"),
        dead_letter_json().alias("value"),
    )


def in_card_order(payments: DataFrame, partitions: int) -> DataFrame:
    """Payments as topic messages with their place on a new topic of ``partitions`` partitions.

    A card's messages share a partition, in which offsets run from 0 without
    gaps by (time, transaction id).
    """
    messages = payments.select(
        F.pmod(F.xxhash64("card_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("kafka_timestamp").alias("timestamp"),
        "transaction_id",
        F.col("card_id").alias("key"),
        event_json().alias("value"),
    )
    stored = placed(messages, ["partition"], ["timestamp", "transaction_id"]).checkpoint()
    return numbered(stored, ["partition"], "offset")
