"""Audits of the topic itself: completeness, freshness, ordering and skew.

Per-partition sequential questions (the previous offset, the newest
timestamp so far) are answered without putting a whole topic partition in
one task: offsets are cut into fixed blocks of ``BLOCK`` positions. Offsets
are unique within a partition, so one (partition, block) group never holds
more than ``BLOCK`` rows. A window function works inside each block, and a
small per-block summary carries values across block boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timebuckets import MINUTE, bucket_start, hour_start, seconds_between, shift

# Offsets per block; bounds the rows of one window group.
BLOCK = 1 << 20


def _distinct_messages(topic: DataFrame, *columns: str) -> DataFrame:
    return topic.select("partition", "offset", *columns).dropDuplicates(["partition", "offset"])


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.floor(F.col("offset") / F.lit(BLOCK)).cast("long"))


def offset_gaps(topic: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's offset range."""
    offsets = _with_block(_distinct_messages(topic))
    in_block = Window.partitionBy("partition", "block").orderBy("offset")
    inner = (
        offsets.withColumn("prev", F.lag("offset").over(in_block))
        .filter(F.col("offset") - F.col("prev") > F.lit(1))
        .select("partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    # across block boundaries: the last offset of the previous non-empty block
    blocks = offsets.groupBy("partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    by_block = Window.partitionBy("partition").orderBy("block")
    across = (
        blocks.withColumn("prev_hi", F.lag("hi").over(by_block))
        .filter(F.col("lo") - F.col("prev_hi") > F.lit(1))
        .select("partition", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + F.lit(1))


def partition_freshness(topic: DataFrame) -> DataFrame:
    """Per partition: distinct offsets, offset range, newest timestamp, timestamp of the last offset."""
    rows = _distinct_messages(topic, "timestamp")
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
        F.max_by("timestamp", "offset").alias("last_offset_timestamp"),
    )


def prior_max_timestamp(topic: DataFrame) -> DataFrame:
    """Each distinct message with ``prior_max``: newest timestamp at a lower offset of its partition."""
    rows = _with_block(_distinct_messages(topic, "timestamp"))
    before = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_block_max", F.max("timestamp").over(before))
    # newest timestamp of all earlier blocks: a prefix maximum over the per-block summary
    blocks = rows.groupBy("partition", "block").agg(F.max("timestamp").alias("block_max"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("partition", "block", F.max("block_max").over(earlier).alias("carry_max"))
    joined = rows.join(carry, on=["partition", "block"], how="left")
    return joined.select(
        "partition",
        "offset",
        "timestamp",
        F.greatest(F.col("in_block_max"), F.col("carry_max")).alias("prior_max"),
    )


def out_of_order_messages(topic: DataFrame, tolerance_seconds: int = 10 * MINUTE) -> DataFrame:
    """Messages whose timestamp trails an earlier offset of their partition by more than the tolerance."""
    rows = prior_max_timestamp(topic)
    lag = seconds_between(F.col("prior_max"), F.col("timestamp"))
    return rows.filter(lag > F.lit(float(tolerance_seconds))).select(
        "partition", "offset", "timestamp", lag.alias("lag_seconds")
    )


def partition_hourly_volume(topic: DataFrame) -> DataFrame:
    """Messages and payload bytes per partition and UTC hour."""
    rows = _distinct_messages(topic, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    return rows.groupBy("partition", hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("long").alias("bytes")
    )


def watermark_drop_audit(
    topic: DataFrame,
    silver: DataFrame,
    window_seconds: int = 5 * MINUTE,
    delay_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Cleaned rows whose window had already closed when their message arrived.

    A message is read after every lower offset of its partition, so the
    watermark it meets is at least the newest earlier timestamp of that
    partition minus the delay. A row whose ``window_seconds`` window ends at or
    before that floor is discarded by an append-mode windowed aggregate (it
    arrives in a later micro-batch than the newer messages). Rows are reported
    with the window they belonged to and how far behind the watermark it was.
    """
    prior = prior_max_timestamp(topic).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "prior_max"
    )
    rows = silver.select("transaction_id", "merchant_id", "kafka_partition", "kafka_offset", "kafka_timestamp").join(
        prior, on=["kafka_partition", "kafka_offset"], how="inner"
    )
    start = bucket_start(F.col("kafka_timestamp"), window_seconds)
    end = shift(start, window_seconds)
    floor = shift(F.col("prior_max"), -delay_seconds)
    audited = rows.select(
        "transaction_id",
        "merchant_id",
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        start.alias("window_start"),
        end.alias("window_end"),
        floor.alias("watermark_floor"),
    )
    return audited.filter(F.col("window_end") <= F.col("watermark_floor")).withColumn(
        "behind_seconds", seconds_between(F.col("watermark_floor"), F.col("window_end"))
    )
