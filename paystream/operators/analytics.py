"""Aggregate analytics over cleaned transactions: per card, merchant, hour and day.

All of these are grouped aggregates with partial aggregation, so a hot
merchant or card is combined inside each task before the shuffle. The one
window function (approval trend) runs over the daily aggregate, whose
groups hold at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.rules import event_delay_seconds
from paystream.functions.timebuckets import day_start, hour_start
from paystream.operators.gold import approval_rate, volume_measures


def card_new_merchants(silver: DataFrame) -> DataFrame:
    """First payment of each card at each merchant, and how many payments the pair has."""
    return silver.groupBy("card_id", "merchant_id").agg(
        F.min("kafka_timestamp").alias("first_seen"),
        F.min_by("transaction_id", F.struct("kafka_timestamp", "transaction_id")).alias("first_transaction_id"),
        F.count(F.lit(1)).alias("payments"),
    )


def late_share_by_hour(silver: DataFrame) -> DataFrame:
    hourly = silver.groupBy(hour_start(F.col("kafka_timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_late")).alias("late_rows"),
        F.count_if(F.col("is_late").isNull()).alias("unknown_rows"),
    )
    return hourly.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def card_daily_spend(silver: DataFrame) -> DataFrame:
    approved = F.col("status") == F.lit("APPROVED")
    return silver.groupBy("card_id", day_start(F.col("kafka_timestamp")).alias("day_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(approved, F.col("amount")).otherwise(F.lit(0.0))).alias("approved_amount"),
        F.count_if(F.col("status") == F.lit("DECLINED")).alias("declines"),
    )


def merchant_approval_trend(silver: DataFrame) -> DataFrame:
    """Daily approval rate per merchant and its change from the merchant's previous active day."""
    daily = silver.groupBy("merchant_id", day_start(F.col("kafka_timestamp")).alias("day_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"), approval_rate().alias("approval_rate")
    )
    previous = Window.partitionBy("merchant_id").orderBy("day_start")
    return daily.withColumn("change", F.col("approval_rate") - F.lag("approval_rate").over(previous))


def daily_rollup_subtotals(silver: DataFrame) -> DataFrame:
    """Per UTC day: (country, channel) rows, country subtotals and the day total, told apart by level."""
    rows = silver.select(
        day_start(F.col("kafka_timestamp")).alias("day_start"), "country", "channel", "amount", "status"
    )
    rolled = rows.rollup("day_start", "country", "channel").agg(
        *volume_measures(),
        F.grouping("day_start").alias("g_day"),
        F.grouping("country").alias("g_country"),
        F.grouping("channel").alias("g_channel"),
    )
    return rolled.filter(F.col("g_day") == F.lit(0)).select(
        "day_start",
        (F.lit(2) - F.col("g_country") - F.col("g_channel")).cast("int").alias("level"),
        "country",
        "channel",
        "transaction_count",
        "total_amount",
        "approval_rate",
    )


# Delay buckets in whole seconds, inclusive bounds: (label, low, high); None is open-ended.
DELAY_BUCKETS = (
    ("<0", None, -1),
    ("0-10", 0, 10),
    ("11-120", 11, 120),
    ("121-300", 121, 300),
    ("301-900", 301, 900),
    (">900", 901, None),
)


def delay_bucket(delay: F.Column) -> F.Column:
    expr = None
    for label, low, high in DELAY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= F.lit(low))
        if high is not None:
            cond = cond & (delay <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def ingest_delay_profile(silver: DataFrame) -> DataFrame:
    """Rows per channel and delay bucket, delay = receipt second minus event second."""
    delays = silver.select("channel", event_delay_seconds().alias("delay")).filter(F.col("delay").isNotNull())
    return delays.groupBy("channel", delay_bucket(F.col("delay")).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def quarantine_reason_trend(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(hour_start(F.col("kafka_timestamp")).alias("hour_start"), "rejection_reason").agg(
        F.count(F.lit(1)).alias("rejects")
    )


def decline_spike_windows(metrics: DataFrame, min_count: int = 10, max_approval: float = 0.5) -> DataFrame:
    spikes = metrics.filter((F.col("transaction_count") >= F.lit(min_count)) & (F.col("approval_rate") <= F.lit(max_approval)))
    return spikes.select(
        "window_start", "merchant_id", "transaction_count", (F.lit(1.0) - F.col("approval_rate")).alias("decline_share")
    )
