"""Windowed gold aggregates over cleaned transactions.

Each function is one definition that serves a batch table and a stream: the
stream jobs add a watermark in front and run them in append mode. Windows are
on receipt time (``kafka_timestamp``) and aligned to the UTC epoch.

All three are partial + final hash aggregates: each task combines its rows per
group before the shuffle, so a very busy merchant or card costs one row per
task on the wire, not one row per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_COLUMN = "kafka_timestamp"


def approval_rate(status: str = "status") -> Column:
    """Share of rows whose status is exactly APPROVED; NULL or other status counts as not approved."""
    return F.avg(F.when(F.col(status) == F.lit("APPROVED"), F.lit(1.0)).otherwise(F.lit(0.0)))


def volume_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        approval_rate().alias("approval_rate"),
    ]


def merchant_metrics(silver: DataFrame, size: str = "5 minutes", time_column: str = TIME_COLUMN) -> DataFrame:
    """Per tumbling window and merchant: payments, amount total (declines included), approval rate."""
    grouped = silver.groupBy(F.window(time_column, size).alias("w"), F.col("merchant_id")).agg(*volume_measures())
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "merchant_id",
        "transaction_count",
        "total_amount",
        "approval_rate",
    )


def velocity_alerts(
    silver: DataFrame,
    size: str = "5 minutes",
    slide: str = "1 minute",
    min_count: int = 5,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Cards with at least ``min_count`` payments in a sliding window; declined attempts count."""
    narrow = silver.select(time_column, "card_id")
    counted = narrow.groupBy(F.window(time_column, size, slide).alias("w"), F.col("card_id")).agg(
        F.count(F.lit(1)).alias("txn_count_in_window")
    )
    return counted.filter(F.col("txn_count_in_window") >= F.lit(min_count)).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "card_id",
        "txn_count_in_window",
    )


def daily_summary(silver: DataFrame, time_column: str = TIME_COLUMN) -> DataFrame:
    """Per UTC day, country and channel (NULL is its own group): the three volume measures."""
    grouped = silver.groupBy(F.window(time_column, "1 day").alias("w"), F.col("country"), F.col("channel")).agg(
        *volume_measures()
    )
    return grouped.select(
        F.col("w.start").alias("day_start"),
        F.col("w.end").alias("day_end"),
        "country",
        "channel",
        "transaction_count",
        "total_amount",
        "approval_rate",
    )


def closed_before(gold: DataFrame, watermark: Column, end_column: str) -> DataFrame:
    """Rows whose window has closed: its end is at or before the watermark."""
    return gold.filter(F.col(end_column) <= watermark)
