"""Joins of cleaned payments with the merchant directory.

The directory grows with the number of merchants, not with payment volume.
Adaptive execution broadcasts it when its measured bytes are small; otherwise
both sides are shuffled and a skewed merchant is split. Aggregating reports
reduce payments per merchant before they join, so the join sees one row per
merchant and day rather than one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timebuckets import day_start

DIRECTORY_ATTRIBUTES = {
    "merchant_name": "merchant_name",
    "category_code": "category_code",
    "city": "merchant_city",
    "country": "merchant_country",
    "status": "merchant_status",
}


def directory(merchants: DataFrame) -> DataFrame:
    """One row per merchant id with the attributes under their enriched names."""
    unique = merchants.dropDuplicates(["merchant_id"])
    return unique.select("merchant_id", *[F.col(src).alias(dst) for src, dst in DIRECTORY_ATTRIBUTES.items()])


def enrich_merchants(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every cleaned row with its merchant's attributes; exact id match, unmatched rows keep NULLs."""
    attrs = directory(merchants)
    return silver.join(attrs, on="merchant_id", how="left").select(
        *silver.columns, *DIRECTORY_ATTRIBUTES.values()
    )


def enriched_merchant_metrics(metrics: DataFrame, merchants: DataFrame) -> DataFrame:
    attrs = directory(merchants).select("merchant_id", "merchant_name", "category_code")
    return metrics.join(attrs, on="merchant_id", how="left").select(*metrics.columns, "merchant_name", "category_code")


def unmatched_merchants(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant ids of cleaned rows missing from the directory, with their volume."""
    per_merchant = silver.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("kafka_timestamp").alias("first_seen"),
    )
    return per_merchant.join(merchants.select("merchant_id"), on="merchant_id", how="left_anti")


def category_daily_volume(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per UTC day and merchant category (NULL, including unknown merchants, is one group)."""
    per_merchant_day = silver.groupBy(day_start(F.col("kafka_timestamp")).alias("day_start"), "merchant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("status") == F.lit("APPROVED")).alias("approved"),
    )
    categories = directory(merchants).select("merchant_id", "category_code")
    joined = per_merchant_day.join(categories, on="merchant_id", how="left")
    return joined.groupBy("day_start", "category_code").agg(
        F.sum("n").cast("long").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("approved") / F.sum("n")).cast("double").alias("approval_rate"),
        F.count(F.lit(1)).alias("merchants"),
    )


INACTIVE_STATUSES = ("suspended", "closed")


def inactive_merchant_payments(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Cleaned payments at merchants the directory lists as suspended or closed, per merchant.

    Payments are reduced per merchant first (one row per merchant crosses the
    join), then matched to the directory's status exactly as written.
    """
    per_merchant = silver.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == F.lit("APPROVED")).alias("approved"),
        F.sum("amount").alias("total_amount"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    inactive = directory(merchants).filter(F.col("merchant_status").isin(*INACTIVE_STATUSES))
    attrs = inactive.select("merchant_id", "merchant_name", "merchant_status")
    return per_merchant.join(attrs, on="merchant_id", how="inner").select(
        "merchant_id", "merchant_name", "merchant_status", "payments", "approved", "total_amount", "first_seen", "last_seen"
    )
