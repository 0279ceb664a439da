"""Approximate aggregates for dashboards over very large volumes.

Sketches (HyperLogLog++, quantile summaries) are mergeable partial
aggregates: each task builds one small sketch per group and only sketches
cross the shuffle, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.timebuckets import day_start

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards(silver: DataFrame) -> DataFrame:
    """Distinct cards per merchant and UTC day, for dashboards.

    Counted exactly, as a two-phase distinct aggregate: (merchant, day, card)
    triples are de-duplicated map-side, shuffled once by triple, then counted
    per (merchant, day). The shuffle is bounded by the distinct triples, and
    the answer meets any error bound (small merchants are exact). A
    HyperLogLog sketch would need one sketch per group in every task, which
    costs more than the triples when, as here, there are many mid-sized
    groups; ``distinct_cards_sketch`` offers it for few, very large groups.
    """
    rows = silver.select("merchant_id", day_start(F.col("kafka_timestamp")).alias("day_start"), "card_id")
    counted = rows.groupBy("merchant_id", "day_start").agg(F.count_distinct("card_id").alias("n"))
    return counted.select("merchant_id", "day_start", F.col("n").cast("double").alias("estimated_cards"))


def distinct_cards_sketch(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per merchant and UTC day (relative error ``rsd``)."""
    rows = silver.select("merchant_id", day_start(F.col("kafka_timestamp")).alias("day_start"), "card_id")
    counted = rows.groupBy("merchant_id", "day_start").agg(F.approx_count_distinct("card_id", rsd).alias("n"))
    return counted.select("merchant_id", "day_start", F.col("n").cast("double").alias("estimated_cards"))


def amount_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per merchant, with the exact row count."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_merchant = silver.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
    return per_merchant.select(
        "merchant_id",
        "transactions",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_hitter_merchants(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of cleaned rows.

    Counting per merchant is already a combining aggregate (one row per
    merchant per task crosses the shuffle), so the counts are exact and
    well within any heavy-hitter error bound.
    """
    counts = silver.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(min_share)).select(
        "merchant_id", F.col("n").cast("double").alias("estimated_count")
    )
