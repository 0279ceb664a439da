"""Case files for fraud review: everything known against one card in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 16


def approved_since(silver: DataFrame, cases: DataFrame, slices: int = SLICES) -> DataFrame:
    """``card_id, approved_since``: the amount approved from a card's ``first_alert_at`` on.

    A busy card's payments are dealt into ``slices`` parts by their id and
    summed part by part, so that no task joins all of them.
    """
    payments = silver.filter(F.col("status") == F.lit("APPROVED")).select(
        "card_id", "amount", "kafka_timestamp", F.pmod(F.xxhash64("transaction_id"), F.lit(slices)).cast("int").alias("_slice")
    )
    alarms = cases.select("card_id", "first_alert_at", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    later = payments.join(alarms, on=["card_id", "_slice"]).filter(F.col("kafka_timestamp") >= F.col("first_alert_at"))
    parts = later.groupBy("card_id", "_slice").agg(F.sum("amount").alias("_amount"))
    return parts.groupBy("card_id").agg(F.sum("_amount").alias("approved_since"))


def card_risk_cases(
    silver: DataFrame, episodes: DataFrame, hops: DataFrame, bursts: DataFrame, outliers: DataFrame, rings: DataFrame
) -> DataFrame:
    """One row per card with an alert: alerts by kind, their first and last time, its ring, and what was approved since.

    Velocity episodes and repeated charges carry their own time; a country hop
    or an unusual amount happened when its payment was received. Alerts without
    a card id form one case, with no ring and nothing approved.
    """
    by_payment = {"country_hops": hops, "outlier_payments": outliers}
    untimed = F.lit(None).cast("timestamp").alias("_at")
    alerts = episodes.select("card_id", F.lit("velocity_episodes").alias("_kind"), F.col("episode_start").alias("_at"))
    alerts = alerts.union(bursts.select("card_id", F.lit("repeat_bursts"), "first_at"))
    for kind, found in by_payment.items():
        alerts = alerts.union(found.select("card_id", F.lit(kind), untimed))
    # the times of payments count for no kind, so a repeated payment cannot add an alert
    flagged = hops.select("transaction_id", "card_id").union(outliers.select("transaction_id", "card_id")).distinct()
    times = silver.select("transaction_id", "kafka_timestamp").join(flagged, on="transaction_id")
    alerts = alerts.union(times.select("card_id", F.lit(None).cast("string"), "kafka_timestamp"))

    kinds = ("velocity_episodes", "country_hops", "repeat_bursts", "outlier_payments")
    cases = alerts.groupBy("card_id").agg(
        *[F.count_if(F.col("_kind") == F.lit(kind)).alias(kind) for kind in kinds],
        F.min("_at").alias("first_alert_at"),
        F.max("_at").alias("last_alert_at"),
    ).checkpoint()
    return (
        cases.join(approved_since(silver, cases), on="card_id", how="left")
        .join(rings.select("card_id", "ring_id"), on="card_id", how="left")
        .select("card_id", *kinds, "first_alert_at", "last_alert_at", F.coalesce("approved_since", F.lit(0.0)).alias("approved_since"), "ring_id")
    )
