"""Per-card sessions, profiles, recovered declines and merchants shared by misused cards.

Payments are combined into short time buckets before anything is ordered or
joined, so a card or merchant with very many payments costs one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timebuckets import DAY, MINUTE, bucket_start, day_start, seconds_between, shift

SESSION_GAP = 30 * MINUTE


def card_sessions(silver: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions of a card's payments: a pause of ``gap`` seconds or more starts a new one.

    Payments in one bucket as wide as the gap always share a session, so each
    bucket becomes one row with its first and last payment. Only these rows are
    put in order, and sessions of any length join across them.
    """
    at = F.col("kafka_timestamp")
    buckets = silver.groupBy("card_id", bucket_start(at, gap).alias("_bucket")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_payments"), F.sum("amount").alias("_amount")
    )
    in_order = Window.partitionBy("card_id").orderBy("_bucket")
    previous = F.lag("_last").over(in_order)
    starts = F.coalesce(F.unix_micros("_first") - F.unix_micros(previous) >= F.lit(gap * 1_000_000), F.lit(True))
    sessions = buckets.withColumn("_starts", starts.cast("long")).withColumn("_session", F.sum("_starts").over(in_order))
    found = sessions.groupBy("card_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_payments").alias("payments"),
        F.sum("_amount").alias("total_amount"),
    )
    span = seconds_between(F.col("session_end"), F.col("session_start")).alias("span_seconds")
    return found.select("card_id", "session_start", "session_end", "payments", span, "total_amount")


def decline_recovery(silver: DataFrame) -> DataFrame:
    """Per merchant: declines, how many the same card completed there within 24 hours, and the amount lost.

    A decline is recovered if an approval follows it on the same day, so the
    day's last approval comes later, or on the next day within 24 hours, so
    that day's first approval comes in time. Two instants per card, merchant
    and day therefore answer for all payments; none are paired. ``silver`` is
    read twice.
    """
    pair = ["card_id", "merchant_id"]
    at = F.col("kafka_timestamp")
    approved = silver.filter(F.col("status") == F.lit("APPROVED")).groupBy(*pair, day_start(at).alias("_day")).agg(
        F.max(at).alias("_last"), F.min(at).alias("_first")
    )
    none = F.lit(None).cast("timestamp")
    same_day = approved.select(*pair, "_day", "_last", none.alias("_next"))
    day_before = approved.select(*pair, shift(F.col("_day"), -DAY).alias("_day"), none.alias("_last"), F.col("_first").alias("_next"))
    approvals = same_day.union(day_before).groupBy(*pair, "_day").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    declined = silver.filter(F.col("status") == F.lit("DECLINED")).select(*pair, "amount", "kafka_timestamp", day_start(at).alias("_day"))
    recovered = F.coalesce((F.col("_last") > at) | (F.col("_next") <= shift(at, DAY)), F.lit(False))
    judged = declined.join(approvals, on=[*pair, "_day"], how="left").select("merchant_id", "amount", recovered.alias("_recovered"))
    return judged.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("declines"),
        F.count_if("_recovered").alias("recovered"),
        F.avg(F.col("_recovered").cast("double")).alias("recovery_rate"),
        F.coalesce(F.sum(F.when(~F.col("_recovered"), F.col("amount"))), F.lit(0.0)).alias("lost_amount"),
    )


def card_profiles(silver: DataFrame) -> DataFrame:
    """One row per card: its totals and its latest payment, ties going to the greatest transaction id.

    Works on a table and on a stream. Every total combines in any order, so
    neither the order of arrival nor the end of a batch changes the result.
    """
    latest = F.max(F.struct("kafka_timestamp", "transaction_id", "merchant_id", "country", "status"))
    found = silver.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == F.lit("DECLINED")).alias("declines"),
        F.coalesce(F.sum(F.when(F.col("status") == F.lit("APPROVED"), F.col("amount"))), F.lit(0.0)).alias("approved_amount"),
        F.min("kafka_timestamp").alias("first_seen"),
        latest.alias("_latest"),
    )
    newest = {"last_seen": "kafka_timestamp", "last_transaction_id": "transaction_id", "last_merchant_id": "merchant_id", "last_country": "country", "last_status": "status"}
    return found.select(
        "card_id", "payments", "declines", "approved_amount", "first_seen", *[F.col("_latest")[field].alias(name) for name, field in newest.items()]
    )


def common_purchase_points(silver: DataFrame, alerts: DataFrame, least_cards: int = 2) -> DataFrame:
    """Merchants that several cards visited before their first velocity alert.

    ``lift`` compares the share of such cards among the merchant's cards with
    their share among all cards. ``silver`` is read once per card and merchant.
    """
    alarms = alerts.groupBy("card_id").agg(F.min("window_start").alias("_alarm"))
    visits = silver.groupBy("card_id", "merchant_id").agg(F.min("kafka_timestamp").alias("_first")).join(alarms, on="card_id", how="left")
    visits = visits.checkpoint()
    overall = visits.select((F.count_distinct(F.when(F.col("_alarm").isNotNull(), F.col("card_id"))) / F.count_distinct("card_id"))).scalar()
    merchants = visits.groupBy("merchant_id").agg(
        F.count_if(F.col("_first") < F.col("_alarm")).alias("exposed_cards"), F.count(F.lit(1)).alias("cards")
    ).filter(F.col("exposed_cards") >= F.lit(least_cards))
    share = F.col("exposed_cards") / F.col("cards")
    return merchants.select("merchant_id", "exposed_cards", "cards", share.alias("share"), (share / overall).alias("lift"))
