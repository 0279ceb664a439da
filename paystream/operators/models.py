"""Learned models over cleaned transactions: decline propensity and volume anomalies.

Features are built with DataFrame aggregates and joins; training uses Spark
MLlib, which fits in distributed passes over the data. Card history is
point-in-time: long-term totals as of the end of the previous UTC day (from
a per (card, day) aggregate) and the card's earlier payments in the same UTC
hour (a window over (card, hour) buckets), so no step needs a card's full
history in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timebuckets import DAY, day_start, hour_start, utc_hour_of_day

# Share of transactions (by id hash) held out for evaluation.
HOLDOUT_BUCKETS = 5  # one in five


def decline_features(silver: DataFrame) -> DataFrame:
    """One row per payment: label, channel, country, log amount, card history before the day.

    The label is NULL for a payment that is neither approved nor declined.
    """
    amount = F.when(F.isnan("amount"), F.lit(0.0)).otherwise(F.coalesce("amount", F.lit(0.0)))
    rows = silver.select(
        "transaction_id",
        "card_id",
        "merchant_id",
        F.coalesce("channel", F.lit("?")).alias("channel"),
        F.coalesce("country", F.lit("?")).alias("country"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        day_start(F.col("kafka_timestamp")).alias("day"),
        hour_start(F.col("kafka_timestamp")).alias("hour"),
        "kafka_timestamp",
        F.when(F.col("status").isin("APPROVED", "DECLINED"), (F.col("status") == F.lit("DECLINED")).cast("double")).alias("label"),
        (F.pmod(F.xxhash64("transaction_id"), F.lit(HOLDOUT_BUCKETS)) == F.lit(0)).alias("held_out"),
    )
    # short-term history: the card's earlier payments in the same UTC hour (bursts of attempts)
    in_hour = Window.partitionBy("card_id", "hour").orderBy("kafka_timestamp", "transaction_id")
    rows = rows.withColumn("recent", F.row_number().over(in_hour) - F.lit(1))
    daily = rows.groupBy("card_id", "day").agg(F.count("label").alias("n"), F.sum("label").alias("declines"))
    # totals of the card's earlier active days; a card's group holds one row per day
    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(
        "card_id",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum("declines").over(earlier), F.lit(0.0)).alias("prior_declines"),
    )
    # a payment without a card or time matches no history and counts as a new card's
    joined = rows.join(prior, on=["card_id", "day"], how="left").fillna(0, ["prior_n", "prior_declines"])
    return joined.select(
        "transaction_id",
        "merchant_id",
        "channel",
        "country",
        "log_amount",
        "label",
        "held_out",
        F.log1p(F.col("prior_n").cast("double")).alias("log_prior_payments"),
        F.log1p(F.col("recent").cast("double")).alias("log_recent_payments"),
        ((F.col("prior_declines") + F.lit(1.0)) / (F.col("prior_n") + F.lit(2.0))).alias("prior_decline_rate"),
    )


def _merchant_rates(train: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed decline rate per merchant, learned from the training rows only."""
    overall = train.select(F.avg("label")).scalar()
    per_merchant = train.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("d"))
    return per_merchant.select(
        "merchant_id", ((F.col("d") + overall * F.lit(prior_weight)) / (F.col("n") + F.lit(prior_weight))).alias("merchant_rate")
    )


FEATURES = [
    "log_amount",
    "log_prior_payments",
    "log_recent_payments",
    "prior_decline_rate",
    "merchant_rate",
    "channel_vec",
    "country_vec",
]


def _with_merchant_rate(df: DataFrame, rates: DataFrame, fallback) -> DataFrame:
    return df.join(rates, on="merchant_id", how="left").withColumn(
        "merchant_rate", F.coalesce(F.col("merchant_rate"), fallback)
    )


def decline_propensity(silver: DataFrame) -> DataFrame:
    """Every payment with its decline label and the model's decline probability.

    A logistic model is trained on four of five approved or declined payments
    (by id hash); ``held_out`` marks the others, on which it can be judged.
    Without both outcomes to learn from, the probability is the observed
    decline rate.
    """
    rows = decline_features(silver).checkpoint()
    train = rows.filter(~F.col("held_out") & F.col("label").isNotNull())
    overall = train.select(F.avg("label")).first()[0] or 0.0
    outcome = [F.col("transaction_id"), F.col("label").cast("int").alias("declined"), F.col("held_out")]
    if overall in (0.0, 1.0):
        return rows.select(*outcome, F.lit(overall).alias("decline_probability"))
    rates = _merchant_rates(train).checkpoint()
    stages = [
        StringIndexer(inputCols=["channel", "country"], outputCols=["channel_ix", "country_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix", "country_ix"], outputCols=["channel_vec", "country_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(_with_merchant_rate(train, rates, F.lit(overall)))
    scored = model.transform(_with_merchant_rate(rows, rates, F.lit(overall)))
    return scored.select(*outcome, vector_to_array(F.col("probability"))[1].alias("decline_probability"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve over the held-out rows of ``decline_propensity`` output."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="decline_probability", labelCol="declined")
    known = scored.filter(F.col("held_out") & F.col("declined").isNotNull())
    return evaluator.evaluate(known.withColumn("declined", F.col("declined").cast("double")))


def _zero_filled(hourly: DataFrame) -> DataFrame:
    """Payments of every hour between a merchant's first and last active one, with the totals of its hour of day.

    ``hourly`` has the active hours, in epoch seconds. Totals come from these
    alone, as other hours add nothing to them. Each active hour then brings
    the empty ones up to the next active hour at the same time of day, so the
    filled hours are never stored, sorted or joined. Hours of day at which a
    merchant never had a payment are left out: nothing in them departs from 0.
    """
    merchant = Window.partitionBy("merchant_id")
    alike = Window.partitionBy("merchant_id", "hour_of_day")
    day, hour, paid = F.lit(DAY), F.col("hour"), F.col("payments")
    spans = hourly.select("*", F.min(hour).over(merchant).alias("lo"), F.max(hour).over(merchant).alias("hi"))
    # the first and last hour at the same time of day within the merchant's span
    spans = spans.select(
        "merchant_id",
        "hour",
        "payments",
        utc_hour_of_day(F.timestamp_seconds(hour)).alias("hour_of_day"),
        (F.col("lo") + F.pmod(hour - F.col("lo"), day)).alias("first"),
        (F.col("hi") - F.pmod(F.col("hi") - hour, day)).alias("last"),
    )
    begin = F.when(F.lag(hour).over(alike.orderBy("hour")).isNull(), F.col("first")).otherwise(hour)
    end = F.coalesce(F.lead(hour).over(alike.orderBy("hour")) - day, F.col("last"))
    totals = spans.select(
        "merchant_id",
        "hour",
        "payments",
        (F.floor((F.col("last") - F.col("first")) / day) + F.lit(1)).alias("days"),
        F.sum(paid).over(alike).alias("total"),
        F.sum(paid.cast("double") * paid).over(alike).alias("squares"),
        begin.alias("begin"),
        end.alias("end"),
    )
    filled = totals.select("*", F.explode(F.sequence("begin", "end", day.cast("long"))).alias("filled"))
    payments = F.when(F.col("filled") == hour, paid).otherwise(F.lit(0)).cast("long")
    return filled.select("merchant_id", F.col("filled").alias("hour"), payments.alias("payments"), "days", "total", "squares")


def merchant_volume_anomaly(
    silver: DataFrame, min_days: int = 7, threshold: float = 3.0, min_delta: int = 5
) -> DataFrame:
    """Merchant hours whose payment count departs from that merchant's baseline for the hour of day.

    Hourly counts are zero-filled between a merchant's first and last active
    hour, so outages show as drops. The baseline of an hour is the mean and
    standard deviation of the same merchant and hour of day over all other
    days, of which there must be ``min_days``: the tested hour is left out, as
    it would hide itself. Counts vary at least as much as random arrivals do,
    so the deviation is never taken below the root of the mean, or 1. An hour is
    flagged when its z-score reaches ``threshold`` in either direction and it
    is at least ``min_delta`` payments away from the mean (so a quiet
    merchant's single payment is not an anomaly).
    """
    hour = F.unix_seconds(hour_start(F.col("kafka_timestamp"))).alias("hour")
    hourly = silver.groupBy("merchant_id", hour).agg(F.count(F.lit(1)).alias("payments"))
    filled = _zero_filled(hourly.filter(F.col("merchant_id").isNotNull() & F.col("hour").isNotNull()))
    others = F.col("days") - F.lit(1)
    scored = (
        filled.filter(others >= F.lit(max(min_days, 2)))
        .withColumn("expected", (F.col("total") - F.col("payments")) / others)
        .withColumn("squares", F.col("squares") - F.col("payments").cast("double") * F.col("payments"))
        .withColumn("variance", (F.col("squares") - others * F.col("expected") * F.col("expected")) / (others - F.lit(1)))
        .withColumn("stddev", F.sqrt(F.greatest(F.col("variance"), F.col("expected"), F.lit(1.0))))
        .withColumn("z_score", (F.col("payments") - F.col("expected")) / F.col("stddev"))
    )
    flagged = scored.filter(
        (F.abs(F.col("z_score")) >= F.lit(threshold))
        & (F.abs(F.col("payments") - F.col("expected")) >= F.lit(min_delta))
    )
    return flagged.select(
        "merchant_id",
        F.timestamp_seconds("hour").alias("hour_start"),
        "payments",
        "expected",
        "stddev",
        "z_score",
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
