"""What was known about its card and merchant just before each payment, as input for fraud scoring.

A payment counts from its arrival until it is older than a time span: it is one
change that adds and, once the span has passed, one that takes away. Every
figure is then a running total of changes, so no payment is compared with the
others of its span, however busy the card or merchant is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timebuckets import DAY, HOUR, MICROS_PER_SECOND, MINUTE, hour_start, seconds_between, shift

# Amounts are added and taken away as decimals, which leaves no rounding behind.
EXACT_AMOUNT = "decimal(28,8)"


def changes(silver: DataFrame, key: str, spans: dict[int, dict[str, Column]]) -> DataFrame:
    """What each payment adds to its key's totals on arrival and takes away after each span of seconds."""
    measures = {name: (seconds, value) for seconds, found in spans.items() for name, value in found.items()}
    at = F.col("kafka_timestamp")

    def change(after: int) -> Column:
        values = [F.when(F.lit(after in (0, span)), value if after == 0 else -value).alias(name) for name, (span, value) in measures.items()]
        return F.struct(shift(at, after).alias("kafka_timestamp"), *values)

    return silver.select(key, F.inline(F.array(*[change(after) for after in (0, *spans)])))


def totals_before(rows: DataFrame, changed: DataFrame, key: str, latest: str | None = None) -> DataFrame:
    """``rows`` with the totals of all strictly earlier changes of their key.

    Totals run within an hour and start from those of the hours before, so a
    busy key is spread over tasks by the hour. Of the column ``latest`` the
    greatest earlier value is kept instead of a total.
    """
    names = [c for c in changed.columns if c not in (key, "kafka_timestamp")]

    def gathered(name: str) -> Column:
        return F.max(name) if name == latest else F.sum(name)

    def combined(name: str) -> Column:
        if name == latest:
            return F.greatest(name, f"_start_{name}").alias(name)
        return (F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_start_{name}"), F.lit(0))).alias(name)

    hour = hour_start(F.col("kafka_timestamp")).alias("_hour")
    earlier_hours = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changed.groupBy(key, hour).agg(*[gathered(n).alias(n) for n in names])
    start = hours.select(key, "_hour", *[gathered(n).over(earlier_hours).alias(f"_start_{n}") for n in names])

    timeline = rows.withColumn("_asks", F.lit(True)).unionByName(changed, allowMissingColumns=True).select("*", hour)
    in_hour = Window.partitionBy(key, "_hour").orderBy(F.unix_micros("kafka_timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    running = timeline.select(*rows.columns, "_asks", "_hour", *[gathered(n).over(in_hour).alias(n) for n in names]).filter("_asks")
    # both sides grow with the payments, so neither is sent whole to every task
    return running.join(start.hint("merge"), on=[key, "_hour"], how="left").select(*rows.columns, *map(combined, names))


def merchants_in_use(visits: DataFrame, span: int = DAY) -> DataFrame:
    """Changes of the number of different merchants a card has paid within ``span`` seconds.

    ``visits`` has the first and last payment per card, merchant and hour. A
    merchant is added at the first payment after a pause longer than the span,
    and taken away when the span has passed since the last one before a pause.
    """
    in_order = Window.partitionBy("card_id", "merchant_id").orderBy("_hour")
    width = F.lit(span * MICROS_PER_SECOND)
    since = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    until = F.unix_micros(F.lead("_first").over(in_order)) - F.unix_micros("_last")
    marked = visits.select("card_id", "_first", "_last", F.coalesce(since > width, F.lit(True)).alias("_opens"), F.coalesce(until > width, F.lit(True)).alias("_closes"))
    one = F.lit(1).cast("long")
    both = F.array(
        F.struct(F.col("_first").alias("kafka_timestamp"), F.when(F.col("_opens"), one).alias("merchants_24h")),
        F.struct(shift(F.col("_last"), span).alias("kafka_timestamp"), F.when(F.col("_closes"), -one).alias("merchants_24h")),
    )
    return marked.select("card_id", F.inline(both)).filter(F.col("merchants_24h").isNotNull())


def payment_risk_features(silver: DataFrame) -> DataFrame:
    """One row per cleaned payment; only payments received strictly earlier count for it.

    An amount that is no number or has over 20 digits before the point makes
    ``amount_24h`` NaN while it is within the span. ``silver`` is read several
    times, so pass a stored table.
    """
    one = F.lit(1).cast("long")
    declined = (F.col("status").eqNullSafe(F.lit("DECLINED"))).cast("long")
    amount = F.col("amount").try_cast(EXACT_AMOUNT)
    inexact = (F.col("amount").isNotNull() & amount.isNull()).cast("long")
    of_merchant = changes(silver, "merchant_id", {HOUR: {"merchant_payments_1h": one, "merchant_declines_1h": declined}})
    of_card = changes(silver, "card_id", {
        5 * MINUTE: {"payments_5m": one},
        DAY: {"payments_24h": one, "declines_24h": declined, "_amount": amount, "_inexact": inexact},
    })
    at = F.col("kafka_timestamp")
    visits = silver.groupBy("card_id", "merchant_id", hour_start(at).alias("_hour")).agg(F.min(at).alias("_first"), F.max(at).alias("_last"))
    first_visits = silver.groupBy("card_id", "merchant_id").agg(F.min(at).alias("_first_visit"))

    rows = silver.select("transaction_id", "card_id", "merchant_id", "kafka_timestamp")
    rows = rows.join(first_visits.hint("merge"), on=["card_id", "merchant_id"], how="left")
    rows = totals_before(rows, of_merchant, "merchant_id")
    # a change that adds a payment also says when the card last paid
    of_card = of_card.withColumn("_previous", F.when(F.col("payments_24h") > 0, at))
    of_card = of_card.unionByName(merchants_in_use(visits), allowMissingColumns=True)
    rows = totals_before(rows, of_card, "card_id", latest="_previous")
    return rows.select(
        "transaction_id",
        "payments_5m",
        "payments_24h",
        "declines_24h",
        "merchants_24h",
        F.when(F.col("_inexact") > 0, F.lit(float("nan"))).otherwise(F.col("_amount").cast("double")).alias("amount_24h"),
        seconds_between(at, F.col("_previous")).alias("seconds_since_last"),
        F.coalesce(F.col("_first_visit") < at, F.lit(False)).alias("known_merchant"),
        "merchant_payments_1h",
        "merchant_declines_1h",
    )
