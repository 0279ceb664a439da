"""Per-card sequence patterns: country hops, repeated charges, alert episodes, outliers.

A card's history is never gathered into one task. Sequential questions are
asked inside (card, hour) buckets that also hold a copy of the previous
hour, so a very busy card is spread over as many tasks as it has active
hours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.timebuckets import HOUR, MICROS_PER_SECOND, MINUTE, hour_start, seconds_between, shift


def country_hop_alerts(silver: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Payments in another country than the card's previous payment, at most ``within_seconds`` later.

    Rows of a card are ordered by (receipt time, transaction id). A
    predecessor at most an hour back lies in the same or the previous UTC
    hour, so each (card, hour) bucket holds its own rows plus a copy of the
    previous hour's rows, and one ordered window over the bucket gives every
    own row its predecessor (if the previous hour is empty, the predecessor
    is over an hour back and cannot alert). One shuffle of narrow rows, no
    join, and a busy card is spread over its active hours.
    """
    if within_seconds > HOUR:
        raise ValueError("within_seconds may not exceed the one-hour bucket")
    hour = hour_start(F.col("kafka_timestamp"))
    # every row also enters the next hour's bucket as a carried copy; carried rows are
    # older than all of that bucket's own rows, so they only ever precede its first row
    placed = silver.select(
        "card_id",
        "transaction_id",
        "kafka_timestamp",
        "country",
        F.inline(
            F.array(
                F.struct(hour.alias("bucket"), F.lit(True).alias("own")),
                F.struct(shift(hour, HOUR).alias("bucket"), F.lit(False).alias("own")),
            )
        ),
    )
    in_bucket = Window.partitionBy("card_id", "bucket").orderBy("kafka_timestamp", "transaction_id")
    pairs = placed.select(
        "card_id",
        "transaction_id",
        "kafka_timestamp",
        "country",
        "own",
        F.lag("transaction_id").over(in_bucket).alias("prev_id"),
        F.lag("kafka_timestamp").over(in_bucket).alias("prev_ts"),
        F.lag("country").over(in_bucket).alias("prev_country"),
    ).filter(F.col("own"))
    gap = seconds_between(F.col("kafka_timestamp"), F.col("prev_ts"))
    hops = pairs.filter(
        F.col("country").isNotNull()
        & F.col("prev_country").isNotNull()
        & (F.col("country") != F.col("prev_country"))
        & (gap <= F.lit(float(within_seconds)))
    )
    return hops.select(
        "card_id",
        "transaction_id",
        F.col("prev_id").alias("prev_transaction_id"),
        F.col("prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
        gap.alias("gap_seconds"),
    )


def _report_bursts(batches: Iterator[pa.RecordBatch], span_micros: int) -> Iterator[pa.RecordBatch]:
    """Greedy pass over qualifying rows sorted by group, run and time; only the last reported time is carried along."""
    current, last = None, 0
    for batch in batches:
        keep = []
        for card, merchant, amount, run, ts in zip(*(batch.column(c).to_pylist() for c in ("card_id", "merchant_id", "amount", "run", "ts"))):
            key = (card, merchant, amount if amount == amount else "NaN", run)
            keep.append(key != current or ts >= last + span_micros)
            if keep[-1]:
                current, last = key, ts
        yield batch.filter(pa.array(keep, pa.bool_()))


def repeat_charge_bursts(silver: DataFrame, min_charges: int = 3, span_seconds: int = 10 * MINUTE) -> DataFrame:
    """Same card, merchant and amount charged ``min_charges`` or more times within ``span_seconds``.

    A row qualifies when its group has at least ``min_charges`` rows in
    [row, row + span). Counting uses a range frame on epoch microseconds
    inside (group, span-long bucket) partitions, so a busy group is spread
    over its buckets. Qualifying rows are then reported greedily: a row is
    reported when it is the group's first or at least ``span`` after the last
    reported one. Only qualifying rows reach that sequential pass, and it runs
    per run of consecutive span-long buckets with qualifying rows, since the
    chain restarts after an empty bucket. The pass streams over sorted rows, so
    a run of any length needs no more memory than a short one.
    """
    span = span_seconds * MICROS_PER_SECOND
    ts = F.unix_micros("kafka_timestamp")
    bucket = F.floor(ts / F.lit(span)).cast("long")
    # rows in [r, r + span) lie in r's span-long bucket or the next one: each bucket
    # holds its own rows plus a copy of the next bucket's rows, so the count for an
    # own row never needs the rest of its group
    placed = silver.select(
        "card_id",
        "merchant_id",
        "amount",
        ts.alias("ts"),
        F.inline(
            F.array(
                F.struct(bucket.alias("bucket"), F.lit(True).alias("own")),
                F.struct((bucket - F.lit(1)).alias("bucket"), F.lit(False).alias("own")),
            )
        ),
    )
    group = ["card_id", "merchant_id", "amount"]
    ahead = Window.partitionBy(*group, "bucket").orderBy("ts").rangeBetween(0, span - 1)
    counted = placed.withColumn("charges", F.count(F.lit(1)).over(ahead)).filter(F.col("own"))
    qualifying = counted.filter(F.col("charges") >= F.lit(min_charges)).select(
        *group, "ts", "charges", "bucket"
    )
    # Reports are at least a span apart, so a bucket holds at most one, and a report
    # two buckets back cannot hold back the current bucket: the greedy chain restarts
    # after every bucket without qualifying rows. Runs of consecutive non-empty buckets
    # (gaps and islands over the group's distinct buckets) are independent.
    buckets = qualifying.select(*group, "bucket").distinct()
    by_bucket = Window.partitionBy(*group).orderBy("bucket")
    runs = buckets.withColumn(
        "run",
        F.sum(
            F.when(F.col("bucket") - F.lag("bucket").over(by_bucket) == F.lit(1), F.lit(0)).otherwise(F.lit(1))
        ).over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)),
    )
    chained = qualifying.join(runs, on=[*group, "bucket"]).drop("bucket")
    in_order = chained.repartition(*group, "run").sortWithinPartitions(*group, "run", "ts")
    reported = in_order.mapInArrow(lambda batches: _report_bursts(batches, span), in_order.schema)
    return reported.select(*group, F.timestamp_micros("ts").alias("first_at"), "charges")


def velocity_alert_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each card's overlapping or touching alert windows into episodes.

    Alert windows start on whole minutes, so a card has at most one alert per
    minute: a card's group is bounded by the minutes in the data, not by its
    payment count.
    """
    order = Window.partitionBy("card_id").orderBy("window_start", "window_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = alerts.withColumn(
        "starts",
        F.when(
            F.max("window_end").over(before).isNull() | (F.col("window_start") > F.max("window_end").over(before)), 1
        ).otherwise(0),
    )
    numbered = flagged.withColumn("episode", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("card_id", "episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("txn_count_in_window").alias("peak_count"),
    ).drop("episode")


def amount_outliers(silver: DataFrame, min_payments: int = 5, factor: float = 10.0) -> DataFrame:
    """Payments above ``factor`` times the card's lower median amount (cards with ``min_payments`` rows).

    The lower median (the ceil(n/2)-th smallest) is ``percentile_disc(0.5)``,
    an exact aggregate whose per-group state is a count per distinct amount.
    """
    medians = (
        silver.groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY amount)").alias("card_median"),
        )
        .filter(F.col("n") >= F.lit(min_payments))
        .select("card_id", "card_median")
    )
    rows = silver.select("transaction_id", "card_id", "amount").join(medians, on="card_id", how="inner")
    outliers = rows.filter(F.col("amount") > F.lit(factor) * F.col("card_median"))
    return outliers.select(
        "transaction_id", "card_id", "amount", "card_median", (F.col("amount") / F.col("card_median")).alias("ratio")
    )
