"""Top-k and first-n reports over the cleaned and gold tables.

Every report sorts on a total order (ties broken by key) and uses
``orderBy().limit()``, which Spark plans as a top-k per task followed by a
merge of at most k rows per task, never a full sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Default instant for "since" reports.
DEFAULT_SINCE = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


def _instant(since: dt.datetime | str) -> F.Column:
    if isinstance(since, str):
        return F.to_timestamp(F.lit(since))
    if since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    return F.lit(since)


def rows_since(silver: DataFrame, since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Cleaned rows received at or after ``since`` (a bare-column filter, pushed to the scan)."""
    return silver.filter(F.col("kafka_timestamp") >= _instant(since))


def top_cards(silver: DataFrame, k: int = 10) -> DataFrame:
    counts = silver.groupBy("card_id").agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.orderBy(F.col("txn_count").desc(), F.col("card_id").asc()).limit(k)


def top_cards_since(silver: DataFrame, since: dt.datetime | str = DEFAULT_SINCE, k: int = 10) -> DataFrame:
    return top_cards(rows_since(silver, since), k)


def busiest_card(silver: DataFrame) -> F.Column:
    """The card with most cleaned rows (ties to the smallest id), as a scalar subquery."""
    return top_cards(silver, 1).select("card_id").scalar()


def card_timeline(silver: DataFrame, card_id: str | None = None, n: int = 30) -> DataFrame:
    """One card's first ``n`` transactions by receipt, ranked 1..n; default card is the busiest."""
    card = F.lit(card_id) if card_id is not None else busiest_card(silver)
    first = (
        silver.filter(F.col("card_id") == card)
        .select("transaction_id", "kafka_timestamp")
        .orderBy("kafka_timestamp", "transaction_id")
        .limit(n)
    )
    # at most n rows remain, so a global ranking window here is cheap
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("kafka_timestamp", "transaction_id")))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "transaction_id", "kafka_timestamp")


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """First ``n`` rows by ``order`` ascending, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def merchant_report(metrics: DataFrame, n: int = 30) -> DataFrame:
    return first_rows(metrics, ["window_start", "merchant_id"], n)


def alert_report(alerts: DataFrame, n: int = 50) -> DataFrame:
    return first_rows(alerts, ["window_start", "card_id"], n)


def daily_report(summary: DataFrame, n: int = 50) -> DataFrame:
    return first_rows(summary, ["day_start", "country", "channel"], n)
