"""Validation rules and the lateness flag.

A payment is rejected for the first rule that holds, in the order below; the
order and the reason strings are relied on downstream
(quarantine, dead letters, dashboards), so callers append rules rather than
reorder them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.functions.payload import epoch_seconds, iso_instant

ACCEPTED_CURRENCIES: tuple[str, ...] = ("INR",)

# Seconds a payment may trail its receipt before it counts as late.
LATE_AFTER_SECONDS = 120


def default_rules(currencies: Sequence[str] = ACCEPTED_CURRENCIES) -> list[tuple[Column, str]]:
    """The ordered (condition, reason) rules of the cleaning step.

    NULL conditions never fire: a NULL currency or a NaN amount passes.
    """
    return [
        (F.col("card_id").isNull(), "missing_card_id"),
        (F.col("merchant_id").isNull(), "missing_merchant_id"),
        (F.col("transaction_id").isNull(), "unparseable_json"),
        (F.col("amount").isNull(), "missing_amount"),
        (F.col("amount") <= F.lit(0.0), "non_positive_amount"),
        (~F.col("currency").isin(*currencies), "invalid_currency"),
    ]


def rejection_reason(rules: Sequence[tuple[Column, str]] | None = None) -> Column:
    """First reason whose condition is true, else NULL."""
    rules = list(rules) if rules is not None else default_rules()
    expr = None
    for condition, reason in rules:
        # A NULL condition falls through to the next rule, as in SQL CASE.
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def event_delay_seconds(received: str = "kafka_timestamp", event_time: str = "event_time") -> Column:
    """Whole seconds from event time to receipt; NULL without a valid event time."""
    return epoch_seconds(F.col(received)) - epoch_seconds(iso_instant(F.col(event_time)))


def is_late(
    received: str = "kafka_timestamp", event_time: str = "event_time", seconds: int = LATE_AFTER_SECONDS
) -> Column:
    """Receipt second minus event second is over ``seconds``; NULL without a valid event time."""
    return event_delay_seconds(received, event_time) > F.lit(seconds)
