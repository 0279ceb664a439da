"""The medallion layers as one lazily built set of DataFrames.

``PaymentLayers`` wires the operators into the plans every job shares:

    topic ─► bronze ─► classified ─┬─► quarantine (rejects, one per position)
                                   └─► valid ─► dedup ─► unseen ─► silver = settled ∪ unseen
    silver ─► merchant metrics / velocity alerts / daily summary

Nothing runs until an action. Every property returns a fresh logical plan,
so Catalyst prunes columns and pushes filters per query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.timebuckets import shift
from paystream.operators import cleansing, gold, landing
from paystream.schemas import POSITION_COLUMNS
from paystream.sources.tables import TableSet

# Watermark delay of the streaming gold jobs, in seconds.
WATERMARK_DELAY_SECONDS = 600


class PaymentLayers:
    """Bronze, quarantine, silver and gold built from one folder of tables."""

    def __init__(self, spark: SparkSession, tables: TableSet | str, strict: bool = True):
        self.spark = spark
        self.tables = TableSet(tables) if isinstance(tables, str) else tables
        self.strict = strict

    # inputs
    @cached_property
    def topic(self) -> DataFrame:
        return self.tables.messages(self.spark)

    @cached_property
    def settled(self) -> DataFrame:
        return self.tables.settled(self.spark)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.tables.merchants(self.spark)

    # bronze: every message parsed; ``bronze_all`` keeps repeated exports
    @cached_property
    def bronze_all(self) -> DataFrame:
        return landing.land(self.topic, strict=self.strict)

    @cached_property
    def bronze(self) -> DataFrame:
        return landing.distinct_positions(self.bronze_all)

    @cached_property
    def classified_all(self) -> DataFrame:
        return landing.classify(self.bronze_all)

    @cached_property
    def classified(self) -> DataFrame:
        return landing.distinct_positions(self.classified_all)

    @cached_property
    def quarantine(self) -> DataFrame:
        # filter first: only the rejects take part in the de-duplicating shuffle
        return landing.distinct_positions(landing.rejected_rows(self.classified_all))

    @cached_property
    def deduped(self) -> DataFrame:
        return cleansing.dedup_transactions(landing.valid_rows(self.classified_all))

    @cached_property
    def unseen(self) -> DataFrame:
        return cleansing.new_keys(self.deduped, self.settled)

    @cached_property
    def silver(self) -> DataFrame:
        return cleansing.refine(self.settled, self.classified_all)

    def stored_silver(self, *columns: str) -> DataFrame:
        """Some columns of silver, cleaned once and stored, for reports that read them more than once."""
        return self.silver.select(*columns).checkpoint()

    # gold, all windows
    @cached_property
    def merchant_metrics(self) -> DataFrame:
        return gold.merchant_metrics(self.silver)

    @cached_property
    def velocity_alerts(self) -> DataFrame:
        return gold.velocity_alerts(self.silver)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return gold.daily_summary(self.silver)

    # gold, windows an append-mode stream has emitted
    def watermark(self) -> Column:
        """Latest receipt time in silver minus the watermark delay, as a scalar subquery."""
        latest = self.silver.select(F.max("kafka_timestamp")).scalar()
        return shift(latest, -WATERMARK_DELAY_SECONDS)

    @cached_property
    def closed_merchant_metrics(self) -> DataFrame:
        return gold.closed_before(self.merchant_metrics, self.watermark(), "window_end")

    @cached_property
    def closed_velocity_alerts(self) -> DataFrame:
        return gold.closed_before(self.velocity_alerts, self.watermark(), "window_end")

    @cached_property
    def closed_daily_summary(self) -> DataFrame:
        return gold.closed_before(self.daily_summary, self.watermark(), "day_end")

    def narrowed(self) -> PaymentLayers:
        """Layers for reports that read many of them at once, with the topic parsed once.

        The classified messages are projected to the columns that counts and
        gold aggregates read and materialised with a reliable checkpoint;
        bronze, quarantine and silver then derive from that narrow copy
        instead of each parsing the topic again. Silver is stored too, so its
        de-duplication runs once however many counts and gold tables read it.
        """
        return NarrowLayers(self)


# Columns counts, reconciliation and gold aggregates read.
NARROW_COLUMNS = (
    *POSITION_COLUMNS,
    "kafka_timestamp",
    "transaction_id",
    "rejection_reason",
    "card_id",
    "merchant_id",
    "amount",
    "country",
    "channel",
    "status",
    "is_late",
)


class NarrowLayers(PaymentLayers):
    """``PaymentLayers`` over a materialised, narrow copy of the classified messages."""

    def __init__(self, base: PaymentLayers):
        super().__init__(base.spark, base.tables, base.strict)
        self._base = base

    @cached_property
    def classified_all(self) -> DataFrame:
        return self._base.classified_all.select(*NARROW_COLUMNS).checkpoint()

    @cached_property
    def bronze_all(self) -> DataFrame:
        return self.classified_all

    @cached_property
    def settled(self) -> DataFrame:
        return self._base.settled.select(*NARROW_COLUMNS)

    @cached_property
    def silver(self) -> DataFrame:
        return cleansing.refine(self.settled, self.classified_all, columns=NARROW_COLUMNS).checkpoint()
