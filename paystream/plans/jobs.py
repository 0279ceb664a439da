"""Batch jobs: one function per report, each taking (spark, tables_dir).

``tables_dir`` is a folder holding ``payment_messages``, ``settled_transactions``,
``merchant_directory`` and ``fault_log`` as Parquet. Every job builds its
plan from those tables through ``PaymentLayers`` and returns a DataFrame;
nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.timebuckets import shift
from paystream.operators import (
    analytics,
    card_activity,
    cases,
    enrichment,
    faults,
    gold,
    graph,
    models,
    publish,
    quality,
    reports,
    restatement,
    risk_features,
    sequences,
    sketches,
    topic_audit,
)
from paystream.plans.layers import WATERMARK_DELAY_SECONDS, PaymentLayers
from paystream.schemas import BRONZE_COLUMNS, CLASSIFIED_COLUMNS, SILVER_COLUMNS
from paystream.session import checkpoint_root
from paystream.sources.tables import TableSet
from paystream.sources.topic import decode_messages as decode


def _layers(spark: SparkSession, tables_dir: str) -> PaymentLayers:
    return PaymentLayers(spark, TableSet(tables_dir))


# landing and cleaning
def land_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).bronze.select(*BRONZE_COLUMNS)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a narrow projection with nothing to parse: read the topic as it is stored
    return decode(TableSet(tables_dir).read(spark, "payment_messages"))


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).classified.select(*CLASSIFIED_COLUMNS)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).quarantine.select(*CLASSIFIED_COLUMNS)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).deduped.select(*CLASSIFIED_COLUMNS)


def unseen_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).unseen.select(*CLASSIFIED_COLUMNS)


def refine_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).silver.select(*SILVER_COLUMNS)


# gold
def merchant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).merchant_metrics


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).velocity_alerts


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _layers(spark, tables_dir).daily_summary


# publishing
def replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.publish_events(TableSet(tables_dir).settled(spark))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish.dead_letters(_layers(spark, tables_dir).quarantine)


# bronze profile and checks
def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_profile(_layers(spark, tables_dir).bronze_all)


def missing_card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_card_rows(_layers(spark, tables_dir).bronze_all)


def negative_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_amount_rows(_layers(spark, tables_dir).bronze_all)


def unknown_currency_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_currency_rows(_layers(spark, tables_dir).bronze_all)


def unparsed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparsed_rows(_layers(spark, tables_dir).bronze_all)


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(_layers(spark, tables_dir).bronze_all)


def duplicate_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_excess(_layers(spark, tables_dir).bronze_all)


def rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejection_breakdown(_layers(spark, tables_dir).classified_all)


def validation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validation_funnel(_layers(spark, tables_dir).classified_all)


def schema_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_version_mix(_layers(spark, tables_dir).bronze_all)


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_payload_fields(_layers(spark, tables_dir).bronze_all)


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_duplicates(_layers(spark, tables_dir).bronze_all)


# silver checks and layer reconciliation
def late_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_count(_layers(spark, tables_dir).silver)


def card_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.card_cardinality(_layers(spark, tables_dir).silver)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    layers = _layers(spark, tables_dir).narrowed()
    return quality.reconcile(layers.bronze_all, layers.quarantine, layers.silver)


def reconciliation_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    layers = _layers(spark, tables_dir).narrowed()
    return quality.reconciliation_breaks(layers.bronze_all, layers.quarantine, layers.silver)


def restate_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as published from the settled table against the same days over all cleaned payments."""
    layers = _layers(spark, tables_dir)
    closed = layers.settled.select(shift(F.max("kafka_timestamp"), -WATERMARK_DELAY_SECONDS)).scalar()
    published, restated = (gold.closed_before(gold.daily_summary(s), closed, "day_end") for s in (layers.settled, layers.silver))
    return restatement.stale_groups(published, restated)


def silver_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.silver_integrity(TableSet(tables_dir).settled(spark))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    layers = _layers(spark, tables_dir).narrowed()
    return quality.layer_counts(
        {
            "bronze": layers.bronze,
            "quarantine": layers.quarantine,
            "silver": layers.silver,
            "merchant_metrics": layers.closed_merchant_metrics,
            "velocity_alerts": layers.closed_velocity_alerts,
            "daily_summary": layers.closed_daily_summary,
        }
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    layers = _layers(spark, tables_dir).narrowed()
    return quality.quality_report(layers)


def audit_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return faults.audit_faults(TableSet(tables_dir).fault_log(spark), layers.silver, layers.quarantine)


def load_fault_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.load_fault_log(TableSet(tables_dir).fault_log(spark))


# topic audits
def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.offset_gaps(TableSet(tables_dir).messages(spark))


def partition_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.partition_freshness(TableSet(tables_dir).messages(spark))


def out_of_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.out_of_order_messages(TableSet(tables_dir).messages(spark))


def partition_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.partition_hourly_volume(TableSet(tables_dir).messages(spark))


def watermark_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return topic_audit.watermark_drop_audit(layers.topic, layers.silver)


# reports
def rows_since(spark: SparkSession, tables_dir: str, since: dt.datetime | str = reports.DEFAULT_SINCE) -> DataFrame:
    return reports.rows_since(_layers(spark, tables_dir).silver.select(*SILVER_COLUMNS), since)


def top_cards(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    return reports.top_cards(_layers(spark, tables_dir).silver, rows)


def top_cards_since(spark: SparkSession, tables_dir: str, since: dt.datetime | str = reports.DEFAULT_SINCE, rows: int = 10) -> DataFrame:
    return reports.top_cards_since(_layers(spark, tables_dir).silver, since, rows)


def card_timeline(spark: SparkSession, tables_dir: str, card_id: str | None = None, rows: int = 30) -> DataFrame:
    return reports.card_timeline(_layers(spark, tables_dir).silver, card_id, rows)


def merchant_report(spark: SparkSession, tables_dir: str, rows: int = 30) -> DataFrame:
    # the gold table and its watermark both read silver: parse the topic once
    checkpoint_root(spark)
    return reports.merchant_report(_layers(spark, tables_dir).narrowed().closed_merchant_metrics, rows)


def alert_report(spark: SparkSession, tables_dir: str, rows: int = 50) -> DataFrame:
    # the gold table and its watermark both read silver: parse the topic once
    checkpoint_root(spark)
    return reports.alert_report(_layers(spark, tables_dir).narrowed().closed_velocity_alerts, rows)


def daily_report(spark: SparkSession, tables_dir: str, rows: int = 50) -> DataFrame:
    # the gold table and its watermark both read silver: parse the topic once
    checkpoint_root(spark)
    return reports.daily_report(_layers(spark, tables_dir).narrowed().closed_daily_summary, rows)


# merchant directory
def enrich_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return enrichment.enrich_merchants(layers.silver.select(*SILVER_COLUMNS), layers.merchants)


def enriched_merchant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return enrichment.enriched_merchant_metrics(layers.merchant_metrics, layers.merchants)


def unmatched_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return enrichment.unmatched_merchants(layers.silver, layers.merchants)


def category_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return enrichment.category_daily_volume(layers.silver, layers.merchants)


# analytics
def card_new_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.card_new_merchants(_layers(spark, tables_dir).silver)


def late_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.late_share_by_hour(_layers(spark, tables_dir).silver)


def card_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.card_daily_spend(_layers(spark, tables_dir).silver)


def merchant_approval_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.merchant_approval_trend(_layers(spark, tables_dir).silver)


def daily_rollup_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_rollup_subtotals(_layers(spark, tables_dir).silver)


def ingest_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingest_delay_profile(_layers(spark, tables_dir).silver)


def quarantine_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.quarantine_reason_trend(_layers(spark, tables_dir).quarantine)


def decline_spike_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.decline_spike_windows(_layers(spark, tables_dir).merchant_metrics)


# sketches
def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_cards(_layers(spark, tables_dir).silver)


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.amount_quantiles(_layers(spark, tables_dir).silver)


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    # per-merchant counts and their total both read silver: parse the topic once
    checkpoint_root(spark)
    return sketches.heavy_hitter_merchants(_layers(spark, tables_dir).narrowed().silver)


# sequences, graph and models
def country_hop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.country_hop_alerts(_layers(spark, tables_dir).silver)


def repeat_charge_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.repeat_charge_bursts(_layers(spark, tables_dir).silver)


def velocity_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.velocity_alert_episodes(_layers(spark, tables_dir).velocity_alerts)


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    # per-card medians and the rows compared with them both read silver: parse the topic once
    checkpoint_root(spark)
    return sequences.amount_outliers(_layers(spark, tables_dir).narrowed().silver)


def card_merchant_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # edges and the alerts they are cut by both read silver: parse the topic once
    layers = _layers(spark, tables_dir).narrowed()
    return graph.card_merchant_rings(layers.silver, layers.velocity_alerts)


def decline_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return models.decline_propensity(_layers(spark, tables_dir).silver)


def merchant_volume_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.merchant_volume_anomaly(_layers(spark, tables_dir).silver)


def duplicate_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_arrival_gaps(_layers(spark, tables_dir).classified_all)


def inactive_merchant_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = _layers(spark, tables_dir)
    return enrichment.inactive_merchant_payments(layers.silver, layers.merchants)


def distinct_cards_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.distinct_cards_sketch(_layers(spark, tables_dir).silver)


# card activity
def card_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_activity.card_sessions(_layers(spark, tables_dir).silver)


def decline_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    silver = _layers(spark, tables_dir).stored_silver("card_id", "merchant_id", "status", "amount", "kafka_timestamp")
    return card_activity.decline_recovery(silver)


def common_purchase_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    silver = _layers(spark, tables_dir).stored_silver("card_id", "merchant_id", "kafka_timestamp")
    return card_activity.common_purchase_points(silver, gold.velocity_alerts(silver))


def payment_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    columns = ("transaction_id", "card_id", "merchant_id", "status", "amount", "kafka_timestamp")
    return risk_features.payment_risk_features(_layers(spark, tables_dir).stored_silver(*columns))


def card_risk_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # every kind of alert reads silver: parse the topic once
    layers = _layers(spark, tables_dir).narrowed()
    silver, alerts = layers.silver, layers.velocity_alerts
    return cases.card_risk_cases(
        silver,
        episodes=sequences.velocity_alert_episodes(alerts),
        hops=sequences.country_hop_alerts(silver).checkpoint(),
        bursts=sequences.repeat_charge_bursts(silver),
        outliers=sequences.amount_outliers(silver).checkpoint(),
        rings=graph.card_merchant_rings(silver, alerts),
    )
