"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from paystream.operators import models
from paystream.plans import jobs
from paystream.sources.tables import TableSet


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Plans are read without cached data standing in for scans."""
    spark.catalog.clearCache()


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


CORE = ["refine_silver", "merchant_metrics", "velocity_alerts", "daily_summary", "classify_messages", "reconcile_layers"]


@pytest.mark.parametrize("name", CORE)
def test_core_jobs_stay_in_the_jvm(spark, small_tables, name):
    text = plan_text(getattr(jobs, name)(spark, small_tables), "extended")
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_each_message_is_parsed_once(spark, small_tables):
    text = plan_text(jobs.refine_silver(spark, small_tables), "simple")
    assert len(re.findall(r"from_json\(", text)) == 1


def test_since_filter_reaches_the_scan(spark, small_tables):
    text = plan_text(jobs.rows_since(spark, small_tables))
    settled_scan = text[text.index("settled_transactions.parquet") :]
    assert "PushedFilters: [IsNotNull(kafka_timestamp), GreaterThanOrEqual(kafka_timestamp" in settled_scan


def test_gold_reads_only_needed_columns(spark, small_tables):
    text = plan_text(jobs.merchant_metrics(spark, small_tables))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    settled = [s for s in schemas if "merchant_id" in s and "value" not in s]
    assert settled and all("raw_json" not in s and "card_id" not in s for s in settled)


def test_gold_aggregates_combine_before_the_shuffle(spark, small_tables):
    text = plan_text(jobs.merchant_metrics(spark, small_tables), "simple")
    assert "partial_count" in text and "partial_sum" in text


def test_topic_audit_windows_are_bounded_by_offset_blocks(spark, small_tables):
    text = plan_text(jobs.out_of_order_messages(spark, small_tables), "simple")
    assert re.search(r"Window \[.*\], \[partition#\d+, block#\d+L\]", text)


@pytest.mark.parametrize("name", ["refine_silver", "reconcile_layers", "reconciliation_breaks", "payment_risk_features"])
def test_ids_and_positions_are_never_sent_whole_to_every_task(spark, small_tables, name):
    text = plan_text(getattr(jobs, name)(spark, small_tables), "simple")
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_volume_anomaly_neither_joins_nor_sorts_the_filled_hours(spark, small_tables):
    text = plan_text(models.merchant_volume_anomaly(TableSet(small_tables).settled(spark)), "simple")
    filled = text.index("Generate explode(sequence(")
    assert "Join" not in text and "Exchange" not in text[:filled] and "Sort" not in text[:filled]
