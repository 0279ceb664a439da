"""The nightly close writes the summary first and fails exactly when the reconciliation does; reports take their options."""

from __future__ import annotations

import pytest
import support
from builders import event, message, topic

from paystream.__main__ import main
from paystream.operators.quality import ReconciliationFailed
from paystream.streaming import jobs, pipeline


def test_gate_follows_reconciliation(spark):
    folder = support.tables_dir("sf0.001")
    paths = jobs.ingest(spark, folder)
    row = jobs.daily_close(spark, folder, paths=paths).first()
    try:
        jobs.daily_close(spark, folder, gate=True, paths=paths)
        raised = False
    except ReconciliationFailed:
        raised = True
    assert raised == (not row["passed"])
    assert pipeline.read_gold(spark, paths, "daily_summary").count() > 0


def add_messages(spark, folder, rows):
    topic(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/payment_messages.parquet")


def test_nights_continue_from_one_folder(spark, workdir):
    """Each closed day appears once, and the exit status follows the reconciliation."""
    tables, deployed = f"{workdir}/tables", f"{workdir}/deployed"
    spark.read.parquet(f"{support.tables_dir('sf0.001')}/settled_transactions.parquet").limit(0).write.parquet(
        f"{tables}/settled_transactions.parquet"
    )
    paths = pipeline.LayerPaths(deployed)
    nights = [[("a", 1, "2026-03-01 10:00:00"), ("b", 2, "2026-03-02 10:00:00")], [("c", 3, "2026-03-03 10:00:00")]]
    for n, rows in enumerate(nights):
        add_messages(spark, tables, [message(event(transaction_id=i), at, ts) for i, at, ts in rows])
        row = jobs.daily_close(spark, tables, paths=paths).first()
        assert row["passed"] and row["bronze_rows"] == row["actual_silver"] == (2, 3)[n]
        days = [r["day_start"].day for r in pipeline.read_gold(spark, paths, "daily_summary").collect()]
        assert sorted(days) == [1, 2][: n + 1]


def test_exit_status_of_the_reconciliation(spark, workdir, monkeypatch):
    monkeypatch.setattr("paystream.__main__.build_session", lambda **_: spark)
    tables = f"{workdir}/tables"
    spark.read.parquet(f"{support.tables_dir('sf0.001')}/settled_transactions.parquet").limit(0).write.parquet(
        f"{tables}/settled_transactions.parquet"
    )
    add_messages(spark, tables, [message(event(transaction_id="a"), 1)])
    assert main(["run", "reconcile_layers", tables, f"{workdir}/balanced"]) == 0
    # an id that is valid once and rejected once counts as quarantined and cleaned: the layers do not balance
    add_messages(spark, tables, [message(event(transaction_id="a", amount=-1.0), 2)])
    assert main(["run", "reconcile_layers", tables, f"{workdir}/unbalanced"]) == 1


def test_report_options_reach_the_job(spark, workdir, monkeypatch):
    monkeypatch.setattr("paystream.__main__.build_session", lambda **_: spark)
    tables = f"{workdir}/tables"
    spark.read.parquet(f"{support.tables_dir('sf0.001')}/settled_transactions.parquet").limit(0).write.parquet(
        f"{tables}/settled_transactions.parquet"
    )
    add_messages(spark, tables, [message(event(transaction_id=i, card_id=card), n) for n, (i, card) in enumerate(["ax", "by", "cy", "dy"], 1)])
    assert main(["run", "card_timeline", tables, f"{workdir}/timeline", "--card-id", "y", "--rows", "2"]) == 0
    assert sorted(r["transaction_id"] for r in spark.read.parquet(f"{workdir}/timeline").collect()) == ["b", "c"]
    with pytest.raises(SystemExit):
        main(["run", "top_cards", tables, f"{workdir}/refused", "--card-id", "y"])
