"""Sliding-window alerts, append-mode watermark behaviour and alert episodes on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import at

from paystream.operators import gold, sequences
from paystream.schemas import SILVER_SCHEMA
from paystream.streaming import pipeline


def silver_rows(spark, times, card="c1", merchant="m1", amount=10.0, status="APPROVED", start_id=0):
    rows = []
    for i, t in enumerate(times):
        row = {f.name: None for f in SILVER_SCHEMA.fields}
        row.update(
            transaction_id=f"t{start_id + i:05d}", card_id=card, merchant_id=merchant, amount=amount,
            status=status, kafka_timestamp=at(t), kafka_partition=0, kafka_offset=start_id + i,
        )
        rows.append(tuple(row[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


@pytest.mark.parametrize(
    "times, starts",
    [
        (["10:00:00", "10:00:10", "10:00:20", "10:00:30", "10:00:40"], ["09:56", "09:57", "09:58", "09:59", "10:00"]),
        (["10:03:30", "10:04:10", "10:04:50", "10:05:30", "10:06:10"], ["10:02", "10:03"]),
        (["10:00:30", "10:01:30", "10:02:30", "10:03:30", "10:05:20"], []),
    ],
)
def test_velocity_windows(spark, times, starts):
    df = silver_rows(spark, [f"2026-03-01 {t}" for t in times])
    got = sorted(r["window_start"].strftime("%H:%M") for r in gold.velocity_alerts(df).collect())
    assert got == starts


def test_alert_episodes_merge_touching_windows(spark):
    df = silver_rows(spark, [f"2026-03-01 10:00:{s:02d}" for s in range(0, 50, 10)])
    df = df.unionByName(silver_rows(spark, [f"2026-03-01 11:00:{s:02d}" for s in range(0, 60, 10)], start_id=100))
    episodes = sorted(sequences.velocity_alert_episodes(gold.velocity_alerts(df)).collect(), key=lambda r: r["episode_start"])
    assert [(r["windows"], r["peak_count"]) for r in episodes] == [(5, 5), (5, 6)]
    assert episodes[0]["episode_start"] == dt.datetime(2026, 3, 1, 9, 56)
    assert episodes[0]["episode_end"] == dt.datetime(2026, 3, 1, 10, 5)


def test_watermark_runs(spark, workdir):
    """Four available-now runs on one checkpoint: windows close and late rows drop as the watermark moves."""
    paths = pipeline.LayerPaths(workdir)
    silver = paths.table("silver")
    runs = [
        (["00:01", "00:06", "00:15"], {("00:00", 1)}),
        (["00:02", "00:07", "00:19:59"], set()),
        (["00:08"], set()),
        (["00:20"], {("00:05", 3)}),
    ]
    emitted = set()
    for n, (times, new) in enumerate(runs):
        stamps = [f"2026-03-01 {t}:00" if t.count(":") == 1 else f"2026-03-01 {t}" for t in times]
        silver_rows(spark, stamps, start_id=n * 10).write.mode("append").parquet(silver)
        pipeline.run(pipeline.stream_gold(spark, paths, "merchant_metrics"))
        rows = pipeline.read_gold(spark, paths, "merchant_metrics").collect()
        now = {(r["window_start"].strftime("%H:%M"), r["transaction_count"]) for r in rows}
        assert now - emitted == new, f"run {n + 1}"
        emitted = now
