"""Card profiles kept by a stream: any order of arrival, restarts and retries. All payments are made up for the test."""

from __future__ import annotations

import random

from builders import at

from paystream.operators.card_activity import card_profiles
from paystream.schemas import SILVER_SCHEMA
from paystream.sources import sinks, snapshots
from paystream.streaming import pipeline


def payments(spark, rows):
    found = [{"transaction_id": i, "card_id": c, "merchant_id": m, "status": s, "amount": a, "kafka_timestamp": at(t)} for i, c, m, s, a, t in rows]
    return spark.createDataFrame(found, SILVER_SCHEMA)


ROWS = [
    ("t1", "a", "m1", "APPROVED", 10.0, "2026-03-01 10:00:00"),
    ("t2", "a", "m2", "DECLINED", 5.0, "2026-03-03 10:00:00"),
    ("t3", "a", None, None, 7.0, "2026-03-03 10:00:00"),
    ("t4", "a", "m4", "APPROVED", 2.5, "2026-02-01 10:00:00"),
    ("t5", "b", "m1", "declined", 1.0, "2026-03-01 10:00:00"),
    ("t6", "b", "m1", "APPROVED", 4.0, "2026-01-01 10:00:00"),
]


def current(spark, paths):
    return sorted(map(tuple, pipeline.read_card_profiles(spark, paths).collect()))


def test_profiles_follow_late_payments_across_restarts(spark, workdir):
    paths = pipeline.LayerPaths(workdir)
    sinks.ensure_table(spark, paths.table("silver"), None, SILVER_SCHEMA)
    assert current(spark, paths) == []
    rows = random.Random(2).sample(ROWS, len(ROWS))
    for start in range(0, len(rows), 2):
        sinks.append(payments(spark, rows[start : start + 2]), paths.table("silver"))
        pipeline.run(pipeline.stream_card_profiles(spark, paths, max_files=1))
        assert current(spark, paths) == sorted(map(tuple, card_profiles(payments(spark, rows[: start + 2])).collect()))
    a, b = current(spark, paths)
    assert a[:4] == ("a", 4, 1, 12.5) and a[6:] == ("t3", None, None, None)
    assert b[:4] == ("b", 2, 0, 4.0) and b[6] == "t5"
    pipeline.run(pipeline.stream_card_profiles(spark, paths))  # nothing new
    assert current(spark, paths) == [a, b]


def test_a_retried_batch_changes_nothing_and_old_versions_go(spark, workdir):
    path = f"{workdir}/profiles"
    write = snapshots.snapshot_writer(path)
    for batch in range(4):
        write(spark.range(batch + 1), batch)
    before = snapshots.versions(spark, path)
    assert list(before) == [2, 3]
    write(spark.range(99), 3)
    snapshots.snapshot_writer(path)(spark.range(99), 3)  # after a restart
    assert snapshots.versions(spark, path) == before and snapshots.read_latest(spark, path).count() == 4


def test_half_a_version_is_not_read(spark, workdir):
    path = f"{workdir}/profiles"
    snapshots.snapshot_writer(path)(spark.range(3), 0)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/1-cut")
    assert snapshots.read_latest(spark, path).count() == 3
    snapshots.snapshot_writer(path)(spark.range(5), 1)  # the retry
    assert snapshots.read_latest(spark, path).count() == 5
