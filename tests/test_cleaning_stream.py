"""The cleaning stream inserts each id once, whatever fails or repeats. All payments are made up for the test."""

from __future__ import annotations

import pytest
from builders import event, message, topic

from paystream.operators import landing
from paystream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from paystream.sources import sinks
from paystream.streaming import pipeline


def land(spark, paths, *messages):
    rows = [message(event(transaction_id=i), offset, at) for i, offset, at in messages]
    sinks.insert_new_positions(landing.land(topic(spark, rows)), paths.table("bronze"), BRONZE_SCHEMA)


def cleaned(spark, paths):
    return sorted((r["transaction_id"], r["kafka_offset"]) for r in spark.read.parquet(paths.table("silver")).collect())


def test_each_id_is_inserted_once(spark, workdir):
    paths = pipeline.LayerPaths(workdir)
    # an id settled earlier under a position that the topic uses for another payment
    seed = landing.classify(landing.land(topic(spark, [message(event(transaction_id="old"), 2)])))
    land(spark, paths, ("a", 1, "2026-03-01 10:00:05"), ("a", 2, "2026-03-01 10:00:00"), ("old", 3, "2026-03-01 10:00:00"))
    pipeline.run(pipeline.stream_silver(spark, paths, settled=seed))
    assert cleaned(spark, paths) == [("a", 2), ("old", 2)]

    # written, then lost before the batch was committed; meanwhile an earlier copy lands
    def fails(batch, batch_id):
        pipeline.silver_writer(paths)(batch, batch_id)
        raise RuntimeError("made-up failure")

    land(spark, paths, ("b", 4, "2026-03-01 11:00:00"), ("a", 5, "2026-03-01 09:00:00"))
    with pytest.raises(Exception, match="made-up failure"):
        pipeline.run(pipeline.stream_silver(spark, paths, writer=fails))
    land(spark, paths, ("b", 6, "2026-03-01 08:00:00"), ("c", 7, "2026-03-01 08:00:00"))
    pipeline.run(pipeline.stream_silver(spark, paths))
    want = [("a", 2), ("b", 4), ("c", 7), ("old", 2)]
    assert cleaned(spark, paths) == want

    class Replay(pipeline.LayerPaths):
        def checkpoint(self, name):
            return f"{super().checkpoint(name)}-replay"

    pipeline.run(pipeline.stream_silver(spark, Replay(workdir)))
    assert cleaned(spark, paths) == want


def test_a_failure_before_the_write_loses_nothing(spark, workdir):
    paths = pipeline.LayerPaths(workdir)

    def fails(batch, batch_id):
        raise RuntimeError("made-up failure")

    land(spark, paths, ("a", 1, "2026-03-01 10:00:00"))
    with pytest.raises(Exception, match="made-up failure"):
        pipeline.run(pipeline.stream_silver(spark, paths, writer=fails))
    land(spark, paths, ("a", 2, "2026-03-01 09:00:00"), ("b", 3, "2026-03-01 09:00:00"))
    pipeline.run(pipeline.stream_silver(spark, paths))
    pipeline.run(pipeline.stream_silver(spark, paths))
    assert cleaned(spark, paths) == [("a", 1), ("b", 3)]


def test_an_insert_reads_only_the_offsets_it_names(spark, workdir):
    paths = pipeline.LayerPaths(workdir)
    sinks.ensure_table(spark, paths.table("silver"), None, SILVER_SCHEMA)
    land(spark, paths, *[(f"t{n}", n, "2026-03-01 10:00:00") for n in range(9)])
    named = spark.createDataFrame([("t4", 0, 4), ("t6", 0, 6)], "transaction_id string, kafka_partition int, kafka_offset long")
    assert spark.read.parquet(paths.table("bronze")).filter(sinks.within_offsets(named)).count() == 3
    for _ in range(2):
        pipeline.silver_writer(paths)(named, 0)
        assert cleaned(spark, paths) == [("t4", 4), ("t6", 6)]


def test_only_the_named_messages_are_classified(spark, workdir, monkeypatch):
    paths = pipeline.LayerPaths(workdir)
    land(spark, paths, *[(f"t{n}", n, "2026-03-01 10:00:00") for n in range(9)])
    named = spark.createDataFrame([("t4", 0, 4), ("t6", 0, 6)], "transaction_id string, kafka_partition int, kafka_offset long")
    classify, classified = landing.classify, []
    monkeypatch.setattr(landing, "classify", lambda rows: classified.append(rows.count()) or classify(rows))
    pipeline.silver_writer(paths)(named, 0)
    assert classified == [2]
    assert cleaned(spark, paths) == [("t4", 4), ("t6", 6)]
