"""Idempotent inserts: retries, replays and downstream readers never see a row twice."""

from __future__ import annotations

from builders import event, message, topic
from pyspark.sql import functions as F

from paystream.operators import landing
from paystream.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from paystream.sources import sinks
from paystream.streaming import pipeline


def silver_batch(spark, ids, offset0=0):
    msgs = [message(event(transaction_id=i), offset0 + n) for n, i in enumerate(ids)]
    classified = landing.classify(landing.land(topic(spark, msgs)))
    from paystream.operators import cleansing

    return cleansing.dedup_transactions(landing.valid_rows(classified)).select(*SILVER_COLUMNS)


def test_insert_new_keys_is_idempotent(spark, workdir):
    target = f"{workdir}/silver"
    downstream = f"{workdir}/downstream"
    sinks.ensure_table(spark, target, None, SILVER_SCHEMA)

    def drain():
        stream = pipeline.table_stream(spark, target, SILVER_SCHEMA)
        q = stream.writeStream.format("parquet").option("path", downstream)
        q = q.option("checkpointLocation", f"{workdir}/ck-down").trigger(availableNow=True).start()
        pipeline.run(q)
        return spark.read.parquet(downstream).count()

    first = silver_batch(spark, ["1", "2", "2", "3"])
    sinks.insert_new_keys(first, target, SILVER_SCHEMA)  # the write happened, then the run failed
    assert spark.read.parquet(target).count() == 3 and drain() == 3
    sinks.insert_new_keys(first, target, SILVER_SCHEMA)  # retry of the same batch
    assert spark.read.parquet(target).count() == 3 and drain() == 3
    sinks.insert_new_keys(silver_batch(spark, ["3", "4"], offset0=10), target, SILVER_SCHEMA)
    assert spark.read.parquet(target).count() == 4 and drain() == 4
    sinks.insert_new_keys(silver_batch(spark, ["1", "2", "3", "4"], offset0=20), target, SILVER_SCHEMA)  # replay
    assert spark.read.parquet(target).count() == 4 and drain() == 4


def test_positions_land_once(spark, workdir):
    from paystream.schemas import BRONZE_SCHEMA

    target = f"{workdir}/bronze"
    msgs = [message(event(transaction_id="a"), 1), message(event(transaction_id="a"), 1), message("junk", 2)]
    batch = landing.land(topic(spark, msgs))
    sinks.insert_new_positions(batch, target, BRONZE_SCHEMA)
    sinks.insert_new_positions(batch, target, BRONZE_SCHEMA)
    assert spark.read.parquet(target).count() == 2


def test_landed_messages_are_not_parsed_again(spark, workdir, monkeypatch):
    land, parsed = landing.land, []
    monkeypatch.setattr(landing, "land", lambda messages: parsed.append(messages.count()) or land(messages))
    write = pipeline.bronze_writer(f"{workdir}/bronze")
    first = [message(event(transaction_id="a"), 1), message(event(transaction_id="a"), 1), message("junk", 2)]
    for msgs in (first, first, [*first, message(event(transaction_id="b"), 3)]):
        write(topic(spark, msgs), 0)
    assert parsed == [2, 0, 1]
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(f"{workdir}/bronze").collect()) == [1, 2, 3]


def test_a_batch_is_read_once_for_its_rejects(spark, workdir):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(offset):
        reads.add(1)
        return True

    # made-up messages: two of the four are no payments
    msgs = [message(event(transaction_id="a"), 1), message("junk", 2), message(event(transaction_id="b"), 3), message("junk", 4)]
    batch = landing.classify(landing.land(topic(spark, msgs))).filter(counted.asNondeterministic()("kafka_offset"))
    pipeline.quarantine_writer(f"{workdir}/quarantine")(batch, 0)
    assert reads.value == len(msgs)
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(f"{workdir}/quarantine").collect()) == [2, 4]


def test_missing_quarantine_reads_empty(spark, workdir):
    assert pipeline.read_quarantine(spark, pipeline.LayerPaths(workdir)).count() == 0


def test_dedup_within_watermark_keeps_state_only_past_the_watermark(spark, workdir):
    """Copies inside the delay are dropped (which copy of a micro-batch survives is not ordered);
    a copy arriving after its id's state expired passes again."""
    from builders import message

    from paystream.schemas import BRONZE_SCHEMA

    paths = pipeline.LayerPaths(workdir)
    bronze = paths.table("bronze")
    runs = [
        [message(event(transaction_id="a"), 1, "2026-03-01 10:00:00"), message(event(transaction_id="a"), 2, "2026-03-01 10:00:30")],
        [message(event(transaction_id="b"), 3, "2026-03-01 11:00:00")],
        [message(event(transaction_id="a"), 4, "2026-03-01 11:00:05")],
    ]
    for rows in runs:
        sinks.insert_new_positions(landing.land(topic(spark, rows)), bronze, BRONZE_SCHEMA)
        pipeline.run(pipeline.stream_dedup_within_watermark(spark, paths))
    out = sorted((r["transaction_id"], r["kafka_offset"]) for r in spark.read.parquet(paths.table("dedup_within_watermark")).collect())
    assert [i for i, _ in out] == ["a", "a", "b"]
    assert out[0][1] in (1, 2) and out[1] == ("a", 4)
