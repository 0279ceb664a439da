"""Republishing to a new topic, repairing the quarantine and dead letters, on whole tables and crafted payloads."""

from __future__ import annotations

import support
from builders import event, message, topic
from pyspark.sql import Window
from pyspark.sql import functions as F

from paystream.operators import landing, repair
from paystream.schemas import EVENT_COLUMNS
from paystream.sources.tables import TableSet
from paystream.streaming import jobs, pipeline


def test_rebuilt_table_equals_the_published_history(spark, small_tables):
    found = jobs.republish_and_rebuild(spark, small_tables).cache()
    settled = TableSet(small_tables).settled(spark)
    passing = settled.where("amount > 0 AND (currency IS NULL OR currency = 'INR')")
    columns = [*EVENT_COLUMNS, "kafka_timestamp"]
    assert not support.diff_rows(support.spark_rows(found, columns), support.spark_rows(passing, columns))
    by_card = Window.partitionBy("card_id").orderBy("kafka_timestamp", "transaction_id")
    earlier = found.withColumn("before", F.lag("kafka_offset").over(by_card))
    assert earlier.where("before >= kafka_offset").count() == 0
    assert found.groupBy("card_id").agg(F.count_distinct("kafka_partition").alias("n")).where("n > 1").count() == 0


def test_new_topic_has_no_gaps(spark, small_tables):
    from paystream.operators.publish import in_card_order

    settled = TableSet(small_tables).settled(spark)
    ends = in_card_order(settled, 3).groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count_distinct("offset").alias("n"))
    rows = ends.collect()
    assert all(r["lo"] == 0 and r["hi"] + 1 == r["n"] for r in rows) and sum(r["n"] for r in rows) == settled.count()


def test_second_repair_inserts_nothing(spark, small_tables):
    paths = jobs.ingest(spark, small_tables)
    before = spark.read.parquet(paths.table("silver")).count()
    first = pipeline.reprocess_quarantine(spark, paths).count()
    assert spark.read.parquet(paths.table("silver")).count() == before + first and first > 0
    assert pipeline.reprocess_quarantine(spark, paths).count() == 0
    silver = spark.read.parquet(paths.table("silver"))
    assert silver.count() == before + first == silver.select("transaction_id").distinct().count()


def test_only_damage_of_form_is_repaired(spark):
    cases = [("12.50", "INR", True), (" 7 ", " inr ", True), ("-3", "INR", False), ("1e3", "INR", False), ("1,5", "INR", False),
             (".5", "INR", False), ("12\n", "INR", False), (8, "Inr", True), (8, "ınr", False), (8, "INR\t", False), (0, "inr", False), (None, "inr", False)]
    rows = [message(event(transaction_id=str(i), amount=a, currency=c), i) for i, (a, c, _) in enumerate(cases)]
    quarantine = landing.rejected_rows(landing.classify(landing.land(topic(spark, rows))))
    assert quarantine.count() == len(cases)
    passed = {int(r["transaction_id"]) for r in landing.valid_rows(repair.repaired(quarantine)).collect()}
    assert passed == {i for i, (*_, ok) in enumerate(cases) if ok}


def test_payload_cannot_bring_its_own_end_mark(spark):
    import json

    payment = json.dumps(event(transaction_id="x"))
    rows = [message(payment + tail, i) for i, tail in enumerate(["", ' ,{"paystream:end":1}] junk', ',{"paystream:end":null}', " junk", ",{}"])]
    landed = landing.land(topic(spark, rows)).select("kafka_offset", "transaction_id").collect()
    assert {r["kafka_offset"]: r["transaction_id"] for r in landed} == {0: "x", 1: None, 2: None, 3: None, 4: None}
