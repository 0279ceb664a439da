"""Numbering of a total order over several tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paystream.operators.ordering import numbered, placed


def test_numbers_are_gapless_and_follow_the_order(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "hot", "cold", None]), draw.randrange(10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at long, id long").repartition(5)
    found = numbered(placed(df, ["k"], ["at", "id"]).checkpoint(), ["k"], "n", total="of").collect()
    for key in ("hot", "cold", None):
        want = sorted((at, i) for k, at, i in rows if k == key)
        mine = sorted((r for r in found if r["k"] == key), key=lambda r: r["n"])
        assert [r["n"] for r in mine] == list(range(len(want)))
        assert [(r["at"], r["id"]) for r in mine] == want
        assert {r["of"] for r in mine} == {len(want)}


def test_a_large_group_is_spread_over_tasks(spark):
    df = spark.range(5000).select(F.lit("one").alias("k"), "id")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # would join parts this small
    spark.conf.set(setting, "false")
    try:
        tasks = placed(df, ["k"], ["id"]).select(F.shiftright("_place", 33)).distinct().count()
    finally:
        spark.conf.unset(setting)
    assert tasks == 8


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, id long")
    assert numbered(placed(df, ["k"], ["id"]).checkpoint(), ["k"], "n").collect() == []
