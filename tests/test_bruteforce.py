"""Queries without reference SQL, checked against brute force computed outside Spark."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import json
import math

import pyarrow as pa
import pytest
import support

from paystream.operators import sequences
from paystream.plans import jobs, oracle


@pytest.fixture(scope="module")
def folder():
    return support.tables_dir("sf0.01")


@pytest.fixture(scope="module")
def silver_rows(folder):
    con = support.duck(folder)
    cols = ["transaction_id", "card_id", "merchant_id", "amount", "status", "kafka_timestamp", "kafka_partition", "kafka_offset"]
    return [dict(zip(cols, r)) for r in support.duck_rows(con, oracle.statement("refine_silver"), cols)]


def day(ts):
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def brute_bursts(rows, span_us=600_000_000, need=3):
    groups = collections.defaultdict(list)
    for r in rows:
        ts = int(r["kafka_timestamp"].timestamp() * 1_000_000)
        groups[(r["card_id"], r["merchant_id"], r["amount"])].append((ts, r["transaction_id"]))
    out = set()
    for key, items in groups.items():
        items.sort()
        times = [t for t, _ in items]
        last = None
        for t, _ in items:
            charges = bisect.bisect_left(times, t + span_us) - bisect.bisect_left(times, t)
            if charges >= need and (last is None or t >= last + span_us):
                out.add((*key, t, charges))
                last = t
    return out


def test_repeat_charge_bursts_on_made_up_rows(spark):
    # made-up payments: a card charged the same amount repeatedly, with a gap and a second burst
    from test_windows import silver_rows as build

    times = ["10:00:00", "10:01:00", "10:02:00", "10:09:59", "10:10:00", "10:10:30", "11:00:00", "11:00:01", "11:00:02"]
    df = build(spark, [f"2026-03-01 {t}" for t in times], amount=99.0)
    got = {(r["card_id"], r["merchant_id"], r["amount"], int(r["first_at"].timestamp() * 1e6), r["charges"])
           for r in sequences.repeat_charge_bursts(df).collect()}
    rows = [r.asDict() for r in df.collect()]
    for r in rows:
        r["kafka_timestamp"] = r["kafka_timestamp"].replace(tzinfo=dt.timezone.utc)
    assert got == brute_bursts(rows)
    assert len(got) == 2


def test_replay_backfill_round_trip(spark, folder):
    from pyspark.sql import functions as F

    settled = spark.read.parquet(f"{folder}/settled_transactions.parquet")
    encoded = jobs.replay_backfill(spark, folder)
    assert encoded.count() == settled.count()
    fields = ["schema_version", "transaction_id", "card_id", "merchant_id", "amount", "currency", "channel", "country", "status", "event_time"]
    back = encoded.select("transaction_id", "key", "value").collect()
    by_id = {r["transaction_id"]: r for r in settled.select(*fields).collect()}
    for r in back:
        payload = json.loads(r["value"])
        original = by_id[r["transaction_id"]]
        assert r["key"] == original["card_id"]
        for f in fields:
            assert payload.get(f) == original[f], f


def test_decline_model_beats_chance_on_held_out_rows(spark):
    """Declines carry a weak signal (channel, small amounts, bursts); at sf0.1 the holdout has
    about 20k rows, so an AUC standard error near 0.007: 0.52 is well clear of chance."""
    from pyspark.sql import functions as F

    from paystream.operators import models

    scored = jobs.decline_propensity_model(spark, support.tables_dir("sf0.1")).cache()
    try:
        assert scored.count() == jobs.refine_silver(spark, support.tables_dir("sf0.1")).count()
        assert scored.filter("held_out").count() > 10_000
        assert models.holdout_auc(scored) > 0.52
        stats = scored.agg(F.avg("declined").alias("rate"), F.avg("decline_probability").alias("predicted")).first()
        assert abs(stats["rate"] - stats["predicted"]) < 0.01
    finally:
        scored.unpersist()


def test_volume_anomaly_finds_an_injected_spike(spark):
    # made-up history: steady hourly volume for two weeks, then one hour with a burst
    from test_windows import silver_rows as build

    times = [f"2026-03-{d:02d} {h:02d}:{m:02d}:00" for d in range(1, 15) for h in range(24) for m in (5, 25, 45)]
    times += [f"2026-03-10 12:{m:02d}:30" for m in range(0, 60, 2)]
    from paystream.operators import models

    rows = models.merchant_volume_anomaly(build(spark, times)).collect()
    assert [(r["hour_start"].strftime("%d %H"), r["direction"]) for r in rows] == [("10 12", "spike")]


def test_volume_anomaly_needs_only_a_week_of_other_days(spark):
    # made-up history: three payments every hour for eight days, one hour with a burst
    from test_windows import silver_rows as build

    from paystream.operators import models

    times = [f"2026-03-{d:02d} {h:02d}:{m:02d}:00" for d in range(1, 9) for h in range(24) for m in (5, 25, 45)]
    assert models.merchant_volume_anomaly(build(spark, times)).count() == 0
    times += [f"2026-03-04 12:{m:02d}:30" for m in range(60)]
    assert [r["payments"] for r in models.merchant_volume_anomaly(build(spark, times)).collect()] == [63]


def test_volume_anomaly_finds_empty_hours_at_any_place(spark):
    # made-up history: eight payments in each morning hour of ten days, none in two of them, and a busier last day
    from test_windows import silver_rows as build

    from paystream.operators import models

    quiet = {(3, 9), (4, 9)}
    times = [f"2026-03-{d:02d} {h:02d}:{m:02d}:00" for d in range(1, 11) for h in (8, 9, 10) if (d, h) not in quiet for m in range(0, 56, 7)]
    times += ["2026-02-28 23:30:00", "2026-03-11 09:30:00"]
    counts = {}
    for at in (dt.datetime.fromisoformat(t).replace(minute=0) for t in times):
        counts[at] = counts.get(at, 0) + 1
    expected, at = [], min(counts)
    while at <= max(counts):
        others = [counts.get(t, 0) for k in range(-20, 21) if k and min(counts) <= (t := at + dt.timedelta(days=k)) <= max(counts)]
        paid, mean = counts.get(at, 0), sum(others) / len(others)
        spread = math.sqrt(max(sum((n - mean) ** 2 for n in others) / (len(others) - 1), mean, 1.0))
        if len(others) >= 7 and abs(paid - mean) >= max(2 * spread, 5):
            expected.append((at, paid, round(mean, 9), round(spread, 9)))
        at += dt.timedelta(hours=1)
    found = models.merchant_volume_anomaly(build(spark, times), threshold=2.0).collect()
    assert expected and sorted((r["hour_start"].replace(tzinfo=None), r["payments"], round(r["expected"], 9), round(r["stddev"], 9)) for r in found) == expected


def test_repeat_charge_pass_streams_a_long_run():
    # made-up charges, one a minute: each batch is answered before the next one is read
    read = []

    def batches():
        for first in range(0, 60, 7):
            read.append(first)
            rows = [{"card_id": "c", "merchant_id": "m", "amount": 5.0, "run": 1, "ts": t} for t in range(first, min(first + 7, 60))]
            yield pa.RecordBatch.from_pylist(rows)

    found = sequences._report_bursts(batches(), span_micros=10)
    assert next(found).column("ts").to_pylist() == [0] and read == [0]
    assert [t for batch in found for t in batch.column("ts").to_pylist()] == [10, 20, 30, 40, 50]


def test_repeat_charge_bursts_on_random_made_up_rows(spark):
    # made-up payments: a few cards charging a few amounts at random minutes, dense enough for bursts
    import random

    from pyspark.sql import types as T

    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        at = base + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        rows.append((f"t{i:04d}", f"c{rng.randrange(3)}", "m1", float(rng.choice([10, 20])), at))
    rows.append(("edge1", "c9", "m1", 5.0, base + dt.timedelta(minutes=9, seconds=59)))
    rows.append(("edge2", "c9", "m1", 5.0, base + dt.timedelta(minutes=10, seconds=1)))
    rows.append(("edge3", "c9", "m1", 5.0, base + dt.timedelta(minutes=19, seconds=58)))
    schema = T.StructType(
        [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("card_id", T.StringType()),
            T.StructField("merchant_id", T.StringType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("kafka_timestamp", T.TimestampType()),
        ]
    )
    df = spark.createDataFrame(rows, schema)
    got = {(r["card_id"], r["merchant_id"], r["amount"], int(r["first_at"].replace(tzinfo=dt.timezone.utc).timestamp() * 1e6), r["charges"])
           for r in sequences.repeat_charge_bursts(df).collect()}
    want = brute_bursts([dict(zip(["transaction_id", "card_id", "merchant_id", "amount", "kafka_timestamp"], r)) for r in rows])
    assert got == want
    assert any(key[0] == "c9" for key in want)
