"""Case files against plain loops, and their counts against the lists of alerts. The payments are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from paystream.operators.cases import card_risk_cases
from paystream.plans import jobs

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(second):
    return START + dt.timedelta(seconds=second)


def test_cases_equal_plain_loops(spark):
    draw = random.Random(9)
    payments = [(f"t{i}", draw.choice(["busy", "busy", "a", "b", "A", "quiet"]), draw.choice(["APPROVED", "DECLINED", None]), float(i % 7), draw.randrange(50)) for i in range(400)]
    silver = spark.createDataFrame([(t, c, s, a, at(n)) for t, c, s, a, n in payments], "transaction_id string, card_id string, status string, amount double, kafka_timestamp timestamp")
    episodes = [("busy", 20), ("busy", 30), ("only", 5)]
    bursts = [("a", 17), (None, 3)]
    hops = [p for p in payments if p[1] in ("b", "busy")][5:9]
    outliers = [*hops[:1], *[p for p in payments if p[1] == "A"][:2]]
    by_payment = lambda rows: spark.createDataFrame([(p[0], p[1]) for p in rows], "transaction_id string, card_id string")
    found = card_risk_cases(
        silver,
        spark.createDataFrame([(c, at(n)) for c, n in episodes], "card_id string, episode_start timestamp"),
        by_payment(hops),
        spark.createDataFrame([(c, at(n)) for c, n in bursts], "card_id string, first_at timestamp"),
        by_payment(outliers),
        spark.createDataFrame([("busy", "ring"), ("quiet", "ring")], "card_id string, ring_id string"),
    )
    want = set()
    for card in {c for c, _ in episodes + bursts} | {p[1] for p in hops + outliers}:
        lists = [[n for c, n in episodes if c == card], [p[4] for p in hops if p[1] == card], [n for c, n in bursts if c == card], [p[4] for p in outliers if p[1] == card]]
        times = sum(lists, [])
        approved = sum(a for _, c, s, a, n in payments if c == card and s == "APPROVED" and n >= min(times))
        want.add((card, *map(len, lists), min(times), max(times), float(approved), "ring" if card == "busy" else None))
    seconds = [(F.unix_seconds(c) - int(START.timestamp())).alias(c) for c in ("first_alert_at", "last_alert_at")]
    rows = found.select(*found.columns[:5], *seconds, "approved_since", "ring_id").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_every_alert_is_in_one_case(spark, small_tables):
    cases = jobs.card_risk_cases(spark, small_tables)
    lists = {
        "velocity_episodes": jobs.velocity_alert_episodes,
        "country_hops": jobs.country_hop_alerts,
        "repeat_bursts": jobs.repeat_charge_bursts,
        "outlier_payments": jobs.amount_outliers,
    }
    totals = cases.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("card_id").alias("cards"), *[F.sum(c).alias(c) for c in lists]).first()
    assert totals["rows"] == totals["cards"] > 0
    assert {name: totals[name] for name in lists} == {name: job(spark, small_tables).count() for name, job in lists.items()}
