"""Risk features at their boundaries, against a loop over all pairs. All payments are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from builders import at

from paystream.operators.risk_features import payment_risk_features

START = at("2026-03-01 00:00:00")
SCHEMA = "transaction_id string, card_id string, merchant_id string, status string, amount double, kafka_timestamp timestamp"


def features(spark, rows):
    table = spark.createDataFrame([(i, c, m, s, a, START + dt.timedelta(microseconds=t)) for i, c, m, s, a, t in rows], SCHEMA)
    return {r["transaction_id"]: tuple(r)[1:] for r in payment_risk_features(table.repartition(3)).collect()}


def expected(rows):
    found = {}
    for i, card, merchant, _, _, t in rows:
        before = [r for r in rows if r[5] < t]
        own = [r for r in before if r[1] == card]
        day = [r for r in own if t - r[5] <= 86_400_000_000]
        there = [r for r in before if r[2] == merchant and t - r[5] <= 3_600_000_000]
        found[i] = (
            sum(t - r[5] <= 300_000_000 for r in own),
            len(day),
            sum(r[3] == "DECLINED" for r in day),
            len({r[2] for r in day}),
            float(sum(round(r[4] * 100) for r in day)) / 100,
            (t - max(r[5] for r in own)) / 1e6 if own else None,
            any(r[2] == merchant for r in own),
            len(there),
            sum(r[3] == "DECLINED" for r in there),
        )
    return found


def test_features_equal_a_loop_over_all_pairs(spark):
    draw = random.Random(31)
    second, day = 1_000_000, 86_400_000_000
    edges = [0, 0, 1, 300 * second, 300 * second + 1, 3600 * second, 3600 * second + 1, day, day + 1, day + 2, 3 * day]
    rows = [("edge", draw.choice(["m1", "m2"]), t) for t in edges]
    rows += [("busy", draw.choice(["m1", "m2", "m3"]), draw.randrange(3 * day)) for _ in range(150)]
    rows += [("steps", f"m{draw.randrange(9)}", 900 * second * draw.randrange(400)) for _ in range(200)]
    rows = [(f"t{n}", c, m, draw.choice(["APPROVED", "DECLINED", None]), draw.randrange(1, 10**6) / 100, t) for n, (c, m, t) in enumerate(rows)]
    assert features(spark, rows) == expected(rows)


def test_an_amount_that_is_no_number_counts_only_within_its_day(spark):
    day = 86_400_000_000
    rows = [("a", "c", "m", None, math.nan, 0), ("b", "c", "m", None, 0.1, day), ("c", "c", "m", None, 0.2, day + 1), ("d", "c", "m", None, 1.0, day + 2)]
    found = features(spark, rows)
    assert math.isnan(found["b"][4]) and found["c"][4] == 0.1 and found["d"][4] == 0.3


def test_no_payments(spark):
    assert features(spark, []) == {}
