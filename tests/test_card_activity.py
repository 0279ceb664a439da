"""Sessions, recovered declines and stale figures at their boundaries. All payments are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from paystream.operators.card_activity import card_sessions, decline_recovery
from paystream.operators.restatement import stale_groups

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HALF_HOUR = 1800
DAY = 86400


def payments(spark, rows):
    schema = "card_id string, merchant_id string, status string, amount double, kafka_timestamp timestamp"
    return spark.createDataFrame([(c, m, s, a, START + dt.timedelta(seconds=t)) for c, m, s, a, t in rows], schema).repartition(3)


def seconds(at):
    return (at.replace(tzinfo=at.tzinfo or dt.timezone.utc) - START).total_seconds()


def test_sessions(spark):
    draw = random.Random(4)
    times = {
        "busy": [i * 600.5 for i in range(500)],  # one session of more than three days
        "edge": [0, 1799.999999, 1799.999999 + HALF_HOUR, 5000, 5000, 5000 + HALF_HOUR - 0.000001],
        "single": [DAY - 1],
        "random": sorted(draw.uniform(0, 5 * DAY) for _ in range(300)),
    }
    rows = [(c, "m", "DECLINED", 1.5, t) for c, ts in times.items() for t in ts]
    want = []
    for card, at in times.items():
        groups = [[at[0]]]
        for a, b in zip(at, at[1:]):
            if round((b - a) * 1e6) >= HALF_HOUR * 10**6:
                groups.append([])
            groups[-1].append(b)
        want += [(card, round(g[0], 3), len(g), 1.5 * len(g)) for g in groups]
    found = card_sessions(payments(spark, rows)).collect()
    assert sorted((r["card_id"], round(seconds(r["session_start"].astimezone(dt.timezone.utc)), 3), r["payments"], r["total_amount"]) for r in found) == sorted(want)
    assert max(r["span_seconds"] for r in found) == 499 * 600.5


def test_declines_recover_within_a_day(spark):
    draw = random.Random(6)
    rows = [("a", "edge", "DECLINED", 10.0, 100), ("a", "edge", "APPROVED", 1.0, 100), ("a", "edge", "APPROVED", 1.0, 100 + DAY)]
    rows += [("a", "late", "DECLINED", 10.0, 100), ("a", "late", "APPROVED", 1.0, 100.000001 + DAY), ("a", "late", "APPROVED", 1.0, 99)]
    rows += [("b", "none", "DECLINED", 10.0, 5), ("a", "none", "APPROVED", 1.0, 6), ("b", "none", None, 1.0, 7)]
    rows += [(draw.choice("ab"), draw.choice(["m1", "m2"]), draw.choice(["APPROVED", "DECLINED", "DECLINED", "other"]), 2.0, draw.randrange(60) * 7200) for _ in range(200)]
    want = {}
    for card, merchant, status, amount, at in rows:
        if status == "DECLINED":
            saved = any(r[:3] == (card, merchant, "APPROVED") and 0 < round((r[4] - at) * 1e6) <= DAY * 10**6 for r in rows)
            n, k, lost = want.get(merchant, (0, 0, 0.0))
            want[merchant] = n + 1, k + saved, lost + (0 if saved else amount)
    found = {r["merchant_id"]: (r["declines"], r["recovered"], r["lost_amount"]) for r in decline_recovery(payments(spark, rows)).collect()}
    assert found == want and want["edge"][1] == 1 and want["late"][1] == 0 and want["none"][1] == 0


def test_stale_groups_match_null_with_null(spark):
    schema = "day_start date, country string, channel string, transaction_count long, total_amount double, approval_rate double"
    day = dt.date(2026, 3, 1)
    published = spark.createDataFrame([(day, None, "POS", 2, 5.0, 1.0), (day, "IN", None, 3, 5.0, 1.0), (day, "US", "POS", 1, 1.0, 0.0)], schema)
    restated = spark.createDataFrame([(day, None, "POS", 2, 5.0, 1.0), (day, "IN", None, 4, 9.0, 0.5), (day, "GB", "POS", 1, 7.0, 0.0)], schema)
    found = {(r["country"], r["channel"]): (r["published_count"], r["restated_count"], r["published_amount"]) for r in stale_groups(published, restated).collect()}
    assert found == {("IN", None): (3, 4, 5.0), ("GB", "POS"): (0, 1, None), ("US", "POS"): (1, 0, 1.0)}
