"""Parsing, validation and lateness on hand-built messages."""

from __future__ import annotations

import pytest
from builders import event, message, topic

from paystream.operators import landing

MISSING = ...


def classify_one(spark, payload, ts="2026-03-01 10:00:00"):
    row = landing.classify(landing.land(topic(spark, [message(payload, 1, ts)]))).collect()[0]
    return row


@pytest.mark.parametrize(
    "payload, reason",
    [
        (event(), None),
        (event(wallet={"x": "y" * 50}), None),
        (event(card_id=MISSING, amount=-5.0), "missing_card_id"),
        (event(merchant_id=MISSING), "missing_merchant_id"),
        (event(transaction_id=MISSING), "unparseable_json"),
        (event(amount=MISSING), "missing_amount"),
        (event(amount="12.5"), "missing_amount"),
        (event(amount=0), "non_positive_amount"),
        (event(amount=-1.0), "non_positive_amount"),
        (event(currency="XXX"), "invalid_currency"),
        (event(currency="inr"), "invalid_currency"),
        (event(currency="INR "), "invalid_currency"),
        (event(currency=MISSING), None),
        (event(card_id=12345), "missing_card_id"),
        (event(merchant_id=True), "missing_merchant_id"),
    ],
)
def test_rejection_reason(spark, payload, reason):
    assert classify_one(spark, payload)["rejection_reason"] == reason


def test_nan_amount_passes(spark):
    text = '{"transaction_id": "t-9", "card_id": "c", "merchant_id": "m", "amount": NaN, "currency": "INR"}'
    row = classify_one(spark, text)
    assert row["rejection_reason"] is None
    assert row["amount"] != row["amount"]


@pytest.mark.parametrize("text", ['{"transaction_id": "t-1", "card_id": "c', "", "null", "{}", "[]", "not json", None])
def test_unusable_payload_is_missing_card(spark, text):
    row = classify_one(spark, text)
    assert row["rejection_reason"] == "missing_card_id"
    assert row["is_late"] is None
    assert row["raw_json"] == text


@pytest.mark.parametrize(
    "event_time, received, late",
    [
        ("2026-03-01T00:00:00.000Z", "2026-03-01 00:02:00.999", False),
        ("2026-03-01T00:00:00.999Z", "2026-03-01 00:02:01.000", True),
        ("2026-03-01T00:10:00+00:00", "2026-03-01 00:00:00", False),
        ("2026-03-01T05:30:00+05:30", "2026-03-01 00:02:01", True),
        ("2026-03-01 00:00:00", "2026-03-01 01:00:00", None),
        ("2026-03-01T00:00:00+0530", "2026-03-01 01:00:00", None),
        ("03/01/2026 00:00", "2026-03-01 01:00:00", None),
        ("junk", "2026-03-01 01:00:00", None),
        ("2026-03-01T00:00:00Z\n", "2026-03-01 01:00:00", None),
        (MISSING, "2026-03-01 01:00:00", None),
    ],
)
def test_lateness(spark, event_time, received, late):
    row = classify_one(spark, event(event_time=event_time), ts=received)
    assert row["is_late"] is late


WHOLE = '{"transaction_id": "t-1", "card_id": "c", "merchant_id": "m", "amount": 5.0, "currency": "INR"}'


# deliberately corrupted payloads, made up for the test
@pytest.mark.parametrize(
    "text",
    [WHOLE + " junk", WHOLE + WHOLE, WHOLE + "," + WHOLE, WHOLE + "]", WHOLE + "] []", "[" + WHOLE + "]", WHOLE.replace('"', "'")],
)
def test_only_one_json_object_is_a_payment(spark, text):
    row = classify_one(spark, text)
    assert row["transaction_id"] is None and row["rejection_reason"] == "missing_card_id"
    assert row["raw_json"] == text


def test_white_space_around_the_object_is_fine(spark):
    assert classify_one(spark, f" \n{WHOLE}\r\n ")["rejection_reason"] is None


def test_dead_letter_time_ignores_clock_changes(spark):
    from pyspark.sql import functions as F

    from paystream.functions.encode import iso_utc

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = 1_772_937_000_000_250  # 2026-03-08 02:30 UTC, a wall-clock time that New York skips
        row = spark.range(1).select(iso_utc(F.timestamp_micros(F.lit(micros))).alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["t"] == "2026-03-08T02:30:00.000250Z"


def test_fields_kept_exactly(spark):
    row = classify_one(spark, event(merchant_id=" M_000001 ", schema_version=2, status="PENDING"))
    assert row["merchant_id"] == " M_000001 "
    assert row["schema_version"] == 2
    assert row["status"] == "PENDING"


def test_wrong_json_types_are_null(spark):
    row = classify_one(spark, event(schema_version="1", amount=True, channel=["POS"], country={"c": 1}))
    assert row["schema_version"] is None and row["amount"] is None
    assert row["channel"] is None and row["country"] is None


def test_invalid_utf8_is_replaced(spark):
    row = landing.land(topic(spark, [message(b'{"card_id": "a\xffb"}', 1)])).collect()[0]
    assert row["raw_json"] == '{"card_id": "a�b"}'
    assert row["card_id"] == "a�b"
