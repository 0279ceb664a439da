"""Small hand-built inputs for edge-case tests. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from paystream.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(**overrides) -> dict:
    base = {
        "schema_version": 1,
        "transaction_id": "t-1",
        "card_id": "card_000000001",
        "merchant_id": "m_000001",
        "amount": 100.0,
        "currency": "INR",
        "channel": "POS",
        "country": "IN",
        "status": "APPROVED",
        "event_time": "2026-03-01T10:00:00.000000+00:00",
    }
    base.update(overrides)
    return {k: v for k, v in base.items() if v is not ...}


def message(payload, offset: int, ts: str = "2026-03-01 10:00:00", partition: int = 0, key: str | None = "k"):
    """One topic row; ``payload`` is a dict (encoded as JSON), raw text, bytes or None."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode()
    elif isinstance(payload, str):
        value = payload.encode()
    else:
        value = payload
    return (key.encode() if key is not None else None, value, "card-auth-events", partition, offset, at(ts), 0)


def topic(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
