"""Encoders that turn rows back into keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystream.schemas import EVENT_COLUMNS


def event_json(columns=EVENT_COLUMNS) -> Column:
    """The event fields as one JSON object; NULL fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def iso_utc(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds, e.g. 2026-03-01T10:00:00.000000Z.

    Built from the epoch, so the session's time zone and its clock changes play no part.
    """
    micros = F.unix_micros(ts)
    second = F.floor(micros / F.lit(1_000_000)).cast("long")
    day = F.date_from_unix_date(F.floor(second / F.lit(86_400)).cast("int"))
    of_day = F.pmod(second, F.lit(86_400))
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        day.cast("string"),
        F.floor(of_day / F.lit(3600)).cast("int"),
        F.floor(of_day / F.lit(60)).cast("int") % F.lit(60),
        of_day % F.lit(60),
        F.pmod(micros, F.lit(1_000_000)),
    )
    return F.when(ts.isNotNull(), text)


def dead_letter_json() -> Column:
    """Reason, raw text and topic position of a rejected message as one JSON object.

    Every field is always present; a missing payload is written as JSON null.
    """
    return F.to_json(
        F.struct(
            F.col("rejection_reason"),
            F.col("raw_json"),
            F.col("kafka_partition"),
            F.col("kafka_offset"),
            iso_utc(F.col("kafka_timestamp")).alias("kafka_timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
