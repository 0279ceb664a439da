"""Landing (bronze) and classification of topic messages.

``land`` is a pure projection: it parses each message and keeps its raw text
and position, dropping nothing. It works on a batch table and on a stream.

A topic export can hold the same message twice (same partition and offset,
identical content). Removing those copies needs a shuffle, so it is a separate
step, ``distinct_positions``, that callers apply at the narrowest point of
their plan: after filters and projections, when fewer bytes move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.payload import raw_event, typed_event, utf8_text
from paystream.functions.rules import is_late, rejection_reason
from paystream.schemas import POSITION_COLUMNS


def land(topic: DataFrame, strict: bool = True, ingested_at: Column | None = None) -> DataFrame:
    """Topic rows to bronze rows: ten typed payload fields, raw text, position, ingest time."""
    decoded = topic.select(
        utf8_text(F.col("value")).alias("raw_json"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    # The parse sits inside a generator: Catalyst cannot push later filters
    # (validation, checks on fields) below it, so each message is parsed once
    # instead of once per field a filter reads. The position columns pass
    # through the generator unchanged, so a partitioning on them survives.
    parsed = decoded.select(*decoded.columns, F.inline(F.array(F.struct(raw_event(F.col("raw_json"), strict).alias("payload")))))
    return parsed.select(
        *typed_event(F.col("payload"), F.col("raw_json"), strict),
        *decoded.columns,
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


def classify(bronze: DataFrame, rules: Sequence[tuple[Column, str]] | None = None) -> DataFrame:
    """Add ``rejection_reason`` (first failing rule, else NULL) and ``is_late``."""
    return bronze.withColumns({"rejection_reason": rejection_reason(rules), "is_late": is_late()})


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("rejection_reason").isNull())


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("rejection_reason").isNotNull())


def distinct_positions(df: DataFrame, positions: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """One row per topic position; repeated exports of a message are identical copies."""
    return df.dropDuplicates(list(positions))
