"""Column layouts of every table the library reads or writes.

The payment event is a flat record of ten fields. Each layer adds columns
to it: bronze keeps the raw text and the topic position, the classified and
cleaned layers add the rejection reason and the lateness flag.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten payload fields of a payment event, in schema order, with their types.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("schema_version", T.IntegerType()),
    ("transaction_id", T.StringType()),
    ("card_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("channel", T.StringType()),
    ("country", T.StringType()),
    ("status", T.StringType()),
    ("event_time", T.StringType()),
)

EVENT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in EVENT_FIELDS)

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Columns a topic source delivers (the Kafka source layout).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LINEAGE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("raw_json", T.StringType()),
    ("kafka_partition", T.IntegerType()),
    ("kafka_offset", T.LongType()),
    ("kafka_timestamp", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
)

BRONZE_COLUMNS: tuple[str, ...] = EVENT_COLUMNS + tuple(n for n, _ in LINEAGE_FIELDS)
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EVENT_FIELDS + LINEAGE_FIELDS]
)

CLASSIFIED_COLUMNS: tuple[str, ...] = BRONZE_COLUMNS + ("rejection_reason", "is_late")
CLASSIFIED_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [
        T.StructField("rejection_reason", T.StringType(), True),
        T.StructField("is_late", T.BooleanType(), True),
    ]
)

# The cleaned (silver) layout puts the key first.
SILVER_COLUMNS: tuple[str, ...] = ("transaction_id",) + tuple(
    c for c in CLASSIFIED_COLUMNS if c != "transaction_id"
)
SILVER_SCHEMA = T.StructType([CLASSIFIED_SCHEMA[c] for c in SILVER_COLUMNS])

POSITION_COLUMNS: tuple[str, str] = ("kafka_partition", "kafka_offset")

MERCHANT_METRICS_COLUMNS = (
    "window_start",
    "window_end",
    "merchant_id",
    "transaction_count",
    "total_amount",
    "approval_rate",
)
VELOCITY_ALERT_COLUMNS = ("window_start", "window_end", "card_id", "txn_count_in_window")
DAILY_SUMMARY_COLUMNS = (
    "day_start",
    "day_end",
    "country",
    "channel",
    "transaction_count",
    "total_amount",
    "approval_rate",
)

MERCHANT_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("merchant_name", T.StringType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("onboarded_at", T.TimestampType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

FAULT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("logged_at", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("detail", T.StringType(), True),
    ]
)
