"""The producer's fault log: typed loading and an audit against what cleaning did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.payload import iso_instant


def load_fault_log(fault_log: DataFrame) -> DataFrame:
    """One row per distinct (logged_at, event_type, transaction_id), with logged_at parsed."""
    unique = fault_log.dropDuplicates(["logged_at", "event_type", "transaction_id"])
    return unique.select(
        F.col("logged_at").alias("logged_at_text"),
        "event_type",
        "transaction_id",
        iso_instant(F.col("logged_at")).alias("logged_at"),
        "detail",
    )


def audit_faults(fault_log: DataFrame, silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per fault type: ids logged, ids cleaning handled as intended, ids missed.

    duplicate: the id has exactly one cleaned row; late: its cleaned row is
    flagged late; corrupt: it is quarantined and has no cleaned row. Ids that
    never reached the topic count as missed.
    """
    logged = fault_log.select("event_type", "transaction_id").distinct()
    cleaned = silver.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.max(F.col("is_late").cast("int")).alias("late")
    )
    rejected = quarantine.select("transaction_id").distinct().withColumn("quarantined", F.lit(True))
    joined = logged.join(cleaned, on="transaction_id", how="left").join(rejected, on="transaction_id", how="left")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    handled = (
        F.when(F.col("event_type") == F.lit("duplicate"), silver_rows == F.lit(1))
        .when(F.col("event_type") == F.lit("late"), F.coalesce(F.col("late") == F.lit(1), F.lit(False)))
        .when(
            F.col("event_type") == F.lit("corrupt"),
            F.coalesce(F.col("quarantined"), F.lit(False)) & (silver_rows == F.lit(0)),
        )
        .otherwise(F.lit(False))
    )
    per_type = joined.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("logged"), F.count_if(handled).alias("handled")
    )
    return per_type.withColumn("missed", F.col("logged") - F.col("handled"))
