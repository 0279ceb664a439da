"""Run landing, cleaning, quarantine and the continuous gold streams together.

All tables and stream states lie in one deployment folder. A later start on the
same folder continues where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paystream.schemas import BRONZE_SCHEMA
from paystream.sources import sinks
from paystream.streaming import pipeline
from paystream.streaming.pipeline import LayerPaths

CONTINUOUS_GOLD = ("merchant_metrics", "velocity_alerts")


def start(spark: SparkSession, topic: DataFrame, paths: LayerPaths, settled: DataFrame | None = None,
          every: str | None = None) -> list[StreamingQuery]:
    """Start the five streams, each reading what the one before wrote, and return them in that order.

    ``settled`` seeds the cleaned table on the first start. ``every`` sets one
    trigger interval for all streams.
    """
    sinks.ensure_table(spark, paths.table("bronze"), None, BRONZE_SCHEMA)
    pace = {"available_now": False} | ({"every": every} if every else {})
    return [
        pipeline.stream_bronze(topic, paths, **pace),
        pipeline.stream_silver(spark, paths, settled=settled, **pace),
        pipeline.stream_quarantine(spark, paths, **pace),
        *[pipeline.stream_gold(spark, paths, name, **pace) for name in CONTINUOUS_GOLD],
    ]


def stop(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def watch(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until a stream ends, then stop the others; raises what a failed stream failed with."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        stop(queries)
