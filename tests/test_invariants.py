"""Invariants across the layers, and stream = batch over closed windows."""

from __future__ import annotations

import support
from pyspark.sql import functions as F

from paystream.operators import gold
from paystream.plans.layers import PaymentLayers
from paystream.schemas import SILVER_COLUMNS
from paystream.streaming import pipeline


def test_layer_invariants(spark, small_tables):
    layers = PaymentLayers(spark, small_tables)
    classified = layers.classified
    split = classified.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("rejection_reason").isNull()).alias("valid"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
    ).first()
    assert split["all"] == split["valid"] + split["rejected"] == layers.bronze.count()
    silver = layers.silver.cache()
    try:
        rows = silver.count()
        assert silver.select("transaction_id").distinct().count() == rows
        assert layers.merchant_metrics.agg(F.sum("transaction_count")).first()[0] == rows
        assert layers.daily_summary.agg(F.sum("transaction_count")).first()[0] == rows
        sliding = gold.velocity_alerts(silver, min_count=1)
        assert sliding.agg(F.sum("txn_count_in_window")).first()[0] == 5 * rows
    finally:
        silver.unpersist()


def test_stream_equals_batch_over_closed_windows(spark, small_tables, workdir):
    """Silver arrives in three receipt-ordered batches; the appended gold equals the closed batch gold."""
    layers = PaymentLayers(spark, small_tables)
    silver = layers.silver.select(*SILVER_COLUMNS)
    ordered = silver.withColumn("s", F.unix_seconds("kafka_timestamp"))
    lo, hi = ordered.agg(F.min("s"), F.max("s")).first()
    edges = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    paths = pipeline.LayerPaths(workdir)
    for i in range(3):
        part = ordered.filter((F.col("s") >= edges[i]) & (F.col("s") < edges[i + 1])).drop("s")
        part.write.mode("append").parquet(paths.table("silver"))
        for name in ("merchant_metrics", "velocity_alerts", "daily_summary"):
            pipeline.run(pipeline.stream_gold(spark, paths, name))
    expected = {
        "merchant_metrics": layers.closed_merchant_metrics,
        "velocity_alerts": layers.closed_velocity_alerts,
        "daily_summary": layers.closed_daily_summary,
    }
    for name, batch in expected.items():
        streamed = pipeline.read_gold(spark, paths, name)
        columns = batch.columns
        problems = support.diff_rows(support.spark_rows(streamed, columns), support.spark_rows(batch, columns))
        assert not problems, name + "\n" + "\n".join(problems)
