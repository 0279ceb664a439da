"""Data-quality profiles, checks and reconciliation across the layers.

Every check is a one-pass aggregate (partial aggregation before the shuffle)
or a filter followed by de-duplication of positions; nothing is collected to
the driver except the single row a check returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.payload import json_object_keys
from paystream.functions.rules import ACCEPTED_CURRENCIES
from paystream.operators.landing import distinct_positions
from paystream.schemas import EVENT_COLUMNS, POSITION_COLUMNS


def _positions_with(bronze_all: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows matching ``condition``, one per position; filter before de-duplicating."""
    return distinct_positions(bronze_all.filter(condition).select(*POSITION_COLUMNS, *columns))


def unknown_currency() -> Column:
    return F.col("currency").isNotNull() & ~F.col("currency").isin(*ACCEPTED_CURRENCIES)


def missing_card_rows(bronze_all: DataFrame) -> DataFrame:
    return _positions_with(bronze_all, F.col("card_id").isNull(), ["transaction_id", "raw_json"])


def negative_amount_rows(bronze_all: DataFrame) -> DataFrame:
    # NaN compares greater than every number in Spark, so it is never negative.
    return _positions_with(bronze_all, F.col("amount") < F.lit(0.0), ["transaction_id", "amount"])


def unknown_currency_rows(bronze_all: DataFrame) -> DataFrame:
    return _positions_with(bronze_all, unknown_currency(), ["transaction_id", "currency"])


def unparsed_rows(bronze_all: DataFrame) -> DataFrame:
    return _positions_with(bronze_all, F.col("transaction_id").isNull(), ["raw_json"])


def id_counts(bronze_all: DataFrame) -> DataFrame:
    """Rows per transaction id over distinct positions; NULL ids form one group."""
    keyed = distinct_positions(bronze_all.select(*POSITION_COLUMNS, "transaction_id"))
    return keyed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("count"))


def duplicate_ids(bronze_all: DataFrame) -> DataFrame:
    return id_counts(bronze_all).filter(F.col("count") > F.lit(1))


def duplicate_excess(bronze_all: DataFrame) -> DataFrame:
    dups = duplicate_ids(bronze_all)
    return dups.agg(
        F.count(F.lit(1)).alias("duplicated_ids"),
        F.sum(F.col("count") - F.lit(1)).alias("extra"),
    )


def bronze_profile(bronze_all: DataFrame) -> DataFrame:
    """One row: totals, duplicates and each kind of damage over distinct positions."""
    per_id = distinct_positions(
        bronze_all.select(*POSITION_COLUMNS, "transaction_id", "card_id", "amount", "currency")
    )
    # per id first (one shuffle), then a global fold of the per-id partials
    ids = per_id.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("card_id").isNull()).alias("missing_card"),
        F.count_if(F.col("amount") < F.lit(0.0)).alias("negative_amount"),
        F.count_if(unknown_currency()).alias("unknown_currency"),
    )
    return ids.agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.count("transaction_id").alias("distinct_ids"),
        F.count_if(F.col("n") > F.lit(1)).alias("duplicated_ids"),
        F.sum(F.when(F.col("n") > F.lit(1), F.col("n") - F.lit(1))).cast("long").alias("extra_copies"),
        F.coalesce(F.sum("missing_card"), F.lit(0)).cast("long").alias("missing_card"),
        F.coalesce(F.sum("negative_amount"), F.lit(0)).cast("long").alias("negative_amount"),
        F.coalesce(F.sum("unknown_currency"), F.lit(0)).cast("long").alias("unknown_currency"),
        F.coalesce(F.sum(F.when(F.col("transaction_id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("unparsed"),
    )


def rejection_breakdown(classified_all: DataFrame) -> DataFrame:
    rejects = distinct_positions(
        classified_all.filter(F.col("rejection_reason").isNotNull()).select(*POSITION_COLUMNS, "rejection_reason")
    )
    return rejects.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("count"))


def validation_funnel(classified_all: DataFrame) -> DataFrame:
    """Dry run of cleaning: landed, rejected, valid and de-duplicated counts."""
    rows = distinct_positions(classified_all.select(*POSITION_COLUMNS, "transaction_id", "rejection_reason"))
    per_id = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
    )
    funnel = per_id.agg(
        F.sum("n").cast("long").alias("total"),
        F.sum("rejected").cast("long").alias("quarantined"),
        # valid rows always carry an id, so every id with a valid row counts once
        F.count_if(F.col("transaction_id").isNotNull() & (F.col("n") > F.col("rejected"))).alias("deduped"),
    )
    funnel = funnel.select(
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        "deduped",
    )
    return funnel.select(
        "total",
        "quarantined",
        (F.col("total") - F.col("quarantined")).alias("valid"),
        "deduped",
        (F.col("total") - F.col("quarantined") - F.col("deduped")).alias("duplicates_removed"),
    )


def late_count(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count_if(F.col("is_late")).alias("late_rows"))


def card_cardinality(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("card_id").alias("distinct_cards"))


def drawn_from(positions: DataFrame, silver: DataFrame, *columns: str) -> DataFrame:
    """Cleaned rows whose topic position is among ``positions``.

    There is a position for every message, so they are merged, never sent
    whole to each task.
    """
    landed = positions.select(*POSITION_COLUMNS).hint("merge")
    return silver.select(*POSITION_COLUMNS, *columns).join(landed, on=list(POSITION_COLUMNS), how="left_semi")


def reconcile(bronze_all: DataFrame, quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Distinct landed ids minus quarantined rows against cleaned rows drawn from the topic.

    NULL ids count as one value. ``passed`` is false on a mismatch; callers
    that gate a pipeline raise on it (see ``require_passed``).
    """
    positions = distinct_positions(bronze_all.select(*POSITION_COLUMNS, "transaction_id"))
    per_id = positions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    landed = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bronze_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )
    quarantined = quarantine.select(F.count(F.lit(1))).scalar()
    actual = drawn_from(positions, silver).select(F.count(F.lit(1))).scalar()
    # the other two one-row aggregates enter as scalar subqueries
    row = landed.select("bronze_rows", "distinct_ids", quarantined.alias("quarantined"), actual.alias("actual_silver"))
    return row.select(
        "bronze_rows",
        "distinct_ids",
        (F.col("bronze_rows") - F.col("distinct_ids")).alias("duplicates"),
        "quarantined",
        (F.col("distinct_ids") - F.col("quarantined")).alias("expected_silver"),
        "actual_silver",
        ((F.col("distinct_ids") - F.col("quarantined")) == F.col("actual_silver")).alias("passed"),
    )


def reconciliation_breaks(bronze_all: DataFrame, quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """The ids that unbalance ``reconcile``, each with its share of the difference.

    An id is balanced when it has one row in either quarantine or the cleaned
    rows drawn from the topic. Rows without an id count as one id.
    """
    landed = distinct_positions(bronze_all.select(*POSITION_COLUMNS, "transaction_id"))
    cleaned = drawn_from(landed, silver, "transaction_id")
    layers = ("landed", landed), ("quarantined", quarantine), ("cleaned", cleaned)
    marked = [df.select("transaction_id", F.lit(name).alias("layer")) for name, df in layers]
    counts = marked[0].union(marked[1]).union(marked[2]).groupBy("transaction_id").agg(
        *[F.count_if(F.col("layer") == F.lit(name)).alias(name) for name, _ in layers]
    )
    difference = F.col("cleaned") + F.col("quarantined") - (F.col("landed") > F.lit(0)).cast("long")
    return counts.withColumn("difference", difference).filter(F.col("difference") != F.lit(0))


class ReconciliationFailed(RuntimeError):
    """Raised by gated jobs when the layer reconciliation does not balance."""


def require_passed(check_row) -> None:
    if not check_row["passed"]:
        raise ReconciliationFailed(f"layer reconciliation failed: {check_row.asDict()}")


def silver_integrity(silver: DataFrame) -> DataFrame:
    """Invariants of a cleaned table as found on disk, one row per check."""
    totals = silver.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("unique_ids"),
        F.count_if(
            F.col("transaction_id").isNull()
            | F.col("card_id").isNull()
            | F.col("merchant_id").isNull()
            | F.col("amount").isNull()
        ).alias("null_keys"),
        F.count_if(F.col("amount") <= F.lit(0.0)).alias("non_positive_amount"),
        F.count_if(unknown_currency()).alias("bad_currency"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("reason_set"),
    )
    checks = ["unique_ids", "null_keys", "non_positive_amount", "bad_currency", "reason_set"]
    stacked = totals.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in checks])
        )
    )
    return stacked.withColumn("passed", F.col("violations") == F.lit(0))


def schema_version_mix(bronze_all: DataFrame) -> DataFrame:
    rows = distinct_positions(bronze_all.select(*POSITION_COLUMNS, "schema_version"))
    return rows.groupBy("schema_version").agg(F.count(F.lit(1)).alias("messages"))


def unknown_payload_fields(bronze_all: DataFrame, known=EVENT_COLUMNS) -> DataFrame:
    """Top-level payload field names outside the event schema, with the messages carrying each."""
    rows = bronze_all.select(*POSITION_COLUMNS, F.explode(json_object_keys(F.col("raw_json"))).alias("field"))
    extra = rows.filter(~F.col("field").isin(*known))
    per_message = extra.dropDuplicates([*POSITION_COLUMNS, "field"])
    return per_message.groupBy("field").agg(F.count(F.lit(1)).alias("messages"))


def conflicting_duplicates(bronze_all: DataFrame) -> DataFrame:
    """Ids whose copies disagree in content; NULL equals NULL, text exact."""
    content = ["card_id", "merchant_id", "amount", "currency", "channel", "country", "status", "event_time"]
    rows = distinct_positions(
        bronze_all.filter(F.col("transaction_id").isNotNull()).select(*POSITION_COLUMNS, "transaction_id", *content)
    )
    # a struct is compared field by field with NULLs equal, which is what grouping needs
    versions = rows.groupBy("transaction_id", F.struct(*content).alias("version")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("copies").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.filter(F.col("versions") >= F.lit(2))


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _stack(spark, rows: list[tuple[str, Column]], name_col: str, value_col: str) -> DataFrame:
    """One row per (name, scalar) pair; each scalar is a subquery evaluated once."""
    structs = [F.struct(F.lit(n).alias(name_col), v.cast("long").alias(value_col)) for n, v in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, one row per layer."""
    spark = next(iter(layers.values())).sparkSession
    return _stack(spark, [(name, _count(df)) for name, df in layers.items()], "layer", "row_count")


def quality_report(layers) -> DataFrame:
    """Counts compared across layers; ``layers`` is a ``PaymentLayers``.

    bronze_split: landed rows = rejected + valid rows. silver_ids: distinct ids
    of the cleaned table and of valid messages = cleaned rows. The two gold
    checks compare the cleaned rows inside windows an append-mode stream has
    closed with the gold table's summed transaction counts.
    """
    from paystream.functions.timebuckets import DAY, MINUTE, bucket_start, shift

    classified = layers.classified
    split = classified.select(
        F.count_if(F.col("rejection_reason").isNotNull()) + F.count_if(F.col("rejection_reason").isNull())
    ).scalar()
    valid_ids = layers.classified_all.filter(F.col("rejection_reason").isNull()).select("transaction_id")
    all_ids = layers.settled.select("transaction_id").unionByName(valid_ids).distinct()
    watermark = layers.watermark()

    def closed_rows(seconds: int) -> Column:
        end = shift(bucket_start(F.col("kafka_timestamp"), seconds), seconds)
        return layers.silver.select(F.count_if(end <= watermark)).scalar()

    def gold_total(gold: DataFrame) -> Column:
        return gold.select(F.coalesce(F.sum("transaction_count"), F.lit(0))).scalar()

    checks = [
        ("bronze_split", _count(layers.bronze), split),
        ("silver_ids", _count(all_ids), _count(layers.silver)),
        ("merchant_metrics_total", closed_rows(5 * MINUTE), gold_total(layers.closed_merchant_metrics)),
        ("daily_summary_total", closed_rows(DAY), gold_total(layers.closed_daily_summary)),
    ]
    structs = [
        F.struct(F.lit(n).alias("check"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
        for n, e, a in checks
    ]
    report = layers.spark.range(1).select(F.inline(F.array(*structs)))
    return report.withColumn("passed", F.col("expected") == F.col("actual"))


# Gap buckets in whole seconds, inclusive bounds: (label, low, high); None is open-ended.
ARRIVAL_GAP_BUCKETS = (
    ("0-60", 0, 60),
    ("61-600", 61, 600),
    ("601-3600", 601, 3600),
    (">3600", 3601, None),
)


def duplicate_arrival_gaps(classified_all: DataFrame, horizon_seconds: int = 600) -> DataFrame:
    """How long after a transaction's first valid copy its later copies arrive.

    Per gap bucket: later copies, distinct ids, and whether the bucket lies
    beyond ``horizon_seconds`` (a dedup whose state expires after that
    horizon would let those copies through). The first copy of an id comes
    from a combining aggregate and joins back on the id, so no id's copies
    are gathered in one place.
    """
    valid = distinct_positions(
        classified_all.filter(F.col("rejection_reason").isNull()).select(
            *POSITION_COLUMNS, "transaction_id", "kafka_timestamp"
        )
    )
    first = valid.groupBy("transaction_id").agg(
        F.min(F.struct("kafka_timestamp", *POSITION_COLUMNS)).alias("first"), F.count(F.lit(1)).alias("n")
    ).filter(F.col("n") > F.lit(1))
    later = valid.join(first, on="transaction_id").filter(
        F.struct("kafka_timestamp", *POSITION_COLUMNS) != F.col("first")
    )
    # compared in microseconds: a copy half a second past a bound is past it
    gap = F.unix_micros("kafka_timestamp") - F.unix_micros(F.col("first.kafka_timestamp"))
    bucket = None
    for label, _, high in ARRIVAL_GAP_BUCKETS:
        cond = F.lit(True) if high is None else gap <= F.lit(high * 1_000_000)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    gaps = later.select("transaction_id", bucket.alias("bucket"), (gap > F.lit(horizon_seconds * 1_000_000)).alias("beyond"))
    return gaps.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("transaction_id").alias("ids"),
        F.bool_or("beyond").alias("beyond_dedup_horizon"),
    )
