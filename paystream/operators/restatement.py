"""Find published daily figures that no longer match the cleaned payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_KEYS = ("day_start", "country", "channel")


def stale_groups(published: DataFrame, restated: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Groups whose number of payments differs between two daily summaries, with the figures of both.

    The summaries meet in one grouping instead of an outer join, so a NULL
    country or channel matches NULL. A group that only one of them has counts
    as 0 payments in the other.
    """

    def side(summary: DataFrame, name: str) -> DataFrame:
        figures = F.struct(F.col("transaction_count").alias("count"), F.col("total_amount").alias("amount"), F.col("approval_rate").alias("rate"))
        return summary.select(*keys, figures.alias(name))

    both = side(published, "p").unionByName(side(restated, "r"), allowMissingColumns=True)
    groups = both.groupBy(*keys).agg(F.max("p").alias("p"), F.max("r").alias("r"))
    counts = {name: F.coalesce(F.col(f"{name}.count"), F.lit(0)) for name in ("p", "r")}
    return groups.filter(F.col("p").isNull() | (counts["p"] != counts["r"])).select(
        *keys,
        counts["p"].alias("published_count"),
        counts["r"].alias("restated_count"),
        F.col("p.amount").alias("published_amount"),
        F.col("r.amount").alias("restated_amount"),
        F.col("p.rate").alias("published_rate"),
        F.col("r.rate").alias("restated_rate"),
    )
