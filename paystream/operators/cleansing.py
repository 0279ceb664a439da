"""From classified messages to the cleaned (silver) transaction table.

The cleaned table holds one row per transaction id and only ever gains rows:
an id already present is never updated. Among the valid messages of a new id,
the earliest arrival survives, ordered by (receipt time, partition, offset),
so the survivor does not depend on batching or task order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.schemas import SILVER_COLUMNS

ARRIVAL_ORDER: tuple[str, ...] = ("kafka_timestamp", "kafka_partition", "kafka_offset")


def dedup_transactions(
    valid: DataFrame, keys: Sequence[str] = ("transaction_id",), order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple.

    Written as a grouped aggregate of ``min_by`` per column rather than a
    ranking window: the aggregate combines map-side before the shuffle (copies
    of one message collapse early, and a hot key sends at most one row per
    task), and columns that later steps do not read are pruned from it.
    Copies sharing the least order tuple share a position, hence are identical,
    so the per-column picks come from the same message.
    """
    keys = list(keys)
    rank = F.struct(*[F.col(c) for c in order])
    others = [c for c in valid.columns if c not in keys]
    picked = valid.groupBy(*keys).agg(*[F.min_by(F.col(c), rank).alias(c) for c in others])
    return picked.select(*valid.columns)


def new_keys(source: DataFrame, target: DataFrame, keys: Sequence[str] = ("transaction_id",)) -> DataFrame:
    """Source rows whose key is absent from the target (left anti-join on the keys only).

    The keys of a stored table look small beside its other columns, so size
    estimates would send all of them to every task; they are merged instead.
    """
    keys = list(keys)
    return source.join(target.select(*keys).hint("merge"), on=keys, how="left_anti")


def refine(settled: DataFrame, classified: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Existing cleaned rows unchanged, plus the surviving valid message of every unseen id."""
    survivors = dedup_transactions(classified.filter(F.col("rejection_reason").isNull()))
    unseen = new_keys(survivors, settled)
    return settled.select(*columns).unionByName(unseen.select(*columns))


def unseen_transactions(settled: DataFrame, classified: DataFrame) -> DataFrame:
    """Surviving valid messages whose id is not in the cleaned table yet."""
    survivors = dedup_transactions(classified.filter(F.col("rejection_reason").isNull()))
    return new_keys(survivors, settled)
