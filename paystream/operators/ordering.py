"""Gapless numbering of rows in a total order, without one task per group.

Three steps, of which the caller stores the first:

1. ``placed`` sorts the table by range: every task holds a contiguous part of
   the order, and each row notes its task and its place there. A group of any
   size is spread over many tasks, because the order's columns cut it too.
2. The rows of every group are counted per task, and running sums over these
   few counts say where each task's part of a group begins.
3. A row's number is that begin plus its place in the task.

The places must be stored (a checkpoint or a written table) before
``numbered`` reads them: range bounds come from a sample, so a second run of
the sort may cut elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: monotonically_increasing_id counts the rows of a task in the low 33 bits and tasks above them.
_TASK_BITS = 33


def placed(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` and ``order`` over all tasks and add ``_place``, which rises in that order."""
    columns = [*keys, *order]
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("_place", F.monotonically_increasing_id())


def numbered(stored: DataFrame, keys: Sequence[str], name: str, total: str | None = None) -> DataFrame:
    """Replace ``_place`` by ``name``: 0, 1, 2 ... within each group of ``keys``; NULL keys form groups too.

    ``total`` names a further column with the number of rows of the group.
    Rows equal in the whole order get neighbouring numbers in any order.
    """
    keys = list(keys)
    task = F.shiftright("_place", _TASK_BITS)
    parts = stored.groupBy(*keys, task.alias("_task")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_task"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(group).alias("_total"),
    )
    same = [stored[k].eqNullSafe(starts[f"_{k}"]) for k in keys]
    joined = stored.withColumn("_of", task).join(starts, on=[*same, F.col("_of") == F.col("_task")])
    found = joined.withColumn(name, F.col("_place") + F.col("_shift"))
    if total:
        found = found.withColumn(total, F.col("_total"))
    return found.select(*[c for c in stored.columns if c != "_place"], name, *([total] if total else []))
