"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str, slices: int = SLICES) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each group of ``keys``.

    A plain window would sort a whole group in one task. Here every group is
    dealt into ``slices`` parts by a hash of ``order``; parts are numbered on
    their own and start where the counts of the parts before them end. Rows
    equal in all of ``order`` may swap numbers. ``df`` is read twice.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)) - 1
    return (
        sliced.withColumn("_inside", inside)
        .join(starts, [*keys, "_slice"])
        .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_slice", "_start", "_inside")
    )
