"""Running totals of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, chunk: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` before this one.

    ``chunk`` cuts each key's rows into stretches that follow each other in ``order``,
    such as the days of its first column. A stretch is summed in one task and starts
    from the total of all earlier stretches, which is one row per key and stretch, so a
    hot key is spread over as many tasks as it has stretches. ``order`` must be strict.
    """
    rows = df.withColumn("_chunk", chunk)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_chunk").agg(F.sum(value).alias("_sum")).select(
        key, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(starts, [key, "_chunk"]).withColumn(out, before).drop("_chunk", "_start")
