"""Period series: totals per period, growth against an earlier row, spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import ratio


def growth_against_previous(
    totals: DataFrame,
    period: str,
    value: str,
    previous_name: str,
    growth_name: str,
    partition_by: Column | str | None = None,
) -> DataFrame:
    """Compare each period with the preceding present row.

    The lag is by row, not by calendar distance: after a missing period the
    comparison is with an older one. Rows without a predecessor are dropped.
    growth = (value - previous) / previous x 100, NULL on a 0 or NULL divisor.
    Totals are one row per period (and partition), so the window is small.
    """
    w = Window.orderBy(period) if partition_by is None else Window.partitionBy(partition_by).orderBy(period)
    return (
        totals.withColumn(previous_name, F.lag(value).over(w))
        .withColumn("_has_previous", F.lag(F.lit(1)).over(w).isNotNull())
        .where(F.col("_has_previous"))
        .drop("_has_previous")
        .withColumn(growth_name, ratio(F.col(value) - F.col(previous_name), F.col(previous_name)) * F.lit(100.0))
    )


def month_spine(first_month_start: Column, last_month_start: Column) -> Column:
    """Array of month-start dates from the first to the last month inclusive."""
    return F.sequence(first_month_start, last_month_start, F.expr("INTERVAL 1 MONTH"))


def month_index(ts: Column | str) -> Column:
    """year x 12 + month, for calendar-month distances."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c)
