"""Period-over-period growth of rounded order totals.

Totals are rounded to whole units before the comparison, and each period is
compared with the preceding present row, so after a gap the comparison is
with an older period. Year-over-year compares a month with the latest earlier
present month of the same calendar month, which need not be twelve months back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import as_double, month_label, quarter_label, round_whole
from tallyspark.operators.cleaning import latest_orders
from tallyspark.operators.periods import growth_against_previous


def _rounded_totals(order_header: DataFrame, label: F.Column, name: str, value: str) -> DataFrame:
    orders = latest_orders(order_header)
    return orders.groupBy(label.alias(name)).agg(as_double(round_whole(F.sum("total_due"))).alias(value))


def sales_growth_mom(order_header: DataFrame) -> DataFrame:
    totals = _rounded_totals(order_header, month_label("order_ts"), "order_month", "total_sales")
    return (
        growth_against_previous(
            totals, "order_month", "total_sales", "previous_month_sales", "sales_growth_percentage"
        )
        .select("order_month", "total_sales", "previous_month_sales", "sales_growth_percentage")
        .orderBy("order_month")
    )


def sales_growth_qoq(order_header: DataFrame) -> DataFrame:
    totals = _rounded_totals(order_header, quarter_label("order_ts"), "order_quarter", "total_sales")
    return (
        growth_against_previous(
            totals, "order_quarter", "total_sales", "previous_quarter_sales", "sales_growth_percentage"
        )
        .select("order_quarter", "total_sales", "previous_quarter_sales", "sales_growth_percentage")
        .orderBy("order_quarter")
    )


def sales_growth_yoy(order_header: DataFrame) -> DataFrame:
    totals = _rounded_totals(order_header, month_label("order_ts"), "order_month", "total_sales")
    return (
        growth_against_previous(
            totals,
            "order_month",
            "total_sales",
            "previous_year_sales",
            "sales_growth_percentage",
            partition_by=F.substring("order_month", 6, 2),
        )
        .select("order_month", "total_sales", "previous_year_sales", "sales_growth_percentage")
        .orderBy("order_month")
    )
