"""Gross margins at current product cost, from order totals and line costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import month_label, ratio, round_whole
from tallyspark.operators.cleaning import latest_orders, unique_lines
from tallyspark.plans.common import order_lines, product_categories


def category_margin_header_based(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Margin per month and category with each order's total repeated on every line.

    For every joined line, profit = order total - round(quantity x current
    standard cost); the margin is sum(profit) / sum(order total) over the
    group. Repeating the header total per line inflates margins; the measure
    is kept for reports that already use it, and ``category_margin`` is the
    sound measure. Rounding is per line, so the lines meet the (small) product
    table one by one.
    """
    rows = order_lines(
        order_header,
        order_detail,
        ["order_ts", "total_due"],
        ["product_id", "order_qty"],
        keep_orders_without_lines=True,
    )
    cost_per_product = product.select("product_id", "standard_cost")
    costed = rows.join(cost_per_product, "product_id", "left").join(
        product_categories(product, product_subcategory), "product_id", "left"
    )
    line_cost = round_whole(F.col("order_qty").cast("decimal(10,0)") * F.col("standard_cost"))
    profit = F.col("total_due") - line_cost
    agg = costed.groupBy(month_label("order_ts").alias("order_month"), "category_name").agg(
        F.sum(profit).alias("_profit"), F.sum("total_due").alias("_total")
    )
    return agg.select(
        "order_month", "category_name", ratio("_profit", "_total").alias("gross_profit_margin")
    ).orderBy("category_name", "order_month")


def order_margin(order_header: DataFrame, order_detail: DataFrame, product: DataFrame) -> DataFrame:
    """Margin of each order at current product cost.

    Line cost is summed per order first and joined to the orders, so the
    result has exactly one row per order; lines of unknown products add
    nothing and an order with no costed line has a NULL margin.
    """
    orders = latest_orders(order_header).select("order_id", "order_ts", "total_due")
    lines = unique_lines(order_detail).select("order_id", "product_id", "order_qty")
    cost = (
        lines.join(product.select("product_id", "standard_cost"), "product_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("order_qty").cast("decimal(10,0)") * F.col("standard_cost")).alias("_cost"))
    )
    j = orders.join(cost, "order_id", "left")
    return j.select(
        "order_id",
        month_label("order_ts").alias("order_month"),
        ratio(F.col("total_due") - F.col("_cost"), F.col("total_due")).alias("gross_profit_margin"),
    )
