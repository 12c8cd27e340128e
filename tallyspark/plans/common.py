"""Building blocks shared by the analyses: cleaned orders joined to lines,
and the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import latest_orders, lines_of_orders, unique_lines


def order_lines(
    order_header: DataFrame,
    order_detail: DataFrame,
    order_cols: list[str],
    line_cols: list[str],
    keep_orders_without_lines: bool = False,
    priced_only: bool = False,
    orders_are_current: bool = False,
) -> DataFrame:
    """Latest-revision orders joined to their de-duplicated lines.

    Lines of orders that do not exist drop out. ``priced_only`` drops lines
    with a NULL ``unit_price`` before the join. ``orders_are_current`` says the
    headers are already one row per order (for instance filtered current
    orders), so the revision reduction is skipped.
    """
    current = order_header if orders_are_current else latest_orders(order_header)
    orders = current.select("order_id", *[c for c in order_cols if c != "order_id"])
    lines = unique_lines(order_detail)
    if priced_only:
        lines = lines.where(F.col("unit_price").isNotNull())
    lines = lines.select("order_id", *[c for c in line_cols if c != "order_id"])
    return lines_of_orders(orders, lines, keep_orders_without_lines)


def product_categories(product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    """``product_id -> category_name`` through the subcategory; NULL when the
    product has no subcategory or it points nowhere."""
    sub = product_subcategory.select("subcategory_id", "category_name")
    return product.select("product_id", "subcategory_id").join(sub, "subcategory_id", "left").select(
        "product_id", "category_name"
    )


def with_category(df: DataFrame, product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    """Attach ``category_name`` by ``product_id``; unknown products get NULL.

    Callers aggregate their lines to product grain first, so this join sees
    one row per product and period rather than one per line, and the hot
    product never reaches it as a skewed key.
    """
    return df.join(product_categories(product, product_subcategory), "product_id", "left")
