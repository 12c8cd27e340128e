"""Data-quality audits of the raw order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import as_double, days_between, month_label, net_amount
from tallyspark.operators.cleaning import latest_orders, unique_lines


def order_line_reconciliation(order_header: DataFrame, order_detail: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose subtotal differs from the net sum of their lines by more than ``tolerance``."""
    orders = latest_orders(order_header).select("order_id", "subtotal")
    per_order = unique_lines(order_detail).groupBy("order_id").agg(
        F.sum(net_amount()).alias("_net"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price_lines"),
    )
    j = orders.join(per_order, "order_id", "left")
    line_total = F.coalesce(F.col("_net"), F.lit(0))
    diff = F.col("subtotal") - line_total
    return j.where(F.abs(diff) > F.lit(tolerance)).select(
        "order_id",
        as_double("subtotal").alias("subtotal"),
        as_double(line_total).alias("line_total"),
        as_double(diff).alias("difference"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("null_price_lines"), F.lit(0)).cast("bigint").alias("null_price_lines"),
    )


def orphan_line_audit(order_header: DataFrame, order_detail: DataFrame, product: DataFrame) -> DataFrame:
    """Lines pointing to missing orders or products, and orders without lines.

    One full outer join of the lines with the order ids, and one left join
    with the product keys, find all three issues in a single pass; a line
    missing both its order and its product is listed under each issue.
    """
    lines = (
        unique_lines(order_detail)
        .select("detail_id", "order_id", "product_id")
        .withColumn("_line", F.lit(True))
    )
    order_ids = order_header.select("order_id").distinct().withColumn("_order", F.lit(True))
    products = product.select("product_id").distinct().withColumn("_product", F.lit(True))
    joined = lines.join(order_ids, "order_id", "full").join(products, "product_id", "left")
    has_line = F.col("_line").isNotNull()
    issues = F.filter(
        F.array(
            F.when(has_line & F.col("_order").isNull(), F.lit("missing_order")),
            F.when(has_line & F.col("_product").isNull(), F.lit("missing_product")),
            F.when(~has_line, F.lit("order_without_lines")),
        ),
        lambda issue: issue.isNotNull(),
    )
    return joined.select(F.explode(issues).alias("issue"), "detail_id", "order_id", "product_id")


def header_validation_report(order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """Raw header rows failing each validation rule; all rules always listed.

    Rows that share order and revision are copies. They are grouped once, then
    reduced to one row of counts per order, all within one shuffle of the few
    columns that the rules read.
    """
    known = territory.select("territory_id").distinct().withColumn("_known", F.lit(True))
    revisions = (
        order_header.repartition("order_id")
        .groupBy("order_id", "revision_number")
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in ("total_due", "order_ts", "due_ts", "ship_ts", "territory_id")])
        .join(known, "territory_id", "left")
    )
    n = F.col("_rows")
    numbered = F.col("revision_number").isNotNull()
    newest = F.max(F.when(numbered, F.struct("revision_number", "_rows")))["_rows"]
    failing = {
        "null_total": F.sum(F.when(F.col("total_due").isNull(), n)),
        "due_before_order": F.sum(F.when(F.col("due_ts") < F.col("order_ts"), n)),
        "ship_before_order": F.sum(F.when(F.col("ship_ts") < F.col("order_ts"), n)),
        "unknown_territory": F.sum(F.when(F.col("territory_id").isNotNull() & F.col("_known").isNull(), n)),
        "duplicate_row": F.sum(n - 1),
        "superseded_revision": F.sum(F.when(numbered, n)) - newest,
    }
    per_order = revisions.groupBy("order_id").agg(*[count.alias(rule) for rule, count in failing.items()])
    totals = per_order.agg(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(rule), F.lit(0)).alias("failing_rows"),
                F.count_if((F.col(rule) > 0) & F.col("order_id").isNotNull()).alias("distinct_orders"),
            ).alias(rule)
            for rule in failing
        ]
    )
    return totals.select(F.inline(F.array(*failing))).orderBy("rule")


def late_revision_report(order_header: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Rows that arrived more than ``late_after_days`` after their order date,
    by month of arrival and month of order (identical repeats once)."""
    rows = order_header.dropDuplicates(["order_id", "revision_number"])
    lag = days_between("modified_ts", "order_ts")
    late = rows.select("revision_number", "order_ts", "modified_ts", lag.alias("_lag")).where(
        F.col("_lag") > late_after_days
    )
    return (
        late.groupBy(month_label("modified_ts").alias("arrival_month"), month_label("order_ts").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.count_if(F.col("revision_number") > 1).alias("revisions"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
        .orderBy("arrival_month", "order_month")
    )
