"""The buy side: what vendors charge, how fast they deliver and what is rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import as_double, days_between, line_amount, month_label, percent, ratio
from tallyspark.operators.joins import asof_join

REJECTED = 3


def _purchase_lines(purchase_order: DataFrame) -> DataFrame:
    """Lines of purchase orders that were not rejected, repeated deliveries once,
    clustered on ``purchase_order_id``."""
    kept = purchase_order.where(F.col("status") != REJECTED)
    return kept.repartition("purchase_order_id").dropDuplicates(["purchase_order_id", "purchase_detail_id"])


def purchase_spend_by_vendor(purchase_order: DataFrame, vendor: DataFrame) -> DataFrame:
    """Purchase orders, spend, delivery time and rejected share per vendor and month.

    Lines are summed per purchase order first, inside the clustering that removes
    repeats, so orders are counted without a distinct count over the lines.
    """
    lead = days_between("received_ts", "order_ts")
    per_order = (
        _purchase_lines(purchase_order)
        .groupBy("purchase_order_id", month_label("order_ts").alias("order_month"), "vendor_id")
        .agg(
            F.sum(line_amount()).alias("_spend"),
            F.sum(lead).alias("_lead_days"),
            F.count(lead).alias("_arrived"),
            F.sum("received_qty").alias("_received"),
            F.sum("rejected_qty").alias("_rejected"),
        )
    )
    sums = per_order.groupBy("order_month", "vendor_id").agg(
        F.count("*").alias("purchase_orders"),
        as_double(F.sum("_spend")).alias("spend"),
        ratio(F.sum("_lead_days"), F.sum("_arrived")).alias("avg_lead_days"),
        F.coalesce(F.sum("_received"), F.lit(0)).cast("bigint").alias("received_qty"),
        F.coalesce(F.sum("_rejected"), F.lit(0)).cast("bigint").alias("rejected_qty"),
    )
    return (
        sums.join(vendor.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "order_month", "vendor_id", "vendor_name", "purchase_orders", "spend", "avg_lead_days", "received_qty",
            "rejected_qty", percent("rejected_qty", "received_qty").alias("rejected_pct"),
        )
        .orderBy("order_month", "vendor_id")
    )


def purchase_price_variance(purchase_order: DataFrame, cost_history: DataFrame) -> DataFrame:
    """What received goods cost against their standard cost, per product and month.

    The standard cost is the latest one started by the purchase's time. Lines without
    one are only counted in ``uncosted_lines``.
    """
    received = _purchase_lines(purchase_order).where(F.col("received_qty").isNotNull())
    costs = cost_history.select("product_id", "start_ts", "standard_cost")
    lines = asof_join(received.select("product_id", "order_ts", "received_qty", "unit_price"), costs, "product_id", "order_ts")
    lines = lines.select("_f.*", F.col("_h.standard_cost").alias("_cost"))
    costed = F.col("_cost").isNotNull()

    def total(amount):
        return F.coalesce(F.sum(F.when(costed, amount)), F.lit(0))

    sums = lines.groupBy(month_label("order_ts").alias("order_month"), "product_id").agg(
        total(F.col("received_qty")).cast("bigint").alias("received_qty"),
        total(line_amount("received_qty")).cast("decimal(19,4)").alias("actual_cost"),
        total(line_amount("received_qty", "_cost")).cast("decimal(19,4)").alias("standard_cost"),
        F.count_if(~costed).alias("uncosted_lines"),
    )
    return sums.select(
        "order_month", "product_id", "received_qty", "actual_cost", "standard_cost",
        (F.col("actual_cost") - F.col("standard_cost")).cast("decimal(19,4)").alias("variance"), "uncosted_lines",
    ).orderBy("order_month", "product_id")


def product_cost_drift(purchase_order: DataFrame, cost_history: DataFrame) -> DataFrame:
    """How far purchase prices have moved from each product's standard cost since it was set.

    The cost is the latest one started by the time of the newest purchase. Products
    without a purchase since then have no prices.
    """
    lines = _purchase_lines(purchase_order).select("purchase_detail_id", "product_id", "order_ts", "order_qty", "unit_price")
    newest = purchase_order.where(F.col("status") != REJECTED).agg(F.max("order_ts")).scalar()
    costs = (
        cost_history.where(F.col("start_ts") <= newest)
        .groupBy("product_id")
        .agg(F.max_by("standard_cost", "start_ts").alias("standard_cost"), F.max("start_ts").alias("cost_start_ts"))
    )
    since = lines.join(costs.select("product_id", "cost_start_ts"), "product_id").where(F.col("order_ts") >= F.col("cost_start_ts"))
    prices = since.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        ratio(F.sum(line_amount()), F.sum("order_qty")).alias("avg_price"),
        F.max_by("unit_price", F.struct("order_ts", "purchase_detail_id")).alias("last_price"),
    )
    return costs.join(prices, "product_id", "left").select(
        "product_id", "standard_cost", "cost_start_ts", F.coalesce("_lines", F.lit(0)).alias("purchase_lines"), "avg_price",
        percent(F.col("avg_price") - as_double("standard_cost"), "standard_cost").alias("drift_pct"), "last_price",
    )
