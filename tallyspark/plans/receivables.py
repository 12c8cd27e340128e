"""Receivables, days sales outstanding, freight, tax and shipping.

No payment data exists, so an order counts as unpaid until its due date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import as_double, days_between, percent, ratio, year_of
from tallyspark.operators.cleaning import latest_orders, not_cancelled
from tallyspark.operators.lineage import cut_lineage


def _ts(value: str) -> F.Column:
    return F.lit(value).cast("timestamp_ntz")


def days_sales_outstanding(
    order_header: DataFrame, year: int = 2024, as_of: str = "2024-07-31 00:00:00", days: int = 365
) -> DataFrame:
    """Open card receivables of one year's orders over that year's sales, x days.

    One pass with conditional sums over the latest revisions. The year is a
    half-open timestamp range applied after the revision reduction: a later
    revision may move an order in or out of the year, so the range cannot be
    pushed below it; the scan still reads only the six columns used.
    """
    orders = latest_orders(order_header).where(
        (F.col("order_ts") >= _ts(f"{year}-01-01")) & (F.col("order_ts") < _ts(f"{year + 1}-01-01"))
    ).where(F.col("credit_card_id").isNotNull())
    agg = orders.agg(
        F.sum(F.when(F.col("due_ts") > _ts(as_of), F.col("total_due"))).alias("_open"),
        F.sum("total_due").alias("_sales"),
    )
    return agg.select((ratio("_open", "_sales") * F.lit(float(days))).alias("days_sales_outstanding"))


def ar_aging_buckets(order_header: DataFrame, as_of: str = "2025-06-30 00:00:00") -> DataFrame:
    """Open receivables at ``as_of`` bucketed by days since the order date."""
    cut = _ts(as_of)
    open_orders = not_cancelled(latest_orders(order_header)).where(
        (F.col("order_ts") <= cut) & (F.col("due_ts") > cut)
    )
    age = days_between(cut, F.col("order_ts"))
    bucket = (
        F.when(age <= 7, F.lit("0-7")).when(age <= 14, F.lit("8-14")).when(age <= 30, F.lit("15-30")).otherwise(F.lit("31+"))
    )
    return (
        open_orders.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("orders"), as_double(F.sum("total_due")).alias("amount"))
        .orderBy("bucket")
    )


def dso_by_month(order_header: DataFrame, window_days: int = 90) -> DataFrame:
    """Month-end days sales outstanding over the trailing ``window_days``.

    For each month present, E is the first instant of the next month.
    Sales come from a daily series with a trailing range window; receivables
    at E are orders placed before E minus those whose order and due time are
    both before E, two running sums. Every window runs over one row per day or
    month of the span, never over orders.
    """
    orders = not_cancelled(latest_orders(order_header))
    # One pass over the orders: sums per order day and month both order and
    # due time are behind. Every series below derives from this small table
    # (days x months of the span), checkpointed so the orders are read and
    # shuffled once.
    settled_month = F.trunc(F.to_date(F.greatest("order_ts", "due_ts")), "month")
    per_day = cut_lineage(
        orders.groupBy(F.to_date("order_ts").alias("day"), settled_month.alias("settled_month")).agg(
            F.sum("total_due").alias("_amt"), F.count("total_due").alias("_n")
        )
    )
    month = F.trunc(F.col("day"), "month")
    # Month ends of present months join the daily series with nothing sold,
    # so every month has a row to read its trailing window from.
    month_ends = per_day.select(F.date_sub(F.add_months(month, 1), 1).alias("day")).distinct().select(
        "day", F.lit(None).cast(per_day.schema["_amt"].dataType).alias("_amt"), F.lit(0).cast("bigint").alias("_n")
    )
    daily = (
        per_day.select("day", "_amt", "_n")
        .unionByName(month_ends)
        .groupBy("day")
        .agg(F.sum("_amt").alias("_amt"), F.sum("_n").alias("_n"))
    )
    day_num = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_num).rangeBetween(-(window_days - 1), 0)
    by_day = daily.select(
        "day",
        F.sum("_amt").over(trailing).alias("_sales"),
        F.sum("_n").over(trailing).alias("_sales_n"),
    )

    placed = per_day.groupBy(month.alias("month_start")).agg(
        F.sum("_amt").alias("_placed"), F.sum("_n").alias("_placed_n")
    )
    settled = per_day.groupBy(F.col("settled_month").alias("month_start")).agg(
        F.sum("_amt").alias("_settled"), F.sum("_n").alias("_settled_n")
    )
    months = placed.join(settled, "month_start", "full")
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    running = months.select(
        "month_start",
        F.col("_placed_n").isNotNull().alias("_present"),
        (F.sum(F.coalesce("_placed", zero)).over(upto) - F.sum(F.coalesce("_settled", zero)).over(upto)).alias("_recv"),
        (F.sum(F.coalesce("_placed_n", zero)).over(upto) - F.sum(F.coalesce("_settled_n", zero)).over(upto)).alias(
            "_recv_n"
        ),
    ).where(F.col("_present"))
    last_day = F.date_sub(F.add_months(F.col("month_start"), 1), 1)
    j = running.join(by_day, by_day["day"] == last_day, "left")
    sales = F.when(F.col("_sales_n") > 0, F.col("_sales"))
    recv = F.when(F.col("_recv_n") > 0, F.col("_recv"))
    return j.select(
        F.date_format("month_start", "yyyy-MM").alias("order_month"),
        as_double(sales).alias("sales_90d"),
        as_double(recv).alias("receivables"),
        (ratio(recv, sales) * F.lit(float(window_days))).alias("dso"),
    ).orderBy("order_month")


def freight_tax_share(order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """Freight and tax as shares of the subtotal per territory and year."""
    orders = not_cancelled(latest_orders(order_header))
    per_territory = orders.groupBy("territory_id", year_of("order_ts").alias("order_year")).agg(
        F.sum("subtotal").alias("_sub"), F.sum("tax_amt").alias("_tax"), F.sum("freight").alias("_frt")
    )
    named = per_territory.join(territory.select("territory_id", "territory_name"), "territory_id", "left")
    agg = named.groupBy("territory_name", "order_year").agg(
        F.sum("_sub").alias("_sub"), F.sum("_tax").alias("_tax"), F.sum("_frt").alias("_frt")
    )
    return agg.select(
        "territory_name",
        F.col("order_year").cast("int").alias("order_year"),
        as_double("_sub").alias("subtotal"),
        as_double("_tax").alias("tax_amt"),
        as_double("_frt").alias("freight"),
        percent("_frt", "_sub").alias("freight_pct"),
        percent("_tax", "_sub").alias("tax_pct"),
    ).orderBy("territory_name", "order_year")


def shipping_lead_time(order_header: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Days from order to shipment per ship method and year, with the exact
    discrete ``quantile``.

    Orders are counted per (method, year, lead days) first; the cumulative
    count over those few rows finds the smallest lead time at or below which
    at least ``quantile`` of the group falls.
    """
    shipped = latest_orders(order_header).where(F.col("ship_ts").isNotNull())
    lead = days_between("ship_ts", "order_ts")
    counts = shipped.groupBy("ship_method_id", year_of("order_ts").alias("order_year"), lead.alias("lead_days")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    g = Window.partitionBy("ship_method_id", "order_year")
    cum = F.sum("_n").over(g.orderBy("lead_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_n").over(g)
    marked = counts.select("*", cum.alias("_cum"), total.alias("_total"))
    reaches = F.col("_cum") >= F.lit(quantile) * F.col("_total")
    return (
        marked.groupBy("ship_method_id", "order_year")
        .agg(
            F.sum("_n").alias("orders"),
            (F.sum(F.col("lead_days") * F.col("_n")) / F.sum("_n")).alias("avg_lead_days"),
            F.min("lead_days").cast("int").alias("min_lead_days"),
            F.max("lead_days").cast("int").alias("max_lead_days"),
            F.min(F.when(reaches, F.col("lead_days"))).cast("int").alias("p90_lead_days"),
        )
        .select(
            "ship_method_id",
            F.col("order_year").cast("int").alias("order_year"),
            F.col("orders").cast("bigint").alias("orders"),
            F.col("avg_lead_days").cast("double").alias("avg_lead_days"),
            "min_lead_days",
            "max_lead_days",
            "p90_lead_days",
        )
        .orderBy("ship_method_id", "order_year")
    )


def late_shipments(order_header: DataFrame, cutoff: str = "2025-06-30 00:00:00") -> DataFrame:
    """Orders shipped after their due date, or unshipped and past due at ``cutoff``."""
    cut = _ts(cutoff)
    orders = not_cancelled(latest_orders(order_header))
    late = (F.col("ship_ts") > F.col("due_ts")) | (F.col("ship_ts").isNull() & (F.col("due_ts") < cut))
    return orders.where(late).select(
        "order_id",
        "customer_id",
        "order_ts",
        "due_ts",
        "ship_ts",
        days_between(F.coalesce(F.col("ship_ts"), cut), "due_ts").cast("int").alias("days_late"),
    )
