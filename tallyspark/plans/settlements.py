"""What follows an order: payments, refunds and returned goods.

``order_settlement`` holds both kinds of rows: payments have an ``amount``, returns a
``return_qty``. A repeated ``settlement_id`` is the same delivery and counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import as_double, days_between, month_label, net_amount, percent
from tallyspark.operators.cleaning import latest_orders, not_cancelled, unique_lines
from tallyspark.operators.joins import asof_join
from tallyspark.plans.common import with_category

MONEY = "decimal(19,4)"


def payments_by_order(order_settlement: DataFrame) -> DataFrame:
    """Payments once each, clustered on ``order_id`` like the current orders, so
    that neither the de-duplication nor a join to the orders shuffles them again."""
    paid = order_settlement.where(F.col("amount").isNotNull()).select("settlement_id", "order_id", "settled_ts", "amount")
    return paid.repartition("order_id").dropDuplicates(["order_id", "settlement_id"])


def _billed_orders(order_header: DataFrame) -> DataFrame:
    """Current orders with a total that were not cancelled."""
    return not_cancelled(latest_orders(order_header)).where(F.col("total_due").isNotNull())


def write_receivables_ledger(
    spark: SparkSession, order_header: DataFrame, order_settlement: DataFrame, ledger_path: str, quarantine_path: str
) -> DataFrame:
    """Write what each order owes, and the payments that belong to no order.

    A cancelled order is billed nothing; an order without a total is billed its parts.
    Both tables are written whole, so running again on the same input changes nothing.
    Returns the written ledger, one row per order.
    """
    payments = payments_by_order(order_settlement)
    per_order = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("_paid"), F.max("settled_ts").alias("last_payment_ts")
    )
    parts = F.col("subtotal") + F.col("tax_amt") + F.col("freight")
    billed = F.when(F.col("status") == 6, 0).otherwise(F.coalesce("total_due", parts)).cast(MONEY)
    balance = F.col("billed") - F.col("paid")
    state = (
        F.when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(F.col("payments") == 0, "unpaid")
        .otherwise("part-paid")
    )
    ledger = (
        latest_orders(order_header)
        .select("order_id", "customer_id", "order_ts", "due_ts", billed.alias("billed"))
        .join(per_order, "order_id", "left")
        .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))
        .withColumn("paid", F.coalesce("_paid", F.lit(0)).cast(MONEY))
        .select(
            "order_id", "customer_id", "order_ts", "due_ts", "billed", "payments", "paid",
            balance.cast(MONEY).alias("balance"), "last_payment_ts", state.alias("state"),
        )
    )
    # Any revision proves that an order exists, so the headers need no reduction here.
    strays = (
        order_settlement.where(F.col("amount").isNotNull())
        .join(order_header.select("order_id"), "order_id", "left_anti")
        .dropDuplicates(["settlement_id"])
    )
    ledger.write.mode("overwrite").parquet(ledger_path)
    strays.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(ledger.schema).parquet(ledger_path)


def cash_collection_curve(order_header: DataFrame, order_settlement: DataFrame) -> DataFrame:
    """Share of each month's invoiced sales collected 30, 60 and 90 days after each order.

    Refunds lower a share. It stays NULL until its time is over for the whole month,
    judged by the latest payment known.
    """
    ages = (30, 60, 90)
    due = _billed_orders(order_header).select("order_id", "order_ts", "total_due")
    rows = due.join(payments_by_order(order_settlement), "order_id", "left")
    within = [
        F.sum(F.when(F.col("settled_ts") <= F.col("order_ts") + F.expr(f"interval {n} days"), F.col("amount"))).alias(f"_paid_{n}")
        for n in ages
    ]
    per_order = rows.groupBy("order_id").agg(F.first("order_ts").alias("order_ts"), F.first("total_due").alias("total_due"), *within)
    months = per_order.groupBy(F.trunc("order_ts", "month").alias("_month")).agg(
        F.sum("total_due").alias("_invoiced"), *[F.sum(f"_paid_{n}").alias(f"_paid_{n}") for n in ages]
    )
    known_until = order_settlement.where(F.col("amount").isNotNull()).agg(F.max("settled_ts")).scalar()

    def share(n: int):
        over = F.date_add(F.add_months("_month", 1), n).cast("timestamp_ntz") <= F.col("_known_until")
        return F.when(over, percent(F.coalesce(f"_paid_{n}", F.lit(0)), "_invoiced")).alias(f"collected_{n}_pct")

    return (
        months.withColumn("_known_until", known_until)
        .select(month_label("_month").alias("order_month"), as_double("_invoiced").alias("invoiced"), *[share(n) for n in ages])
        .orderBy("order_month")
    )


def cash_receipts_forecast(order_header: DataFrame, order_settlement: DataFrame, weeks: int = 13) -> DataFrame:
    """Cash expected per week from orders already placed, after the last payment known.

    For online and store orders apart, the history gives the share of what is still
    owed at each age in days that is paid on that day (refunds deducted). What each
    order owes today then runs through the shares of the ages to come, so the forecast
    never exceeds it and long unpaid orders add little.

    Amounts owed by age are running sums of what orders add and payments take away, so
    each order and payment is read once; all later steps hold one row per age.
    """
    days = 7 * weeks
    last_day = order_settlement.where(F.col("amount").isNotNull()).agg(F.to_date(F.max("settled_ts"))).scalar()
    orders = (
        _billed_orders(order_header)
        .select("order_id", "online_order", "order_ts", "total_due")
        .withColumn("_last_day", last_day)
        .where(F.to_date("order_ts") <= F.col("_last_day"))
        .withColumn("_age", days_between("_last_day", "order_ts"))
    )
    paid_at = F.greatest(days_between("settled_ts", "order_ts"), F.lit(0))
    rows = orders.join(payments_by_order(order_settlement), "order_id", "left").withColumn("_paid_at", paid_at)
    none = F.lit(0).cast(MONEY)

    def change(age, owed, paid, open_now):
        return F.struct(age.alias("age"), owed.alias("owed"), paid.alias("paid"), open_now.alias("open_now"))

    per_order = rows.groupBy("order_id").agg(
        F.first("online_order").alias("online_order"),
        F.first("_last_day").alias("_last_day"),
        F.first("_age").alias("_age"),
        F.first("total_due").alias("_total"),
        F.coalesce(F.sum("amount"), none).cast(MONEY).alias("_paid"),
        F.collect_list(F.when(F.col("amount").isNotNull(), F.struct("_paid_at", "amount"))).alias("_payments"),
    )
    balance = (F.col("_total") - F.col("_paid")).cast(MONEY)
    # An order owes its total from age 0, each payment lowers that from the next day on,
    # and the order leaves the sums once it is older than it has been observed.
    changes = F.concat(
        F.array(
            change(F.lit(0), F.col("_total"), none, none),
            change(F.col("_age") + 1, (-balance).cast(MONEY), none, none),
            change(F.col("_age"), none, none, F.greatest(balance, none)),
        ),
        F.transform("_payments", lambda p: change(p["_paid_at"] + 1, (-p["amount"]).cast(MONEY), none, none)),
        F.transform("_payments", lambda p: change(p["_paid_at"], none, p["amount"], none)),
    )
    by_age = (
        per_order.select("online_order", "_last_day", F.explode(changes).alias("c"))
        .groupBy("online_order", "_last_day", "c.age")
        .agg(F.sum("c.owed").alias("owed"), F.sum("c.paid").alias("paid"), F.sum("c.open_now").alias("open_now"))
    )
    up_to_age = Window.partitionBy("online_order").orderBy("age")
    next_ages = up_to_age.rangeBetween(1, days)
    share = F.when(F.col("_owed") > 0, F.least(F.greatest(as_double("paid") / as_double("_owed"), F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    ahead = (
        by_age.withColumn("_owed", F.sum("owed").over(up_to_age))
        .withColumn("_share", share)
        .withColumn("_ahead", F.collect_list(F.struct("age", "_share")).over(next_ages))
        .where(F.col("open_now") > 0)
    )
    # Walk through the coming ages; what is left shrinks by each day's share.
    start = F.struct(as_double("open_now").alias("left"), F.array().cast("array<struct<day:int,cash:double>>").alias("paid"))
    walked = F.aggregate(
        "_ahead",
        start,
        lambda acc, day: F.struct(
            (acc["left"] * (1 - day["_share"])).alias("left"),
            F.concat(
                acc["paid"],
                F.array(F.struct((day["age"] - F.col("age")).cast("int").alias("day"), (acc["left"] * day["_share"]).alias("cash"))),
            ).alias("paid"),
        ),
    )
    cash = (
        ahead.select(F.explode(walked["paid"]).alias("p"))
        .groupBy(F.floor((F.col("p.day") - 1) / 7).cast("int").alias("_week"))
        .agg(F.sum("p.cash").alias("_cash"))
    )
    calendar = order_settlement.where(F.col("amount").isNotNull()).agg(F.to_date(F.max("settled_ts")).alias("_last_day")).where(
        F.col("_last_day").isNotNull()
    ).select("_last_day", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_week"))
    return (
        calendar.join(cash, "_week", "left")
        .select(
            F.date_add("_last_day", F.col("_week") * 7 + 1).cast("timestamp_ntz").alias("week_start"),
            F.coalesce("_cash", F.lit(0.0)).alias("expected_cash"),
        )
        .orderBy("week_start")
    )


def return_rate_by_product(
    order_header: DataFrame, order_detail: DataFrame, order_settlement: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Units sold and returned per product and month of sale, with revenue and cost of
    the units kept, at the cost in force when ordered.

    Returns count in the month of the sale, whenever they came back. Lines and returns
    meet on ``detail_id``, which also removes the repeated lines.
    """
    returns = (
        order_settlement.where(F.col("return_qty").isNotNull() & F.col("detail_id").isNotNull())
        .select("settlement_id", "detail_id", "return_qty")
        .repartition("detail_id")
        .dropDuplicates(["detail_id", "settlement_id"])
        .groupBy("detail_id")
        .agg(F.sum("return_qty").alias("_returned"))
    )
    lines = (
        unique_lines(order_detail, by_order=False)
        .join(returns, "detail_id", "left")
        .select(
            "order_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
            F.coalesce("_returned", F.lit(0)).alias("_returned"),
        )
    )
    rows = latest_orders(order_header).select("order_id", "order_ts").join(lines, "order_id")
    costed = asof_join(rows, cost_history.select("product_id", "start_ts", "standard_cost"), "product_id", "order_ts").select(
        "_f.*", F.col("_h.standard_cost").alias("_cost"), (F.col("_f.order_qty") - F.col("_f._returned")).alias("_kept")
    )
    sums = costed.groupBy(month_label("order_ts").alias("order_month"), "product_id").agg(
        F.sum("order_qty").cast("bigint").alias("units_sold"),
        F.sum("_returned").cast("bigint").alias("units_returned"),
        as_double(F.sum(net_amount("_kept"))).alias("net_revenue"),
        as_double(F.sum(F.col("_kept").cast("decimal(20,0)") * F.col("_cost"))).alias("net_cogs"),
    )
    return sums.select(
        "order_month", "product_id", "units_sold", "units_returned",
        percent("units_returned", "units_sold").alias("return_rate_pct"), "net_revenue", "net_cogs",
    ).orderBy("order_month", "product_id")


def return_reasons_by_category(
    order_settlement: DataFrame, order_detail: DataFrame, order_header: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Returned units and the revenue lost with them, per product category and reason.

    Returns are few, so they are summed per line before they meet the lines, and the
    lines they belong to before they meet the orders.
    """
    returns = (
        order_settlement.where(F.col("return_qty").isNotNull())
        .dropDuplicates(["settlement_id"])
        .groupBy("detail_id", "reason")
        .agg(F.sum("return_qty").alias("_returned"))
    )
    lines = unique_lines(order_detail, by_order=False).select("detail_id", "order_id", "product_id", "unit_price", "unit_price_discount")
    per_product = (
        returns.join(lines, "detail_id")
        .join(order_header.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id", "reason")
        .agg(F.sum("_returned").alias("_returned"), F.sum(net_amount("_returned")).alias("_lost"))
    )
    return with_category(per_product, product, product_subcategory).groupBy("category_name", "reason").agg(
        F.sum("_returned").alias("returned_units"), as_double(F.sum("_lost")).alias("lost_revenue")
    )


def payment_time_curve(order_header: DataFrame, order_settlement: DataFrame) -> DataFrame:
    """Share of orders paid in full by age in days, for online and store orders.

    Orders still open when the payments end count as long as they were observed
    (the Kaplan-Meier estimate), so recent orders don't lower the share. An order is paid
    once its payments, less refunds, reach its total; later refunds change nothing.
    """
    last_day = order_settlement.where(F.col("amount").isNotNull()).agg(F.to_date(F.max("settled_ts"))).scalar()
    orders = (
        _billed_orders(order_header)
        .where(F.col("total_due") > 0)
        .select("order_id", "online_order", "order_ts", "total_due")
        .withColumn("_observed", F.datediff(last_day, F.to_date("order_ts")))
        .where(F.col("_observed") >= 0)
    )
    so_far = Window.partitionBy("order_id").orderBy("settled_ts")  # payments of one moment count together
    rows = orders.join(payments_by_order(order_settlement), "order_id", "left").withColumn("_paid", F.sum("amount").over(so_far))
    paid_at = F.min(F.when(F.col("_paid") >= F.col("total_due"), F.greatest(days_between("settled_ts", "order_ts"), F.lit(0))))
    per_order = rows.groupBy("order_id").agg(
        F.first("online_order").alias("online_order"), F.first("_observed").alias("_observed"), paid_at.alias("_paid_at")
    )
    ages = per_order.groupBy("online_order", F.coalesce("_paid_at", "_observed").alias("age_days")).agg(
        F.count("_paid_at").alias("paid"), F.count(F.lit(1)).alias("_orders")
    )
    by_age = Window.partitionBy("online_order").orderBy("age_days")
    as_old = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        ages.withColumn("at_risk", F.sum("_orders").over(as_old))
        .withColumn("paid_share", 1 - F.product(1 - F.col("paid") / F.col("at_risk")).over(by_age))
        .where(F.col("paid") > 0)
        .select("online_order", "age_days", "at_risk", "paid", "paid_share")
        .orderBy("online_order", "age_days")
    )


def double_payments(order_header: DataFrame, order_settlement: DataFrame, days: int = 30, tolerance_pct: int = 1) -> DataFrame:
    """Pairs of payments that a customer probably made twice.

    One of the two must be spare: without it, its order is still paid in full. Amounts
    may differ by ``tolerance_pct`` of the larger one and times by ``days``. Spare
    payments are few; each looks for its partners in the cells around its own in a grid
    of time and amount, so a customer with many payments is spread over many cells.
    """
    parts = F.col("subtotal") + F.col("tax_amt") + F.col("freight")
    billed = F.when(F.col("status") == 6, 0).otherwise(F.coalesce("total_due", parts)).cast(MONEY)
    orders = latest_orders(order_header).select("order_id", "customer_id", billed.alias("_billed"))
    total = F.sum("amount").over(Window.partitionBy("order_id"))
    ratio_step = -math.log(1 - (tolerance_pct + 0.01) / 100)
    payments = (
        orders.join(payments_by_order(order_settlement), "order_id")
        .withColumn("spare", total - F.col("amount") >= F.col("_billed"))
        .where(F.col("amount") > 0)
        .select(
            "settlement_id", "customer_id", "settled_ts", "amount", "spare",
            F.floor(F.datediff(F.to_date("settled_ts"), F.lit("1970-01-01")) / days).alias("span"),
            F.floor(F.ln(F.col("amount").cast("double")) / ratio_step).alias("level"),
        )
    )
    near = [F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) for c in ("span", "level")]
    kept = ["settlement_id", "customer_id", "settled_ts", "amount"]
    spare = payments.where("spare").select(*kept, near[0], "level").select(*kept, "span", near[1]).alias("a")
    other = payments.alias("b")
    gap = F.expr(f"interval {24 * days} hours")
    first = F.struct("a.settled_ts", "a.settlement_id") < F.struct("b.settled_ts", "b.settlement_id")
    pairs = spare.join(
        other,
        (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.span") == F.col("b.span")) & (F.col("a.level") == F.col("b.level"))
        & (F.col("a.settlement_id") != F.col("b.settlement_id"))
        & (F.col("a.settled_ts") <= F.col("b.settled_ts") + gap) & (F.col("b.settled_ts") <= F.col("a.settled_ts") + gap)
        & (F.abs(F.col("a.amount") - F.col("b.amount")) * 100 <= F.greatest("a.amount", "b.amount") * tolerance_pct)
        & (first | ~F.col("b.spare")),  # two spare payments find each other twice
    )

    def one_of(column: str, earlier: bool) -> Column:
        return F.when(first == F.lit(earlier), F.col(f"a.{column}")).otherwise(F.col(f"b.{column}"))

    return pairs.select(
        one_of("settlement_id", True).alias("settlement_id"), one_of("settlement_id", False).alias("repeat_settlement_id"),
        F.col("a.customer_id"), one_of("amount", True).alias("amount"), one_of("amount", False).alias("repeat_amount"),
    )
