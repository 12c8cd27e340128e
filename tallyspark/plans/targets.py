"""Sales against plans, quotas, closed books and the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import as_double, month_label, net_amount, percent, quarter_label, ratio
from tallyspark.operators.cleaning import latest_orders, not_cancelled
from tallyspark.operators.joins import asof_join, with_next_start
from tallyspark.plans.common import order_lines, product_categories
from tallyspark.plans.costs import asof_costed_lines


def budget_variance(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    cost_history: DataFrame,
    sales_target: DataFrame,
) -> DataFrame:
    """Net revenue and margin against plan per month, territory and product category.

    Sales without a plan and plans without sales both keep their row; unknown
    territories and categories form groups of their own.
    """
    lines = asof_costed_lines(order_header, order_detail, cost_history, ["territory_id"])
    categories = product.select("product_id", "subcategory_id").join(
        product_subcategory.select("subcategory_id", "category_id"), "subcategory_id", "left"
    )
    keys = ["order_month", "territory_id", "category_id"]
    cost = F.coalesce(F.col("units").cast("decimal(20,0)") * F.col("cost"), F.lit(0))
    actual = (
        lines.join(categories.select("product_id", "category_id"), "product_id", "left")
        .groupBy(month_label("order_ts").alias("order_month"), "territory_id", "category_id")
        .agg(F.sum("net").alias("_net"), F.sum(cost).alias("_cost"))
    )
    plan = sales_target.where(F.col("salesperson_id").isNull()).select(
        month_label("start_ts").alias("order_month"), "territory_id", "category_id", "revenue_target", "margin_target"
    )
    sums = (
        actual.unionByName(plan, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("_net"), F.lit(0)).alias("_revenue"),
            F.coalesce(F.sum("_net") - F.sum("_cost"), F.lit(0)).alias("_margin"),
            F.sum("revenue_target").alias("_revenue_target"),
            F.sum("margin_target").alias("_margin_target"),
        )
    )
    over = F.col("_revenue") - F.col("_revenue_target")
    return sums.select(
        *keys,
        as_double("_revenue").alias("revenue"),
        as_double("_revenue_target").alias("revenue_target"),
        as_double(over).alias("revenue_variance"),
        percent(over, "_revenue_target").alias("revenue_variance_pct"),
        as_double("_margin").alias("margin"),
        as_double("_margin_target").alias("margin_target"),
        as_double(F.col("_margin") - F.col("_margin_target")).alias("margin_variance"),
    ).orderBy(*keys)


def quota_attainment(order_header: DataFrame, sales_target: DataFrame) -> DataFrame:
    """Quarterly sales per salesperson against the quota in force at each order.

    A quota holds until the person's next one starts; a quota of 0 counts as none.
    People with a quota at the quarter's end and no orders keep a row.
    """
    orders = not_cancelled(latest_orders(order_header)).where(F.col("salesperson_id").isNotNull())
    orders = orders.select("salesperson_id", "order_ts", "total_due")
    quotas = (
        sales_target.where(F.col("salesperson_id").isNotNull())
        .groupBy(F.col("salesperson_id").alias("person_id"), "start_ts")
        .agg(F.max_by("revenue_target", "target_id").alias("quota"))
    )
    quota = F.when(F.col("_h.quota") != 0, F.col("_h.quota"))
    sold = asof_join(orders, quotas, "salesperson_id", "order_ts", history_key="person_id").select("_f.*", quota.alias("quota"))
    sales = sold.groupBy(F.trunc("order_ts", "quarter").alias("quarter"), "salesperson_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_due").alias("sales"),
        F.count("quota").alias("_with_quota"),
        F.sum(ratio("total_due", "quota")).alias("_attained"),
        F.sum(F.when(F.col("quota").isNull(), F.col("total_due"))).alias("_without_quota"),
    )
    # The quarters with orders fit one array; each quota picks those at whose end it holds.
    quarters = orders.agg(F.collect_set(F.trunc("order_ts", "quarter"))).scalar()
    spans = with_next_start(quotas, "person_id").where(F.col("quota") != 0).withColumn("_quarters", quarters)

    def holds_at_end(quarter):
        following = F.add_months(quarter, 3).cast("timestamp_ntz")
        return (F.col("start_ts") < following) & (F.col("_next_start").isNull() | (F.col("_next_start") >= following))

    closing = spans.select(
        F.explode(F.filter("_quarters", holds_at_end)).alias("quarter"),
        F.col("person_id").alias("salesperson_id"),
        F.col("quota").alias("closing_quota"),
    )
    attained = F.when(F.col("orders").isNull(), 0.0).when(F.col("_with_quota") > 0, 100 * F.coalesce("_attained", F.lit(0.0)))
    return (
        sales.join(closing, ["quarter", "salesperson_id"], "full")
        .select(
            quarter_label("quarter").alias("order_quarter"),
            "salesperson_id",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            as_double(F.coalesce("sales", F.lit(0))).alias("sales"),
            F.col("closing_quota").cast("decimal(19,4)").alias("closing_quota"),
            attained.alias("attainment_pct"),
            as_double(F.coalesce("_without_quota", F.lit(0))).alias("sales_without_quota"),
        )
        .orderBy("order_quarter", "salesperson_id")
    )


def month_close_restatement(order_header: DataFrame, close_after_days: int = 15) -> DataFrame:
    """How far each month's revenue moved after its books closed.

    Each order is compared with its newest revision that had arrived by the close of
    its month. Closed revenue, late orders and later changes add up to current revenue.
    One shuffle on ``order_id`` serves both revisions.
    """
    amount = F.when(F.col("status") == 6, 0).otherwise(F.coalesce("total_due", F.lit(0))).cast("decimal(19,4)")
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("revision_number"), F.desc("modified_ts"))
    closes = F.date_add(F.add_months(F.col("_current.month"), 1), close_after_days).cast("timestamp_ntz")
    revisions = (
        order_header.select("order_id", "revision_number", "modified_ts", F.trunc("order_ts", "month").alias("month"), amount.alias("amount"))
        .withColumn("_current", F.first(F.struct("month", "amount")).over(newest_first))
        .withColumn("_closed_revision", F.when(F.col("modified_ts") < closes, F.col("revision_number")))
    )
    orders = revisions.groupBy("order_id").agg(
        F.first("_current.month").alias("month"),
        F.first("_current.amount").alias("current"),
        F.max_by("amount", "_closed_revision").alias("closed"),
    )
    late, changed = F.col("closed").isNull(), F.col("closed") != F.col("current")

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(19,4)")

    return (
        orders.groupBy(month_label("month").alias("order_month"))
        .agg(
            total(F.col("closed")).alias("closed_revenue"),
            F.count_if(late).alias("late_orders"),
            total(F.when(late, F.col("current"))).alias("late_revenue"),
            F.count_if(changed).alias("changed_orders"),
            total(F.when(changed, F.col("current") - F.col("closed"))).alias("changed_revenue"),
            total(F.col("current")).alias("current_revenue"),
        )
        .orderBy("order_month")
    )


def revenue_bridge_quarterly(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Each category's revenue change against the same quarter a year earlier, split
    into volume, price, new and dropped products.

    Products sold in both quarters give volume (at the earlier average price) and price
    effects. Lines are summed per quarter and product; each sum then counts once as
    "now" and once as "a year ago" of the quarter four later, so nothing is joined.
    """
    lines = order_lines(
        order_header, order_detail, ["order_ts"], ["product_id", "order_qty", "unit_price", "unit_price_discount"], priced_only=True
    )
    sold = lines.groupBy(F.trunc("order_ts", "quarter").alias("quarter"), "product_id").agg(
        F.sum("order_qty").alias("units"), F.sum(net_amount()).cast("decimal(28,8)").alias("revenue")
    )
    sides = F.array(
        F.struct(F.col("quarter"), F.lit(True).alias("now")), F.struct(F.add_months("quarter", 12).alias("quarter"), F.lit(False).alias("now"))
    )
    zero = F.lit(0)

    def side(now: bool, column: str):
        return F.coalesce(F.sum(F.when(F.col("s.now") == now, F.col(column))), zero)

    products = (
        sold.select("product_id", "units", "revenue", F.explode(sides).alias("s"))
        .groupBy("s.quarter", "product_id")
        .agg(
            side(True, "units").alias("u1"), side(False, "units").alias("u0"),
            side(True, "revenue").alias("r1"), side(False, "revenue").alias("r0"),
            F.max("s.now").alias("_now"), F.max(~F.col("s.now")).alias("_before"),
        )
    )
    both = (F.col("u0") > 0) & (F.col("u1") > 0)
    at_old_price = as_double("u1") * ratio("r0", "u0")

    def effect(value):
        # Decimals add up alike in any order, so a rerun rounds alike.
        return F.coalesce(value, zero).cast("decimal(28,10)")

    effects = {
        "volume_effect": effect(F.when(both, at_old_price - as_double("r0"))),
        "price_effect": effect(F.when(both, as_double("r1") - at_old_price)),
        "new_effect": effect(F.when(~both, F.col("r1"))),
        "dropped_effect": effect(F.when(~both, -F.col("r0"))),
    }
    categories = (
        products.join(product_categories(product, product_subcategory), "product_id", "left")
        .groupBy("quarter", "category_name")
        .agg(
            F.sum("r1").alias("revenue"), F.sum("r0").alias("prior_revenue"),
            *[F.sum(value).alias(name) for name, value in effects.items()],
            F.max("_now").alias("_now"), F.max("_before").alias("_before"),
        )
    )
    quarter = Window.partitionBy("quarter")
    return (
        categories.withColumn("_compared", F.max("_now").over(quarter) & F.max("_before").over(quarter))
        .where("_compared")
        .select(
            quarter_label("quarter").alias("order_quarter"), "category_name",
            as_double("revenue").alias("revenue"), as_double("prior_revenue").alias("prior_revenue"),
            *[as_double(F.round(name, 4)).alias(name) for name in effects],
        )
        .orderBy("order_quarter", "category_name")
    )
