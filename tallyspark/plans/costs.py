"""Cost of goods sold and margins at the cost in force when orders were placed.

Two cost lookups are used:

* the valid-time lookup (``effective_join``): every ``cost_history`` row whose
  inclusive [start, end] covers the order time applies, so overlapping rows
  repeat a line and a gap leaves it uncosted;
* the as-of lookup (``asof_join``): the row with the latest start at or before
  the order time, end dates ignored, at most one per line.

Lines meet the small cost table first and are then summed straight to the output
keys, so they are shuffled once, to reach their orders, and every later shuffle
carries partial sums only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    as_double,
    days_between,
    line_amount,
    month_label,
    net_amount,
    net_unit_price,
    percent,
    ratio,
    round_whole,
)
from tallyspark.operators.cleaning import latest_orders, unique_lines
from tallyspark.operators.joins import asof_join, effective_join, with_next_start
from tallyspark.plans.common import order_lines, product_categories

LINE_COLUMNS = [
    "detail_id",
    "order_id",
    "carrier_tracking_number",
    "order_qty",
    "product_id",
    "special_offer_id",
    "unit_price",
    "unit_price_discount",
    "modified_ts",
]


def monthly_cogs(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Units and rounded cost of goods sold per month at the cost in force.

    The history is reached through the product table's own key, so a line
    whose product is unknown counts its units but no cost. Orders without
    lines give their month a NULL quantity.
    """
    rows = order_lines(
        order_header, order_detail, ["order_ts"], ["product_id", "order_qty"], keep_orders_without_lines=True
    )
    known = product.select(F.col("product_id"), F.col("product_id").alias("product_key"))
    keyed = rows.withColumnRenamed("order_qty", "qty").join(known, "product_id", "left")
    costed = effective_join(keyed, cost_history.select("product_id", "start_ts", "end_ts", "standard_cost"), "product_key", "order_ts")
    return (
        costed.groupBy(month_label(F.col("_f.order_ts")).alias("order_month"))
        .agg(
            F.sum(F.col("_f.qty")).cast("bigint").alias("qty"),
            as_double(round_whole(F.sum(F.col("_f.qty").cast("decimal(20,0)") * F.col("_h.standard_cost")))).alias(
                "total_cogs"
            ),
        )
        .orderBy("order_month")
    )


def lines_with_cost_at_purchase(
    order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Every line with each cost valid at its order's time (a bag).

    An order without lines yields one all-NULL row; lines of unknown orders
    are dropped.
    """
    orders = latest_orders(order_header).select(F.col("order_id").alias("_order_key"), F.col("order_ts").alias("_order_ts"))
    lines = unique_lines(order_detail).select(*LINE_COLUMNS)
    # The line's own order_id is kept, so an order without lines shows NULL there.
    rows = orders.join(lines, orders["_order_key"] == lines["order_id"], "left").select(
        *[F.col(c) for c in LINE_COLUMNS], F.col("_order_ts")
    )
    costed = effective_join(rows, cost_history.select("product_id", "start_ts", "end_ts", "standard_cost"), "product_id", "_order_ts")
    return costed.select(
        *[F.col(f"_f.{c}") for c in LINE_COLUMNS],
        F.col("_h.standard_cost").alias("standard_cost_at_purchase"),
    )


def _costed_line_sums(
    order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Priced lines with a cost: order_ts, product_id, category_name, qty,
    revenue (qty x price) and cogs (qty x cost), one row per line and applying cost row.
    """
    rows = order_lines(
        order_header, order_detail, ["order_ts"], ["product_id", "order_qty", "unit_price"], priced_only=True
    )
    priced = rows.select("order_ts", "product_id", F.col("order_qty").alias("qty"), line_amount().alias("revenue"))
    costed = effective_join(
        priced, cost_history.select("product_id", "start_ts", "end_ts", "standard_cost"), "product_id", "order_ts", how="inner"
    ).select(
        F.col("_f.order_ts").alias("order_ts"),
        F.col("_f.product_id").alias("product_id"),
        F.col("_f.qty").alias("qty"),
        F.col("_f.revenue").alias("revenue"),
        (F.col("_f.qty").cast("decimal(20,0)") * F.col("_h.standard_cost")).alias("cogs"),
    )
    return costed.join(product_categories(product, product_subcategory), "product_id", "left")


def category_margin(
    order_header: DataFrame,
    order_detail: DataFrame,
    cost_history: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
) -> DataFrame:
    """Gross margin per category and month from line revenue and the cost in
    force at order time, over costed lines only."""
    lines = _costed_line_sums(order_header, order_detail, cost_history, product, product_subcategory)
    agg = lines.groupBy(month_label("order_ts").alias("order_month"), "category_name").agg(
        F.sum("revenue").alias("_rev"), F.sum("cogs").alias("_cogs")
    )
    return agg.select(
        "order_month",
        "category_name",
        as_double("_rev").alias("revenue"),
        as_double("_cogs").alias("cogs"),
        ratio(F.col("_rev") - F.col("_cogs"), F.col("_rev")).alias("gross_profit_margin"),
    ).orderBy("order_month", "category_name")


def country_margin_yearly(
    order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame, territory: DataFrame
) -> DataFrame:
    """Revenue, cost of sales and gross margin per country of the order's
    territory and order year, at the latest cost started by each order's time.

    Every priced line of an existing order counts once. Lines without a cost
    add revenue but no cost and are counted in ``uncosted_lines``. Territories of
    one country merge, and orders without a known territory form the NULL country.
    """
    lines = asof_costed_lines(order_header, order_detail, cost_history, ["territory_id"])
    per_territory = lines.groupBy(F.year("order_ts").alias("order_year"), "territory_id").agg(
        F.sum("gross").alias("_rev"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("cost")).alias("_cogs"),
        F.count_if(F.col("cost").isNull()).alias("_uncosted"),
    )
    per_country = (
        per_territory.join(territory.select("territory_id", "country_code"), "territory_id", "left")
        .groupBy("country_code", "order_year")
        .agg(F.sum("_rev").alias("_rev"), F.coalesce(F.sum("_cogs"), F.lit(0)).alias("_cogs"), F.sum("_uncosted").alias("uncosted_lines"))
    )
    return per_country.select(
        "country_code",
        F.col("order_year").cast("int").alias("order_year"),
        as_double("_rev").alias("revenue"),
        as_double("_cogs").alias("cogs"),
        as_double(F.col("_rev") - F.col("_cogs")).alias("gross_profit"),
        ratio(F.col("_rev") - F.col("_cogs"), F.col("_rev")).alias("gross_profit_margin"),
        "uncosted_lines",
    ).orderBy("country_code", "order_year")


def _stock_cost_by_category(stock_level: DataFrame, product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    per_product = stock_level.groupBy("product_id").agg(F.sum("quantity").alias("_qty"))
    priced = per_product.join(product.select("product_id", "standard_cost"), "product_id", "left").join(
        product_categories(product, product_subcategory), "product_id", "left"
    )
    return priced.groupBy("category_name").agg(
        F.sum(F.col("_qty").cast("decimal(20,0)") * F.col("standard_cost")).alias("stock_cost")
    )


def gmroi(
    order_header: DataFrame,
    order_detail: DataFrame,
    cost_history: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    stock_level: DataFrame,
) -> DataFrame:
    """Gross margin return on inventory per category.

    Profit on costed lines over the cost of stock on hand at current
    standard cost; the snapshot stands in for average stock.
    """
    lines = _costed_line_sums(order_header, order_detail, cost_history, product, product_subcategory)
    profit = lines.groupBy("category_name").agg((F.sum("revenue") - F.sum("cogs")).alias("gross_profit"))
    stock = _stock_cost_by_category(stock_level, product, product_subcategory)
    stock = stock.withColumnRenamed("category_name", "_stock_category")
    j = profit.join(stock, F.col("category_name").eqNullSafe(F.col("_stock_category")), "full").select(
        F.coalesce(F.col("category_name"), F.col("_stock_category")).alias("category_name"),
        F.coalesce(F.col("gross_profit"), F.lit(0)).alias("_gp"),
        F.coalesce(F.col("stock_cost"), F.lit(0)).alias("_sc"),
    )
    return j.select(
        "category_name",
        as_double("_gp").alias("gross_profit"),
        as_double("_sc").alias("inventory_cost"),
        ratio("_gp", "_sc").alias("gmroi"),
    ).orderBy("category_name")


def inventory_turnover(
    order_header: DataFrame,
    order_detail: DataFrame,
    cost_history: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    stock_level: DataFrame,
    window_start: str = "2024-07-01",
    window_end: str = "2025-07-01",
) -> DataFrame:
    """Trailing-year cost of goods sold over the cost of stock on hand.

    COGS counts costed lines (price need not be known) with order time in
    [window_start, window_end).
    """
    lo = F.lit(window_start).cast("timestamp_ntz")
    hi = F.lit(window_end).cast("timestamp_ntz")
    orders = latest_orders(order_header).where((F.col("order_ts") >= lo) & (F.col("order_ts") < hi))
    rows = orders.select("order_id", "order_ts").join(
        unique_lines(order_detail).select("order_id", "product_id", "order_qty"), "order_id"
    )
    costed = effective_join(
        rows.withColumnRenamed("order_qty", "qty"), cost_history.select("product_id", "start_ts", "end_ts", "standard_cost"), "product_id", "order_ts", how="inner"
    ).select(
        F.col("_f.product_id").alias("product_id"),
        (F.col("_f.qty").cast("decimal(20,0)") * F.col("_h.standard_cost")).alias("cogs"),
    )
    cogs = (
        costed.join(product_categories(product, product_subcategory), "product_id", "left")
        .groupBy("category_name")
        .agg(F.sum("cogs").alias("cogs_12m"))
    )
    stock = _stock_cost_by_category(stock_level, product, product_subcategory)
    stock = stock.withColumnRenamed("category_name", "_stock_category")
    j = cogs.join(stock, F.col("category_name").eqNullSafe(F.col("_stock_category")), "full").select(
        F.coalesce(F.col("category_name"), F.col("_stock_category")).alias("category_name"),
        F.coalesce(F.col("cogs_12m"), F.lit(0)).alias("_c"),
        F.coalesce(F.col("stock_cost"), F.lit(0)).alias("_s"),
    )
    turnover = ratio("_c", "_s")
    return j.select(
        "category_name",
        as_double("_c").alias("cogs_12m"),
        as_double("_s").alias("stock_cost"),
        turnover.alias("turnover"),
        F.try_divide(F.lit(365.0), F.when(turnover != 0, turnover)).alias("days_of_inventory"),
    ).orderBy("category_name")


def lines_with_asof_cost(order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Each line of an existing order with the latest cost started by its
    order time (end dates ignored); NULL cost when none has started."""
    rows = order_lines(order_header, order_detail, ["order_ts"], ["detail_id", "product_id"])
    j = asof_join(rows, cost_history.select("product_id", "start_ts", "standard_cost"), "product_id", "order_ts")
    return j.select(
        F.col("_f.detail_id").alias("detail_id"),
        F.col("_f.order_id").alias("order_id"),
        F.col("_f.product_id").alias("product_id"),
        F.col("_f.order_ts").alias("order_ts"),
        F.col("_h.standard_cost").alias("asof_cost"),
        F.col("_h.start_ts").alias("cost_start_ts"),
    )


def asof_costed_lines(
    order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame, order_cols: list[str] | None = None
) -> DataFrame:
    """Priced lines of existing orders with the as-of cost: order_ts, the
    ``order_cols``, product_id, units, gross, net, cost (nullable)."""
    order_cols = ["order_ts", *(order_cols or [])]
    rows = order_lines(
        order_header,
        order_detail,
        order_cols,
        ["product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    ).select(*order_cols, "product_id", F.col("order_qty").alias("units"), line_amount().alias("gross"), net_amount().alias("net"))
    j = asof_join(rows, cost_history.select("product_id", "start_ts", "standard_cost"), "product_id", "order_ts")
    return j.select("_f.*", F.col("_h.standard_cost").alias("cost"))


def gross_margin_monthly(order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Monthly net revenue, as-of cost of sales and gross margin over all priced lines."""
    sums = asof_costed_lines(order_header, order_detail, cost_history)
    agg = sums.groupBy(month_label("order_ts").alias("order_month")).agg(
        F.sum("net").alias("_net"),
        F.sum(F.col("units").cast("decimal(20,0)") * F.col("cost")).alias("_cogs"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_lines"),
    )
    return agg.select(
        "order_month",
        as_double("_net").alias("net_revenue"),
        as_double("_cogs").alias("cogs"),
        "uncosted_lines",
        percent(F.col("_net") - F.col("_cogs"), F.col("_net")).alias("gross_margin_pct"),
    ).orderBy("order_month")


def product_profitability(
    order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame, product: DataFrame
) -> DataFrame:
    """Units, net revenue, as-of cost, gross profit and profit rank per sold product.

    The dense rank runs over one row per product, a table bounded by the
    product list.
    """
    sums = asof_costed_lines(order_header, order_detail, cost_history)
    agg = sums.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net").alias("_net"),
        F.coalesce(F.sum(F.col("units").cast("decimal(20,0)") * F.col("cost")), F.lit(0)).alias("_cogs"),
        F.count_if(F.col("cost").isNull()).alias("uncosted_lines"),
    )
    named = agg.join(product.select("product_id", "product_name"), "product_id", "left")
    profit = F.col("_net") - F.col("_cogs")
    return named.select(
        "product_id",
        "product_name",
        "units",
        as_double("_net").alias("net_revenue"),
        as_double("_cogs").alias("cogs"),
        as_double(profit).alias("gross_profit"),
        "uncosted_lines",
        F.dense_rank().over(Window.orderBy(profit.desc())).cast("int").alias("profit_rank"),
    ).orderBy("profit_rank", "product_id")


def lines_below_cost(order_header: DataFrame, order_detail: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Priced lines whose net unit price is below a cost valid at order time."""
    rows = order_lines(
        order_header,
        order_detail,
        ["order_ts"],
        ["detail_id", "product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    ).withColumn("_net_unit", net_unit_price())
    j = effective_join(rows, cost_history.select("product_id", "start_ts", "end_ts", "standard_cost"), "product_id", "order_ts", how="inner")
    below = j.where(F.col("_f._net_unit") < F.col("_h.standard_cost"))
    return below.select(
        F.col("_f.detail_id").alias("detail_id"),
        F.col("_f.order_id").alias("order_id"),
        F.col("_f.product_id").alias("product_id"),
        as_double(F.col("_f._net_unit")).alias("net_unit_price"),
        as_double(F.col("_h.standard_cost")).alias("standard_cost"),
        as_double(
            F.col("_f.order_qty").cast("decimal(10,0)") * (F.col("_h.standard_cost") - F.col("_f._net_unit"))
        ).alias("loss"),
    )


def cost_history_audit(cost_history: DataFrame) -> DataFrame:
    """Consecutive cost rows of a product that overlap or leave a gap.

    Overlap: the end reaches the next start, or an open end has a successor.
    Gap: the end's date is more than one day before the next start's date.
    """
    spans = with_next_start(cost_history.select("product_id", "start_ts", "end_ts"))
    nxt = F.col("_next_start")
    issue = (
        F.when(F.col("end_ts").isNull() | (F.col("end_ts") >= nxt), F.lit("overlap"))
        .when(days_between(nxt, F.col("end_ts")) > 1, F.lit("gap"))
    )
    return (
        spans.where(nxt.isNotNull())
        .select("product_id", "start_ts", "end_ts", nxt.alias("next_start_ts"), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .orderBy("product_id", "start_ts")
    )
