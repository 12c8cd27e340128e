"""Revenue by period, category, channel and country.

Two revenue definitions coexist: order totals
(``total_due`` of the latest revision) and line revenue (quantity x unit
price, optionally net of the line discount). Each analysis states which one it
uses. Sums run on exact decimals; outputs are doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    as_double,
    line_amount,
    month_label,
    net_amount,
    percent,
    round_whole,
    year_of,
)
from tallyspark.operators.cleaning import latest_orders
from tallyspark.operators.periods import month_index, month_spine
from tallyspark.operators.joins import asof_join_by_month, offer_products
from tallyspark.plans.common import order_lines, with_category

ONLINE = "ONLINE"
STORE = "STORE"


def sales_channel() -> F.Column:
    """ONLINE when the order has no salesperson, else STORE."""
    return F.when(F.col("salesperson_id").isNull(), F.lit(ONLINE)).otherwise(F.lit(STORE))


def monthly_revenue(order_header: DataFrame) -> DataFrame:
    """Rounded sum of order totals and number of orders per month."""
    orders = latest_orders(order_header)
    return (
        orders.groupBy(month_label("order_ts").alias("order_month"))
        .agg(
            as_double(round_whole(F.sum("total_due"))).alias("revenue"),
            # order_id is unique after the revision reduction, so a plain count
            # is the distinct count without an extra aggregation stage.
            F.count("order_id").alias("number_of_orders"),
        )
        .orderBy("order_month")
    )


def category_revenue(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Unrounded quantity x unit price per category and month.

    Every order is kept; an order without lines forms a NULL-category row.
    Lines are summed to (month, product) before the product hierarchy is
    joined.
    """
    rows = order_lines(
        order_header, order_detail, ["order_ts"], ["product_id", "order_qty", "unit_price"], keep_orders_without_lines=True
    )
    per_product = rows.groupBy(month_label("order_ts").alias("order_month"), "product_id").agg(
        F.sum(line_amount()).alias("revenue")
    )
    return (
        with_category(per_product, product, product_subcategory)
        .groupBy("category_name", "order_month")
        .agg(as_double(F.sum("revenue")).alias("revenue"))
        .orderBy("category_name", "order_month")
    )


def channel_sales(order_header: DataFrame) -> DataFrame:
    """Rounded order totals per month and channel."""
    orders = latest_orders(order_header)
    return (
        orders.groupBy(month_label("order_ts").alias("order_month"), sales_channel().alias("channel"))
        .agg(as_double(round_whole(F.sum("total_due"))).alias("total_amount"))
        .orderBy("channel", "order_month")
    )


def country_revenue(order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """Rounded order totals per country of the sales territory and month.

    Orders are summed per (territory, month) first; territories of one
    country then merge. A NULL or unknown territory is the NULL country.
    """
    orders = latest_orders(order_header)
    per_territory = orders.groupBy("territory_id", month_label("order_ts").alias("order_month")).agg(
        F.sum("total_due").alias("amount")
    )
    return (
        per_territory.join(territory.select("territory_id", "country_code"), "territory_id", "left")
        .groupBy("country_code", "order_month")
        .agg(as_double(round_whole(F.sum("amount"))).alias("revenue"))
        .select("order_month", "revenue", "country_code")
        .orderBy("country_code", "order_month")
    )


def line_revenue_monthly(order_header: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Net line revenue, units and line count per order month."""
    rows = order_lines(
        order_header, order_detail, ["order_ts"], ["order_qty", "unit_price", "unit_price_discount"]
    )
    return (
        rows.groupBy(month_label("order_ts").alias("order_month"))
        .agg(
            as_double(F.sum(net_amount())).alias("net_revenue"),
            F.sum("order_qty").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("order_month")
    )


def average_order_value_monthly(order_header: DataFrame) -> DataFrame:
    """Mean, smallest and largest order total per month (NULL totals left out)."""
    orders = latest_orders(order_header).where(F.col("total_due").isNotNull())
    return (
        orders.groupBy(month_label("order_ts").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_due").alias("_sum"),
            as_double(F.min("total_due")).alias("min_order_value"),
            as_double(F.max("total_due")).alias("max_order_value"),
        )
        .select(
            "order_month",
            "orders",
            (as_double("_sum") / F.col("orders")).alias("avg_order_value"),
            "min_order_value",
            "max_order_value",
        )
        .orderBy("order_month")
    )


def channel_mix_share(order_header: DataFrame) -> DataFrame:
    """Each channel's share of the month's order totals; null where it has none."""
    orders = latest_orders(order_header)
    per_channel = orders.groupBy(month_label("order_ts").alias("order_month"), sales_channel().alias("channel")).agg(
        F.sum("total_due").alias("_amount")
    )
    month_total = F.sum("_amount").over(Window.partitionBy("order_month"))
    return (
        per_channel.select(
            "order_month",
            "channel",
            as_double("_amount").alias("amount"),
            percent("_amount", month_total).alias("share_pct"),
        )
        .orderBy("order_month", "channel")
    )


def _monthly_totals(order_header: DataFrame) -> DataFrame:
    orders = latest_orders(order_header)
    return orders.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month_start")).agg(
        F.sum("total_due").alias("month_total")
    )


def revenue_rolling_12m(order_header: DataFrame) -> DataFrame:
    """Trailing twelve-month order totals for every month of the span.

    Months between the first and last present month are all output; a month
    without orders has total 0. Each present month expands into itself and
    the empty months up to the next present one, so gaps are filled in the
    same pass over the monthly totals (one row per month of the span).
    """
    totals = _monthly_totals(order_header)
    with_next = totals.select(
        "month_start", "month_total", F.lead("month_start").over(Window.orderBy("month_start")).alias("_next")
    )
    expanded = with_next.select(
        "month_start",
        "month_total",
        F.explode(
            month_spine(F.col("month_start"), F.coalesce(F.add_months("_next", -1), F.col("month_start")))
        ).alias("_month"),
    )
    filled = expanded.select(
        F.col("_month").alias("month_start"),
        F.when(F.col("_month") == F.col("month_start"), F.col("month_total"))
        .otherwise(F.lit(0).cast("decimal(29,4)"))
        .alias("month_total"),
    )
    w = Window.orderBy("month_start")
    trailing = w.rowsBetween(-11, 0)
    return (
        filled.select(
            month_label(F.col("month_start")).alias("order_month"),
            as_double("month_total").alias("month_total"),
            as_double(F.sum("month_total").over(trailing)).alias("rolling_12m"),
            F.least(F.row_number().over(w), F.lit(12)).cast("int").alias("months_in_window"),
        )
        .orderBy("order_month")
    )


def revenue_ytd(order_header: DataFrame) -> DataFrame:
    """Month totals and year-to-date cumulative totals, per present month."""
    totals = _monthly_totals(order_header)
    w = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        totals.select(
            month_label(F.col("month_start")).alias("order_month"),
            as_double("month_total").alias("month_total"),
            as_double(F.sum("month_total").over(w)).alias("ytd_total"),
        )
        .orderBy("order_month")
    )


def _net_lines_by_product(
    order_header: DataFrame, order_detail: DataFrame, order_cols: list[str], keys: list
) -> DataFrame:
    """Priced lines of existing orders summed to ``keys`` (which include
    ``product_id``): net revenue and units."""
    rows = order_lines(
        order_header,
        order_detail,
        order_cols,
        ["product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    )
    return rows.groupBy(*keys).agg(
        F.sum(net_amount()).alias("net_revenue"), F.sum("order_qty").cast("bigint").alias("units")
    )


def price_realization_monthly(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """How much of list-price value reaches net revenue, per category and month.

    Over priced lines of products with a positive current list price:
    ``list_value`` = units x list price, ``gross_revenue`` = units x the unit
    price charged, ``net_revenue`` after the line discount, and
    ``realization_pct`` = 100 x net / list. The gap splits into price cuts
    (list to gross) and discounts (gross to net). Lines are summed to product
    and month before the product table joins, so the hot product meets it once
    per month.
    """
    rows = order_lines(
        order_header,
        order_detail,
        ["order_ts"],
        ["product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    )
    per_product = rows.groupBy(month_label("order_ts").alias("order_month"), "product_id").agg(
        F.sum("order_qty").cast("bigint").alias("units"),
        F.sum(line_amount()).alias("_gross"),
        F.sum(net_amount()).alias("_net"),
    )
    listed = product.where(F.col("list_price") > 0).select("product_id", "list_price")
    priced = per_product.join(listed, "product_id").withColumn(
        "_list", F.col("units").cast("decimal(20,0)") * F.col("list_price")
    )
    agg = with_category(priced, product, product_subcategory).groupBy("category_name", "order_month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("_list").alias("_list"),
        F.sum("_gross").alias("_gross"),
        F.sum("_net").alias("_net"),
    )
    return agg.select(
        "category_name",
        "order_month",
        "units",
        as_double("_list").alias("list_value"),
        as_double("_gross").alias("gross_revenue"),
        as_double("_net").alias("net_revenue"),
        percent("_net", "_list").alias("realization_pct"),
    ).orderBy("category_name", "order_month")


def revenue_rollup_cube(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    territory: DataFrame,
) -> DataFrame:
    """Net line revenue by year, category and country with every subtotal.

    ``level`` marks grouped (1) and rolled-up (0) dimensions in the order
    year, category, country, so a NULL data value is never mistaken for a
    subtotal. The cube expands rows already summed to (year, product,
    territory), not raw lines.
    """
    base = _net_lines_by_product(
        order_header,
        order_detail,
        ["order_ts", "territory_id"],
        [year_of("order_ts").alias("order_year"), "product_id", "territory_id"],
    )
    base = with_category(base, product, product_subcategory).join(
        territory.select("territory_id", "country_code"), "territory_id", "left"
    )
    dims = ["order_year", "category_name", "country_code"]
    level = F.concat(*[(F.lit(1) - F.grouping(d)).cast("string") for d in dims])
    return (
        base.cube(*dims)
        .agg(level.alias("level"), F.sum("net_revenue").alias("_net"), F.sum("units").alias("_units"))
        .select(
            "level",
            F.col("order_year").cast("int").alias("order_year"),
            "category_name",
            "country_code",
            as_double("_net").alias("net_revenue"),
            F.col("_units").cast("bigint").alias("units"),
        )
    )


def category_year_pivot(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    years: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025),
) -> DataFrame:
    """Net line revenue per category, one column ``y<year>`` per order year."""
    base = _net_lines_by_product(
        order_header, order_detail, ["order_ts"], [year_of("order_ts").alias("order_year"), "product_id"]
    )
    base = with_category(base, product, product_subcategory)
    pivoted = base.groupBy("category_name").pivot("order_year", list(years)).agg(F.sum("net_revenue"))
    return pivoted.select(
        "category_name", *[as_double(F.col(str(y))).alias(f"y{y}") for y in years]
    ).orderBy("category_name")


def country_growth_yoy(order_header: DataFrame, territory: DataFrame) -> DataFrame:
    """Order totals per country and month against the same month a year earlier."""
    orders = latest_orders(order_header)
    per_territory = orders.groupBy(
        "territory_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start")
    ).agg(F.sum("total_due").alias("total"))
    monthly = (
        per_territory.join(territory.select("territory_id", "country_code"), "territory_id", "left")
        .groupBy("country_code", "month_start")
        .agg(F.sum("total").alias("total"))
        .withColumn("_mi", month_index("month_start"))
    )
    # The frame holds exactly the same month a year earlier, or nothing when that month is missing.
    year_ago = Window.partitionBy("country_code").orderBy("_mi").rangeBetween(-12, -12)
    joined = monthly.withColumn("_prev", F.max("total").over(year_ago)).where(F.col("_prev").isNotNull())
    return joined.select(
        "country_code",
        month_label(F.col("month_start")).alias("order_month"),
        as_double("total").alias("total_sales"),
        as_double("_prev").alias("previous_year_sales"),
        percent(F.col("total") - F.col("_prev"), F.col("_prev")).alias("growth_pct"),
    ).orderBy("country_code", "order_month")


def category_growth_yoy(
    order_header: DataFrame, order_detail: DataFrame, product: DataFrame, product_subcategory: DataFrame
) -> DataFrame:
    """Net line revenue per category and year against the previous year."""
    base = _net_lines_by_product(
        order_header, order_detail, ["order_ts"], [year_of("order_ts").alias("order_year"), "product_id"]
    )
    yearly = (
        with_category(base, product, product_subcategory)
        .groupBy("category_name", "order_year")
        .agg(F.sum("net_revenue").alias("net"))
    )
    # The frame holds exactly the previous calendar year, or nothing when that year is missing.
    year_before = Window.partitionBy("category_name").orderBy("order_year").rangeBetween(-1, -1)
    joined = yearly.withColumn("_prev", F.max("net").over(year_before))
    return joined.select(
        "category_name",
        F.col("order_year").cast("int").alias("order_year"),
        as_double("net").alias("net_revenue"),
        as_double("_prev").alias("previous_year_revenue"),
        percent(F.col("net") - F.col("_prev"), F.col("_prev")).alias("growth_pct"),
    ).orderBy("category_name", "order_year")


def top_products_by_category(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    product_subcategory: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """The ``top_n`` products by net revenue per category and year.

    Ties on revenue go to the smaller product id. The ranking window sees one
    row per product, category and year.
    """
    base = _net_lines_by_product(
        order_header, order_detail, ["order_ts"], [year_of("order_ts").alias("order_year"), "product_id"]
    )
    per_product = with_category(base, product, product_subcategory)
    w = Window.partitionBy("category_name", "order_year").orderBy(F.col("net_revenue").desc(), F.col("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select(
            "category_name",
            F.col("order_year").cast("int").alias("order_year"),
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            as_double("net_revenue").alias("net_revenue"),
            "units",
        )
        .orderBy("category_name", "order_year", "rank")
    )


def discontinued_product_sales(order_header: DataFrame, order_detail: DataFrame, product: DataFrame) -> DataFrame:
    """Sales of products ordered after their sell-end or discontinued date."""
    rows = order_lines(
        order_header,
        order_detail,
        ["order_ts"],
        ["product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    )
    dates = product.select("product_id", "sell_end_ts", "discontinued_ts")
    after_end = rows.join(dates, "product_id").where(
        (F.col("order_ts") > F.col("sell_end_ts")) | (F.col("order_ts") > F.col("discontinued_ts"))
    )
    return (
        after_end.groupBy("product_id", "sell_end_ts", "discontinued_ts")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("order_qty").cast("bigint").alias("units"),
            as_double(F.sum(net_amount())).alias("net_revenue"),
            F.max("order_ts").alias("last_order_ts"),
        )
        .orderBy("product_id")
    )


def offer_performance(order_header: DataFrame, order_detail: DataFrame, special_offer: DataFrame) -> DataFrame:
    """Per special offer: lines, units, gross and net revenue, and rule breaks.

    A line breaks the window rule when its order time lies outside the
    offer's [start, end], and the list rule when the offer does not list its
    product; a line whose offer is unknown breaks both.
    """
    rows = order_lines(
        order_header,
        order_detail,
        ["order_ts"],
        ["special_offer_id", "product_id", "order_qty", "unit_price", "unit_price_discount"],
        priced_only=True,
    )
    offers = special_offer.select(F.col("offer_id").alias("special_offer_id"), "start_ts", "end_ts", F.lit(True).alias("_known"))
    listed = offer_products(special_offer).distinct().select(
        F.col("offer_id").alias("special_offer_id"), "product_id", F.lit(True).alias("_listed")
    )
    j = rows.join(offers, "special_offer_id", "left").join(listed, ["special_offer_id", "product_id"], "left")
    off_window = F.col("_known").isNull() | (F.col("order_ts") < F.col("start_ts")) | (F.col("order_ts") > F.col("end_ts"))
    return (
        j.groupBy("special_offer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("order_qty").cast("bigint").alias("units"),
            as_double(F.sum(line_amount())).alias("gross_revenue"),
            as_double(F.sum(net_amount())).alias("net_revenue"),
            F.count_if(off_window).alias("off_window_lines"),
            F.count_if(F.col("_listed").isNull()).alias("off_list_lines"),
        )
        .orderBy("special_offer_id")
    )


def approx_order_value_quantiles(
    order_header: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles and 99th percentile of order totals per month.

    ``percentile_approx`` keeps a mergeable summary per month and returns
    actual totals whose rank is within n / ``accuracy`` of the exact rank;
    the order count is exact.
    """
    orders = latest_orders(order_header).where(F.col("total_due").isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = orders.groupBy(month_label("order_ts").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("total_due", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "order_month", "orders", *[as_double(F.col("_q")[i]).alias(name) for i, name in enumerate(names)]
    ).orderBy("order_month")


# Currency of each country's sales.
COUNTRY_CURRENCY = {"US": "USD", "CA": "CAD", "DE": "EUR", "ES": "EUR", "FR": "EUR", "GB": "GBP", "AU": "AUD", "AR": "ARS"}


def currency_normalized_revenue(order_header: DataFrame, territory: DataFrame, currency_rate: DataFrame) -> DataFrame:
    """Monthly revenue per country in its own currency and in US dollars, at the
    latest average rate known when each order was placed.

    Orders without a currency or a rate are counted in ``unconverted_orders``.
    """
    currency = F.create_map(*[F.lit(x) for pair in COUNTRY_CURRENCY.items() for x in pair])[F.col("country_code")]
    orders = (
        latest_orders(order_header)
        .select("order_ts", "territory_id", "total_due")
        .join(territory.select("territory_id", "country_code"), "territory_id", "left")
        .select("order_ts", "country_code", "total_due", currency.alias("currency_code"))
    )
    rates = currency_rate.where((F.col("from_currency") == "USD") & (F.col("to_currency") != "USD"))
    rated = asof_join_by_month(orders, rates, "currency_code", "order_ts", "to_currency", "rate_ts", "average_rate")
    rate = F.when(F.col("currency_code") == "USD", 1.0).when(F.col("average_rate") != 0, as_double("average_rate"))
    return (
        rated.withColumn("_rate", rate)
        .groupBy(month_label("order_ts").alias("order_month"), "country_code", "currency_code")
        .agg(
            as_double(F.sum("total_due")).alias("revenue_local"),
            F.sum(as_double("total_due") / F.col("_rate")).alias("revenue_usd"),
            F.count_if(F.col("total_due").isNotNull() & F.col("_rate").isNull()).alias("unconverted_orders"),
        )
        .orderBy("order_month", "country_code")
    )
