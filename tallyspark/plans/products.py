"""Product, offer and stock analyses, and the product-side dashboard extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import as_double, line_amount, percent, ratio
from tallyspark.operators.cleaning import latest_orders, not_cancelled, unique_lines
from tallyspark.plans.common import product_categories

OFFER_COLUMNS = [
    "offer_id",
    "description",
    "discount_pct",
    "offer_type",
    "offer_category",
    "start_ts",
    "end_ts",
    "min_qty",
    "max_qty",
]


def product_dimension(product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    """Flattened product hierarchy, one row per product.

    Both hierarchy ids come from the subcategory side, so a missing or
    dangling subcategory shows as NULL in all four hierarchy columns.
    """
    sub = product_subcategory.select(
        F.col("subcategory_id").alias("_sub_key"),
        "category_id",
        "category_name",
        F.col("subcategory_id").alias("_sub_id"),
        "subcategory_name",
    )
    return product.join(sub, product["subcategory_id"] == sub["_sub_key"], "left").select(
        "product_id",
        "product_name",
        "product_number",
        F.col("safety_stock_level").alias("safety_stock"),
        "standard_cost",
        "list_price",
        "size",
        "sell_start_ts",
        "sell_end_ts",
        "discontinued_ts",
        "category_id",
        "category_name",
        F.col("_sub_id").alias("subcategory_id"),
        "subcategory_name",
    )


def product_offers(special_offer: DataFrame) -> DataFrame:
    """One row per product listed by an offer, with the offer's attributes."""
    return special_offer.select(F.explode("product_ids").alias("product_id"), *OFFER_COLUMNS)


def inventory_extract(stock_level: DataFrame) -> DataFrame:
    """The stock snapshot, every row and column unchanged."""
    return stock_level.select("product_id", "location_id", "shelf", "bin", "quantity", "modified_ts")


def stock_above_safety_level(product: DataFrame, stock_level: DataFrame) -> DataFrame:
    """Stock records whose quantity exceeds the product's safety stock level.

    Stock *below* the level is a different question, answered by
    ``low_stock_share``.
    """
    return (
        stock_level.select("product_id", "quantity")
        .join(product.select("product_id", "safety_stock_level"), "product_id")
        .where(F.col("quantity") > F.col("safety_stock_level"))
        .select("product_id")
    )


def _stock_per_product(product: DataFrame, stock_level: DataFrame) -> DataFrame:
    """Every product with its total stock (0 without stock records)."""
    totals = stock_level.groupBy("product_id").agg(F.sum("quantity").alias("_stock"))
    return product.join(totals, "product_id", "left").withColumn(
        "total_stock", F.coalesce(F.col("_stock"), F.lit(0)).cast("bigint")
    ).drop("_stock")


def low_stock_share(product: DataFrame, stock_level: DataFrame) -> DataFrame:
    """Share of products whose total stock is below the safety stock level."""
    per_product = _stock_per_product(product.select("product_id", "safety_stock_level"), stock_level)
    agg = per_product.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("total_stock") < F.col("safety_stock_level")).alias("low_stock_products"),
    )
    return agg.select(
        "products", "low_stock_products", percent("low_stock_products", "products").alias("low_stock_pct")
    )


def inventory_valuation(stock_level: DataFrame, product: DataFrame, product_subcategory: DataFrame) -> DataFrame:
    """Stock on hand at current standard cost and list price per category and location."""
    priced = stock_level.select("product_id", "location_id", "quantity").join(
        product.select("product_id", "standard_cost", "list_price"), "product_id"
    )
    with_cat = priced.join(product_categories(product, product_subcategory), "product_id", "left")
    qty = F.col("quantity").cast("decimal(10,0)")
    return (
        with_cat.groupBy("category_name", "location_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            as_double(F.sum(qty * F.col("standard_cost"))).alias("cost_value"),
            as_double(F.sum(qty * F.col("list_price"))).alias("list_value"),
            F.count_distinct("product_id").alias("products"),
        )
        .orderBy("category_name", "location_id")
    )


def reorder_candidates(product: DataFrame, stock_level: DataFrame) -> DataFrame:
    """Sellable finished goods whose total stock is at or below the reorder point."""
    sellable = product.where(F.col("finished_goods_flag") & F.col("sell_end_ts").isNull()).select(
        "product_id", "product_name", "reorder_point", "safety_stock_level"
    )
    per_product = _stock_per_product(sellable, stock_level)
    return (
        per_product.where(F.col("total_stock") <= F.col("reorder_point"))
        .select(
            "product_id",
            "product_name",
            "total_stock",
            "reorder_point",
            "safety_stock_level",
            (F.col("safety_stock_level").cast("bigint") - F.col("total_stock")).alias("shortfall"),
        )
        .orderBy("product_id")
    )


def stock_coverage_days(
    product: DataFrame,
    stock_level: DataFrame,
    order_header: DataFrame,
    order_detail: DataFrame,
    demand_start: str = "2025-04-02",
    demand_end: str = "2025-07-01",
    demand_days: int = 90,
) -> DataFrame:
    """Days of demand that current stock covers, from recent units sold.

    Demand counts units of lines whose non-cancelled order falls in
    [demand_start, demand_end).
    """
    lo = F.lit(demand_start).cast("timestamp_ntz")
    hi = F.lit(demand_end).cast("timestamp_ntz")
    orders = not_cancelled(latest_orders(order_header)).where((F.col("order_ts") >= lo) & (F.col("order_ts") < hi))
    units = (
        orders.select("order_id")
        .join(unique_lines(order_detail).select("order_id", "product_id", "order_qty"), "order_id")
        .groupBy("product_id")
        .agg(F.sum("order_qty").alias("_units"))
    )
    per_product = _stock_per_product(product.select("product_id"), stock_level).join(units, "product_id", "left")
    units_90d = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    daily = units_90d / F.lit(float(demand_days))
    return per_product.select(
        "product_id",
        "total_stock",
        units_90d.alias("units_90d"),
        daily.alias("daily_demand"),
        F.when(daily > 0, F.col("total_stock") / daily).alias("coverage_days"),
    ).orderBy("product_id")


def discount_rate(order_detail: DataFrame, special_offer: DataFrame) -> DataFrame:
    """Offer discount given away per product, as a share of gross line revenue.

    Each priced line takes its offer's discount (0 without a known offer),
    whether or not the offer lists the product or was valid that day. Lines
    are summed per (product, offer) before the offer table is joined.
    """
    lines = unique_lines(order_detail, by_order=False).where(F.col("unit_price").isNotNull())
    per_offer = lines.groupBy("product_id", "special_offer_id").agg(F.sum(line_amount()).alias("_gross"))
    offers = special_offer.select(F.col("offer_id").alias("special_offer_id"), "discount_pct")
    j = per_offer.join(offers, "special_offer_id", "left")
    agg = j.groupBy("product_id").agg(
        F.sum("_gross").alias("_rev"),
        F.sum(F.col("_gross") * F.coalesce(F.col("discount_pct"), F.lit(0))).alias("_disc"),
    )
    return agg.select(
        "product_id",
        as_double("_rev").alias("revenue"),
        as_double("_disc").alias("discount_amount"),
        ratio("_disc", "_rev").alias("discount_rate"),
    ).orderBy("product_id")

