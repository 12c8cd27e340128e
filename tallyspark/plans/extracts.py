"""Dashboard extracts: the five tables the finance dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.costs import lines_with_cost_at_purchase
from tallyspark.plans.customers import orders_with_customer_type
from tallyspark.plans.products import inventory_extract, product_dimension, product_offers
from tallyspark.sources.tables import Tables

EXTRACTS = (
    "orders_with_customer_type",
    "lines_with_cost_at_purchase",
    "product_dimension",
    "product_offers",
    "inventory_extract",
)


def write_extract(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one extract, replacing any earlier version (never appending)."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def build_extracts(t: Tables) -> dict[str, DataFrame]:
    """The five extracts as DataFrames over the raw tables."""
    return {
        "orders_with_customer_type": orders_with_customer_type(t.order_header, t.individual, t.store_contact),
        "lines_with_cost_at_purchase": lines_with_cost_at_purchase(t.order_header, t.order_detail, t.cost_history),
        "product_dimension": product_dimension(t.product, t.product_subcategory),
        "product_offers": product_offers(t.special_offer),
        "inventory_extract": inventory_extract(t.stock_level),
    }


def refresh_dashboard_extracts(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild and overwrite all five extracts; return rows written per extract.

    The counts are read back from the written files, so they describe what
    the dashboard will see.
    """
    t = Tables(spark, source_dir)
    root = target_dir.rstrip("/")
    counts = None
    for name, df in build_extracts(t).items():
        path = f"{root}/{name}"
        write_extract(df, path, fmt)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        counted = reader.load(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("extract_name"), "rows")
        counts = counted if counts is None else counts.unionByName(counted)
    return counts.orderBy("extract_name")
