"""Distinct customers of any period and region, counted from stored sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import month_label, quarter_label
from tallyspark.operators.cleaning import latest_orders

CUSTOMER_SETS = "order_month date, territory_id long, bucket long, customers binary"


def write_customer_sets(order_header: DataFrame, path: str) -> None:
    """Write who ordered in each month and territory, as bitmaps.

    A row covers the 32,768 customer ids of one ``bucket``. Bitmaps of any rows of the
    same bucket can be united with ``bitmap_or_agg``, so the distinct customers of any set
    of months and territories are counted exactly without going back to the orders.
    """
    orders = latest_orders(order_header).select(
        F.trunc("order_ts", "month").alias("order_month"), "territory_id",
        F.bitmap_bucket_number("customer_id").alias("bucket"), F.bitmap_bit_position("customer_id").alias("_bit"),
    )
    sets = orders.groupBy("order_month", "territory_id", "bucket").agg(F.bitmap_construct_agg("_bit").alias("customers"))
    sets.write.mode("overwrite").parquet(path)


def read_customer_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CUSTOMER_SETS).parquet(path)


def count_customers(sets: DataFrame, by: list[Column | str]) -> DataFrame:
    """Exact distinct customers of ``sets`` for each value of ``by``."""
    names = sets.select(*by).columns
    united = sets.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("_n"))
    return united.groupBy(*names).agg(F.sum("_n").alias("customers"))


def distinct_customers_rollup(sets: DataFrame, territory: DataFrame) -> DataFrame:
    """Distinct customers for every period and place, with all totals.

    Periods are months, quarters, years and ``all``; places are territories, countries,
    groups and ``all``. Orders of unknown territories have a NULL place. The sets are
    shuffled by bucket once and united there, first by place and then by period; only
    counts leave the bucket.
    """
    levels = {"group": "territory_group", "country": "country_code", "territory": "territory_name"}
    places = F.array(
        F.struct(F.lit("all").alias("place_level"), F.lit("all").alias("place")),
        *[F.struct(F.lit(level).alias("place_level"), F.col(name).alias("place")) for level, name in levels.items()],
    )
    month = F.col("order_month")
    periods = F.array(F.lit("all"), F.date_format(month, "yyyy"), quarter_label(month), month_label(month))
    by_place = (
        sets.join(territory.select("territory_id", *levels.values()), "territory_id", "left")
        .repartition("bucket")
        .select("order_month", "bucket", "customers", F.inline(places))
        .groupBy("order_month", "place_level", "place", "bucket")
        .agg(F.bitmap_or_agg("customers").alias("customers"))
    )
    by_period = by_place.withColumn("period", F.explode(periods))
    return count_customers(by_period, ["period", "place_level", "place"])
