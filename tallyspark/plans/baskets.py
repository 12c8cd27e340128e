"""Market-basket analysis over orders.

A basket is the set of distinct products on an existing order's lines.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.lineage import cut_lineage
from tallyspark.plans.common import order_lines


def basket_items(order_header: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of existing orders, clustered by order."""
    return order_lines(order_header, order_detail, [], ["product_id"]).select("order_id", "product_id").distinct()


def basket_pair_counts(order_header: DataFrame, order_detail: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` baskets, with
    support, confidence and lift.

    Each order's products are collected once, and its pairs are formed from that
    array and counted with map-side combining, so items never leave their order.
    The baskets feed three counts and are checkpointed.
    """
    baskets = cut_lineage(
        basket_items(order_header, order_detail).groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    )
    n = F.lit(float(baskets.count()))
    frequent = (
        baskets.select(F.explode("items").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_baskets"))
        .where(F.col("_baskets") >= min_baskets)
    )
    later = F.slice("items", F.col("_place") + 2, F.size("items"))
    pairs = (
        baskets.select("items", F.posexplode("items").alias("_place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .where(F.col("pair_orders") >= min_baskets)
    )
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_baskets").alias("_ca"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_baskets").alias("_cb"))
    j = pairs.join(ca, "product_a").join(cb, "product_b")
    support = F.col("pair_orders") / n
    return j.select(
        "product_a",
        "product_b",
        "pair_orders",
        support.alias("support"),
        (F.col("pair_orders") / F.col("_ca")).alias("confidence_a_to_b"),
        (support / ((F.col("_ca") / n) * (F.col("_cb") / n))).alias("lift"),
    ).orderBy("product_a", "product_b")


def frequent_product_sets(
    order_header: DataFrame, order_detail: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Every product set in at least ``min_support`` of the non-empty baskets.

    Mining uses Spark's parallel FP-growth. The threshold is turned into an
    exact basket count, ceil(min_support x N), so float rounding of the
    fraction cannot move the boundary.
    """
    # Counted and then mined: checkpointed so the raw tables are reduced once.
    baskets = cut_lineage(
        basket_items(order_header, order_detail)
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, size int, baskets bigint, support double")
    min_count = _ceil_fraction(min_support, n)
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0)
    model = fp.fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    ).orderBy("size", "items")


def purchase_sequences(order_header: DataFrame, order_detail: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of products that at least ``min_support`` of the customers bought one after another.

    Each product comes from a later order than the one before; other purchases may lie
    between. Mining uses Spark's parallel PrefixSpan over each customer's orders in time.
    """
    bought = order_lines(order_header, order_detail, ["customer_id", "order_ts"], ["product_id"])
    sequences = cut_lineage(
        bought.groupBy("customer_id", "order_ts")
        .agg(F.collect_set("product_id").alias("items"))
        .groupBy("customer_id")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("order_ts", "items"))), lambda order: order["items"]).alias("sequence"))
    )
    n = sequences.count()
    if n == 0:
        return sequences.sparkSession.createDataFrame([], "items array<bigint>, length int, customers bigint, support double")
    span = PrefixSpan(minSupport=(_ceil_fraction(min_support, n) - 0.5) / n, maxPatternLength=2**31 - 1)
    found = span.findFrequentSequentialPatterns(sequences)
    # Products of one order also form patterns; those with a product per order are wanted.
    one_each = F.forall("sequence", lambda order: F.size(order) == 1) & (F.size("sequence") > 1)
    return found.where(one_each).select(
        F.flatten("sequence").alias("items"), F.size("sequence").alias("length"), F.col("freq").alias("customers"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def _ceil_fraction(fraction: float, n: int) -> int:
    """ceil(fraction x n) computed on the decimal text of ``fraction``."""
    from fractions import Fraction

    exact = Fraction(str(fraction)) * n
    return max(1, -(-exact.numerator // exact.denominator))
