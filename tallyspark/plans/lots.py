"""Cost of sales from the purchase lots that the goods came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import latest_orders, lines_of_orders, not_cancelled, unique_lines
from tallyspark.operators.running import running_total

MONEY = "decimal(19,4)"
UNITS_PER_BIN = 1_000  # a few lots


def _numbered(rows: DataFrame, time: str, row_id: str) -> DataFrame:
    """Number the units of each product by time: a row holds those from ``_first`` up to ``_end``.

    One row per bin of unit numbers that the row touches.
    """
    placed = running_total(rows, "product_id", F.to_date(time), [time, row_id], "units", "_first")
    ranges = placed.withColumn("_end", F.col("_first") + F.col("units"))
    bins = F.sequence(F.floor(F.col("_first") / UNITS_PER_BIN), F.floor((F.col("_end") - 1) / UNITS_PER_BIN))
    return ranges.withColumn("_bin", F.explode(bins))


def fifo_cost_of_sales(purchase_order: DataFrame, order_header: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Cost of every sold line at purchase prices, first in, first out.

    The nth unit sold of a product costs what the nth unit received did, even if that
    came later. Units sold and received are two series of ranges on one line of unit
    numbers; they meet in bins of that line, so neither a hot product nor its whole
    history passes through one task. Units beyond all that was received are counted in
    ``uncosted_units``. Cancelled orders sell nothing, and returns put nothing back.
    """
    arrived = purchase_order.where(F.col("received_ts").isNotNull() & F.col("received_qty").isNotNull())
    good = (F.col("received_qty") - F.coalesce("rejected_qty", F.lit(0))).cast("long")
    lots = (
        arrived.dropDuplicates(["purchase_detail_id"])
        .select("purchase_detail_id", "product_id", "received_ts", "unit_price", good.alias("units"))
        .where(F.col("units") > 0)
    )
    orders = not_cancelled(latest_orders(order_header)).select("order_id", "order_ts")
    lines = unique_lines(order_detail).where(F.col("order_qty") > 0)
    lines = lines.select("order_id", "detail_id", "product_id", F.col("order_qty").cast("long").alias("units"))
    sold = _numbered(lines_of_orders(orders, lines, keep_orders_without_lines=False), "order_ts", "detail_id").alias("s")
    received = _numbered(lots, "received_ts", "purchase_detail_id").alias("r")

    start, end = F.greatest("s._first", "r._first"), F.least("s._end", "r._end")
    bin_start = F.col("s._bin") * UNITS_PER_BIN
    shared = F.least(end, bin_start + UNITS_PER_BIN) - F.greatest(start, bin_start)
    same_units = (
        (F.col("s.product_id") == F.col("r.product_id")) & (F.col("s._bin") == F.col("r._bin"))
        & (F.col("s._first") < F.col("r._end")) & (F.col("r._first") < F.col("s._end"))
    )
    matched = sold.join(received, same_units, "left").select(
        "s.detail_id", "s.order_id", "s.product_id", "s.units", F.when(F.col("r.units").isNull(), 0).otherwise(shared).cast("long").alias("_costed"), "r.unit_price"
    )
    cost = F.coalesce(F.sum(F.col("_costed").cast("decimal(18,0)") * F.col("unit_price")), F.lit(0)).cast(MONEY)
    return matched.groupBy("detail_id", "order_id", "product_id", "units").agg(
        cost.alias("fifo_cost"), (F.col("units") - F.sum("_costed")).alias("uncosted_units")
    )
