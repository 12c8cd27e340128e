"""Reducing raw deliveries to the rows the analyses count.

Order headers arrive once per revision, and sometimes twice identically; order
lines arrive with exact repeats. Every analysis starts from the same two
reductions, so they live here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_orders(order_header: DataFrame) -> DataFrame:
    """One row per ``order_id``: the highest ``revision_number``.

    Identical repeats collapse because they tie on every column. The plan is a
    ``row_number() = 1`` window, which Spark turns into a partial group limit
    before the shuffle on ``order_id`` and prunes to the columns used later.
    The result stays hash-partitioned on ``order_id``, so a following join to
    the lines on ``order_id`` does not shuffle the orders again.
    """
    w = Window.partitionBy("order_id").orderBy(
        F.col("revision_number").desc(), F.col("modified_ts").desc()
    )
    return (
        order_header.withColumn("_revision_rank", F.row_number().over(w))
        .where(F.col("_revision_rank") == 1)
        .drop("_revision_rank")
    )


def unique_lines(order_detail: DataFrame, by_order: bool = True) -> DataFrame:
    """Order lines with repeated deliveries of a ``detail_id`` counted once.

    Repeats of a ``detail_id`` are full copies, so they share ``order_id`` too.
    With ``by_order`` the lines are clustered on ``order_id`` first; the
    de-duplication then runs inside that clustering and the later join to the
    orders reuses it, making one shuffle of the largest table instead of two.
    Copies are found next to each other in the order the join needs anyway, so
    a task sorts its lines once, on disk where they outgrow its memory, and
    keeps no hash tables of them.
    """
    if not by_order:
        return order_detail.dropDuplicates(["detail_id"])
    w = Window.partitionBy("order_id", "detail_id").orderBy("detail_id")
    return (
        order_detail.repartition("order_id")
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def lines_of_orders(orders: DataFrame, lines: DataFrame, keep_orders_without_lines: bool) -> DataFrame:
    """Lines joined to their (latest) order; lines of unknown orders drop out.

    With ``keep_orders_without_lines`` an order with no line yields one row
    whose line columns are NULL, as a left join from the orders does.
    """
    how = "left" if keep_orders_without_lines else "inner"
    return orders.join(lines, "order_id", how)


def not_cancelled(orders: DataFrame) -> DataFrame:
    """Orders whose status is not 6 (cancelled)."""
    return orders.where(F.col("status") != 6)
