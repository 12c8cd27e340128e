"""What was known of an order at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["status", "ship_ts", "subtotal", "tax_amt", "freight", "total_due"]


def order_history(order_header: DataFrame) -> DataFrame:
    """Every order's successive states, each with the time it was valid.

    A revision applies from its arrival, unless a higher one arrived before it. Revisions
    that change none of the columns ``STATE`` start no new row; a value that changes
    and later changes back does. ``valid_to`` is the start of the order's next row, null
    for the last. The state at a moment is the row with ``valid_from`` up to it and
    ``valid_to`` after it or null. All steps share one shuffle and one sort by order.
    """
    by_arrival = Window.partitionBy("order_id").orderBy("modified_ts", F.desc("revision_number"))
    highest = F.max("revision_number").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    applied = (
        order_header.select("order_id", "revision_number", "modified_ts", *STATE)
        .withColumn("_highest", highest)
        .where(F.col("_highest").isNull() | (F.col("revision_number") > F.col("_highest")))
    )
    former = F.lag(F.struct(*STATE)).over(by_arrival)
    stretches = applied.withColumn("_former", former).where(~F.col("_former").eqNullSafe(F.struct(*STATE)))
    return stretches.select(
        "order_id", F.col("modified_ts").alias("valid_from"), F.lead("modified_ts").over(by_arrival).alias("valid_to"), *STATE
    )
