"""Monthly sales kept up to date from new order revisions alone.

The stream's state holds what each order last counted for. A newer revision takes that
back from its month and adds the new total to its own, so a batch costs as much as the
orders in it, not as the history. The changes of each batch are summed per month and
written to a partition of that batch; a batch repeated after a failure replaces itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyspark.functions import as_double, month_label, round_whole
from tallyspark.sources.schemas import ORDER_HEADER
from tallyspark.streaming.alerts import read_feed

# Neighbouring order ids share a state entry, as each entry costs a call into Python.
ORDERS_PER_ENTRY = 256
# Totals are whole ten-thousandths, so that sums are exact; an order without a total has none to add.
STATE = "order_ids array<long>, revisions array<long>, arrivals array<long>, months array<string>, totals array<long>, has_total array<int>"
CHANGES = "order_month string, total long, totals long, orders long"


def _retract(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes per month from new revisions and what their orders counted for before."""
    counted = {order: values for order, *values in zip(*state.get, strict=True)} if state.exists else {}
    changes: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for frame in frames:
        for order, *values in frame[["order_id", "revision", "arrival", "month", "total", "has_total"]].itertuples(index=False, name=None):
            former = counted.get(order)
            if former is not None and tuple(values[:2]) <= tuple(former[:2]):
                continue
            for (_, _, month, total, has_total), sign in ((values, 1), (former, -1)) if former else ((values, 1),):
                change = changes[month]
                change[0] += sign * total
                change[1] += sign * has_total
                change[2] += sign
            counted[order] = values
    state.update(tuple(map(list, zip(*[(order, *values) for order, values in counted.items()], strict=True))))
    yield pd.DataFrame([(m, *c) for m, c in changes.items() if any(c)], columns=["order_month", "total", "totals", "orders"])


def start_monthly_sales_stream(
    spark: SparkSession, orders_path: str, output_path: str, checkpoint_path: str, files_per_batch: int = 1_000, available_now: bool = True
) -> StreamingQuery:
    """Keep the table behind ``read_monthly_sales`` up to date.

    With ``available_now`` the query takes in what has arrived and stops; started again
    with the same paths it goes on from there.
    """
    total = (F.col("total_due") * 10_000).cast("long")
    revisions = read_feed(spark, orders_path, ORDER_HEADER, files_per_batch).select(
        F.floor(F.col("order_id") / ORDERS_PER_ENTRY).alias("entry"), "order_id", F.col("revision_number").cast("long").alias("revision"),
        F.unix_micros(F.col("modified_ts").cast("timestamp")).alias("arrival"), month_label("order_ts").alias("month"),
        F.coalesce(total, F.lit(0)).alias("total"), total.isNotNull().cast("int").alias("has_total"),
    )
    changes = revisions.groupBy("entry").applyInPandasWithState(_retract, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in ("total", "totals", "orders")])
        sums.coalesce(1).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = changes.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_sales(spark: SparkSession, output_path: str) -> DataFrame:
    """Rounded order totals and number of orders per month, from all changes so far."""
    sums = spark.read.schema(CHANGES).parquet(output_path).groupBy("order_month").agg(
        F.sum("total").alias("_total"), F.sum("totals").alias("_totals"), F.sum("orders").alias("number_of_orders")
    )
    revenue = F.when(F.col("_totals") > 0, as_double(round_whole(F.col("_total").cast("decimal(20,0)") / 10_000)))
    return sums.where(F.col("number_of_orders") > 0).select("order_month", revenue.alias("revenue"), "number_of_orders").orderBy("order_month")
