"""Alerts on orders without a payment, from the order and payment feeds.

Both feeds are one stream keyed by order. Its state holds the newest revision of each
order and the time of its first payment, whatever order the rows arrive in. Orders that a
batch changes are written to a partition of that batch, so a batch that is repeated after
a failure replaces itself. An alert is a reading of this table: it appears once payments
are known beyond its time, and a late payment, cancellation or revision takes it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.sources.schemas import ORDER_HEADER, ORDER_SETTLEMENT

CANCELLED = 6
STATE = (
    "order_id long, revision struct<customer_id:long,order_ts:timestamp_ntz,status:int,owed:decimal(19,4)>, "
    "first_paid timestamp_ntz, last_paid timestamp_ntz, batch long"
)


def read_feed(spark: SparkSession, path: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """The files of a table as a stream; the braces let the path name a single file as well."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{{{name}}}")


def start_unpaid_orders_stream(
    spark: SparkSession, orders_path: str, payments_path: str, output_path: str, checkpoint_path: str,
    files_per_batch: int = 1_000, available_now: bool = True,
) -> StreamingQuery:
    """Keep the table behind ``read_unpaid_alerts`` up to date.

    With ``available_now`` the query takes in what has arrived and stops; started again
    with the same paths it goes on from there.
    """
    parts = F.col("subtotal") + F.col("tax_amt") + F.col("freight")
    owed = F.coalesce("total_due", parts).cast("decimal(19,4)").alias("owed")
    orders = read_feed(spark, orders_path, ORDER_HEADER, files_per_batch).select(
        "order_id", "revision_number", F.struct("customer_id", "order_ts", "status", owed).alias("revision")
    )
    payments = read_feed(spark, payments_path, ORDER_SETTLEMENT, files_per_batch).where(F.col("amount") > 0).select("order_id", "settled_ts")
    by_order = orders.unionByName(payments, allowMissingColumns=True).groupBy("order_id").agg(
        F.max_by("revision", "revision_number").alias("revision"),
        F.min("settled_ts").alias("first_paid"),
        F.max("settled_ts").alias("last_paid"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = by_order.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_unpaid_alerts(spark: SparkSession, output_path: str, days: int = 60) -> DataFrame:
    """Orders that owe something and had no payment ``days`` after they were placed.

    Judged at the latest payment known: what lies after it can't be missing yet.
    """
    table = spark.read.schema(STATE).parquet(output_path)
    known_until = table.agg(F.max("last_paid")).scalar()
    newest = F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("batch")))
    current = table.withColumn("_age", newest).where(F.col("_age") == 1).select("order_id", "revision.*", "first_paid")
    alert_ts = F.col("order_ts") + F.expr(f"interval {days} days")
    return (
        current.withColumn("alert_ts", alert_ts)
        .where((F.col("status") != CANCELLED) & (F.col("owed") > 0) & (F.col("alert_ts") < known_until))
        .where(F.col("first_paid").isNull() | (F.col("first_paid") > F.col("alert_ts")))
        .select("order_id", "customer_id", "order_ts", "alert_ts", "owed")
    )
