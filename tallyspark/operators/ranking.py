"""Exact global positions without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition runs in one task. Here
the rows are range-partitioned and sorted within partitions instead; each
partition's row count gives its offset, and a row's position is its partition's
offset plus its index inside the partition. Only one small row per partition
reaches the offsets table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.lineage import cut_lineage

_LOCAL_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def global_positions(
    df: DataFrame, order: list[Column], out: str = "position", total: str = "rows_total", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row in the total order ``order``,
    and ``total``: the number of rows.

    ``order`` must be a strict total order (end it with a unique key), so the
    positions are deterministic. The sorted, indexed rows are checkpointed so
    the offsets and the rows come from the same materialised partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
    )
    indexed = cut_lineage(indexed)
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias(total),
    )
    # One row per partition: the offsets table is bounded by the partition count.
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )
