"""Loading raw deliveries into clean tables.

Each job reads with the declared schema, splits rows into accepted and
quarantined (with the failed rules named), and overwrites its outputs, so a
re-run on the same input yields the same tables. Current orders are stored as
the batches that arrived, each in its own partition: a merge writes the batch
alone, and reading keeps the newest revision of each order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.cleaning import latest_orders
from tallyspark.operators.lineage import cut_lineage
from tallyspark.sources.schemas import ORDER_DETAIL, ORDER_HEADER, SCHEMAS

BATCH = "order_batch"
FIRST_BATCH = "first"


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Semicolon-joined names of the rules a row fails; NULL when it passes."""
    names = F.concat_ws(";", *[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.when(names != "", names)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


STORED_HEADER = T.StructType([*ORDER_HEADER.fields, T.StructField(BATCH, T.StringType(), True)])


def header_rules() -> list[tuple[str, Column]]:
    """Validation rules of a header row, by name."""
    return [
        ("null_total", F.col("total_due").isNull()),
        ("due_before_order", F.col("due_ts") < F.col("order_ts")),
        ("status_out_of_range", F.col("status").isNull() | ~F.col("status").between(1, 6)),
    ]


def ingest_order_headers(spark: SparkSession, source_path: str, orders_path: str, quarantine_path: str) -> DataFrame:
    """Load header deliveries into a current-orders table and a quarantine.

    Invalid rows (NULL total, due before order, status outside 1-6) go to the
    quarantine with ``reason``. Per order the highest revision is kept, and
    the order is absent when that top revision is invalid. Returns the
    written current-orders table.
    """
    raw = spark.read.schema(ORDER_HEADER).parquet(source_path)
    checked = raw.withColumn("reason", _reasons(header_rules()))
    _write(checked.where(F.col("reason").isNotNull()), quarantine_path)
    current = latest_orders(checked).where(F.col("reason").isNull()).drop("reason")
    write_current_orders(current, orders_path)
    return read_current_orders(spark, orders_path)


def write_current_orders(current: DataFrame, orders_path: str) -> None:
    """(Re)create a current-orders table from one row per order."""
    current.withColumn(BATCH, F.lit(FIRST_BATCH)).write.mode("overwrite").partitionBy(BATCH).parquet(orders_path)


def read_current_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """The newest revision of each order over all batches of the table."""
    return latest_orders(spark.read.schema(STORED_HEADER).parquet(orders_path).drop(BATCH))


def upsert_orders(orders_path: str, batch: DataFrame, batch_id: str) -> None:
    """Merge header rows into the current-orders table.

    Per order the row with the highest revision wins, a later ``modified_ts``
    breaking ties; identical rows count once and new orders are inserted.
    Only the batch is written, so the cost doesn't depend on the table's size.
    A batch that is replayed under its ``batch_id`` replaces itself, and one
    that comes again under another id adds rows that reading reduces.
    """
    (
        latest_orders(batch.select(*ORDER_HEADER.fieldNames()))
        .withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(orders_path)
    )


def compact_current_orders(spark: SparkSession, orders_path: str, compacted_path: str) -> None:
    """Write the table to a new folder with one row per order, for faster reads
    once many batches have gathered."""
    write_current_orders(read_current_orders(spark, orders_path), compacted_path)


def ingest_order_lines(
    spark: SparkSession,
    source_path: str,
    order_header: DataFrame,
    product: DataFrame,
    lines_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Load order lines: repeats of a ``detail_id`` once, invalid lines quarantined.

    Invalid: quantity <= 0, NULL unit price, an order id found in no header
    row, or an unknown product. Returns the written lines table.
    """
    raw = spark.read.schema(ORDER_DETAIL).parquet(source_path)
    lines = raw.repartition("order_id").dropDuplicates(["order_id", "detail_id"])
    known_orders = order_header.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_products = product.select("product_id").distinct().withColumn("_product_known", F.lit(True))
    checked = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    rules = [
        ("non_positive_qty", F.col("order_qty") <= 0),
        ("null_unit_price", F.col("unit_price").isNull()),
        ("missing_order", F.col("_order_known").isNull()),
        ("missing_product", F.col("_product_known").isNull()),
    ]
    # Both outputs read the checked lines; stored once, they aren't joined twice.
    checked = cut_lineage(checked.select(*ORDER_DETAIL.fieldNames(), _reasons(rules).alias("reason")))
    _write(checked.where(F.col("reason").isNotNull()), quarantine_path)
    _write(checked.where(F.col("reason").isNull()).drop("reason"), lines_path)
    return spark.read.schema(ORDER_DETAIL).parquet(lines_path)


REFERENCE_TABLES = (
    "product",
    "product_subcategory",
    "cost_history",
    "stock_level",
    "territory",
    "special_offer",
    "vendor",
)


def load_reference_data(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Validate and load the seven reference extracts.

    Rejected: products whose subcategory is set but unknown; cost rows of an
    unknown product or ending before they start; stock rows of an unknown
    product or with negative quantity. Accepted rows are written unchanged
    per table under ``target_dir``; rejected rows go to one quarantine table
    with ``table_name`` and ``row`` (the rejected row as JSON). Returns loaded
    and rejected row counts per table, read back from what was written.
    """
    src = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in REFERENCE_TABLES}
    product_ids = src["product"].select("product_id").distinct().withColumn("_known", F.lit(True))
    sub_ids = src["product_subcategory"].select("subcategory_id").distinct().withColumn("_sub_known", F.lit(True))

    def with_product_check(df: DataFrame) -> DataFrame:
        return df.join(product_ids, "product_id", "left")

    reject: dict[str, Column | None] = {name: None for name in REFERENCE_TABLES}
    frames = dict(src)
    frames["product"] = src["product"].join(sub_ids, "subcategory_id", "left")
    reject["product"] = F.col("subcategory_id").isNotNull() & F.col("_sub_known").isNull()
    frames["cost_history"] = with_product_check(src["cost_history"])
    reject["cost_history"] = F.col("_known").isNull() | F.coalesce(F.col("end_ts") < F.col("start_ts"), F.lit(False))
    frames["stock_level"] = with_product_check(src["stock_level"])
    reject["stock_level"] = F.col("_known").isNull() | (F.col("quantity") < 0)

    root = target_dir.rstrip("/")
    quarantine = None
    for name in REFERENCE_TABLES:
        cols = SCHEMAS[name].fieldNames()
        flag = reject[name] if reject[name] is not None else F.lit(False)
        flagged = frames[name].withColumn("_rejected", flag)
        _write(flagged.where(~F.col("_rejected")).select(*cols), f"{root}/{name}")
        rejected = flagged.where(F.col("_rejected")).select(
            F.lit(name).alias("table_name"), F.to_json(F.struct(*cols)).alias("row")
        )
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
    _write(quarantine, f"{root}/_quarantine")

    rejected_counts = (
        spark.read.parquet(f"{root}/_quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rejected_rows"))
    )
    loaded = None
    for name in REFERENCE_TABLES:
        counted = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}").agg(
            F.count(F.lit(1)).alias("loaded_rows")
        ).select(F.lit(name).alias("table_name"), "loaded_rows")
        loaded = counted if loaded is None else loaded.unionByName(counted)
    return loaded.join(rejected_counts, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce(F.col("rejected_rows"), F.lit(0)).alias("rejected_rows")
    ).orderBy("table_name")
