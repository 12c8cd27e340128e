"""Loading jobs: quarantine reasons, laws on row counts, and reruns."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.operators.cleaning import latest_orders
from tallyspark.plans.ingest import compact_current_orders, read_current_orders, upsert_orders, write_current_orders


def test_header_ingest_is_idempotent_and_quarantines(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    first = sorted(tuple(r) for r in jobs.order_header_ingest(spark, base, scratch_dir).collect())
    second = jobs.order_header_ingest(spark, base, scratch_dir)
    assert sorted(tuple(r) for r in second.collect()) == first
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons and all(set(x.split(";")) <= {"null_total", "due_before_order", "status_out_of_range"} for x in reasons)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_line_ingest_partitions_distinct_detail_ids(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    valid = jobs.order_detail_ingest(spark, base, scratch_dir)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    raw = spark.read.parquet(f"{base}/order_detail.parquet")
    valid_ids = {r[0] for r in valid.select("detail_id").collect()}
    bad_ids = {r[0] for r in quarantine.select("detail_id").collect()}
    assert valid_ids.isdisjoint(bad_ids)
    assert valid_ids | bad_ids == {r[0] for r in raw.select("detail_id").distinct().collect()}
    assert valid.count() == len(valid_ids)
    assert valid.where((F.col("order_qty") <= 0) | F.col("unit_price").isNull()).count() == 0


def test_reference_load_counts_add_up(spark, data_root, scratch_dir):
    base = f"{data_root}/odd"
    counts = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in jobs.reference_data_load(spark, base, scratch_dir).collect()}
    assert len(counts) == 7
    for name, (loaded, rejected) in counts.items():
        assert loaded + rejected == spark.read.parquet(f"{base}/{name}.parquet").count()
    quarantine = spark.read.parquet(f"{scratch_dir}/_quarantine")
    assert {r.table_name for r in quarantine.select("table_name").distinct().collect()} <= {"product", "cost_history", "stock_level"}


def test_dashboard_refresh_overwrites(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    first = {r.extract_name: r.rows for r in jobs.dashboard_extract_refresh(spark, base, scratch_dir).collect()}
    second = {r.extract_name: r.rows for r in jobs.dashboard_extract_refresh(spark, base, scratch_dir).collect()}
    assert first == second
    assert first["orders_with_customer_type"] == jobs.orders_with_customer_type(spark, base).count()
    assert first["lines_with_cost_at_purchase"] == jobs.lines_with_cost_at_purchase(spark, base).count()
    assert first["product_offers"] == jobs.product_offers(spark, base).count()


def test_merge_writes_only_the_batch_and_repeats_change_nothing(spark, data_root, scratch_dir):
    rows = spark.read.parquet(f"{data_root}/sf0.01/order_header.parquet")
    path, compacted = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "compacted")
    arrived_before_2025 = F.col("modified_ts") < F.lit("2025-01-01").cast("timestamp_ntz")
    batch = rows.where(~arrived_before_2025)

    def files():
        return set(glob.glob(os.path.join(path, "*", "*.parquet")))

    def current(where):
        return sorted(map(str, read_current_orders(spark, where).collect()))

    write_current_orders(latest_orders(rows.where(arrived_before_2025)), path)
    before = files()
    upsert_orders(path, batch, "a")
    assert before < files()
    assert spark.read.parquet(*(files() - before)).count() == batch.select("order_id").distinct().count()

    expected = sorted(map(str, latest_orders(rows).collect()))
    assert current(path) == expected
    for batch_id in ("a", "b"):
        upsert_orders(path, batch, batch_id)
        assert current(path) == expected
    compact_current_orders(spark, path, compacted)
    assert current(compacted) == expected
    assert spark.read.parquet(compacted).count() == len(expected)
