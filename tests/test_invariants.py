"""Invariants that tie the analyses to each other and to the raw tables.

Expectations are computed independently with pandas from the raw files: the
latest revision of an order is its highest revision number, then latest arrival.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import costs, margins, products
from tallyspark.sources.schemas import SCHEMAS
from tallyspark.sources.tables import read_table

DATASETS = ("sf0.001", "odd")


def raw(data_root, dataset, name):
    return pd.read_parquet(f"{data_root}/{dataset}/{name}.parquet")


def latest(data_root, dataset):
    headers = raw(data_root, dataset, "order_header")
    ordered = headers.sort_values(["order_id", "revision_number", "modified_ts"], ascending=[True, False, False])
    return ordered.drop_duplicates("order_id", keep="first")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize(
    ("job", "key"),
    [("individual_coverage", "customer_id"), ("store_coverage", "customer_id"), ("vendor_contact_coverage", "contact_id")],
)
def test_coverage_has_one_row_per_ordering_key(spark, data_root, dataset, job, key):
    out = [r[0] for r in getattr(jobs, job)(spark, f"{data_root}/{dataset}").select(key).collect()]
    assert len(out) == len(set(out))
    assert set(out) == set(latest(data_root, dataset)[key].dropna())


@pytest.mark.parametrize("dataset", DATASETS)
def test_customer_types_add_up_to_ordering_customers(spark, data_root, dataset):
    orders = latest(data_root, dataset)
    summary = jobs.customer_type_summary(spark, f"{data_root}/{dataset}").agg(
        F.sum("customers"), F.sum("orders")
    ).first()
    assert summary[0] == orders["customer_id"].nunique()
    assert summary[1] == len(orders)


@pytest.mark.parametrize("dataset", DATASETS)
def test_join_audit_counts_add_up_to_the_raw_join(spark, data_root, dataset):
    orders = latest(data_root, dataset)[["order_id", "customer_id"]]
    individual = raw(data_root, dataset, "individual")[["customer_id"]]
    stores = raw(data_root, dataset, "store_contact")[["customer_id"]]
    raw_join = orders.merge(individual, on="customer_id", how="left").merge(stores, on="customer_id", how="left")
    audit = jobs.customer_join_duplicates(spark, f"{data_root}/{dataset}")
    assert audit.count() == len(orders)
    assert audit.select("order_id").distinct().count() == len(orders)
    assert audit.agg(F.sum("dup_count")).first()[0] == len(raw_join)


@pytest.mark.parametrize("dataset", DATASETS)
def test_typed_orders_keep_order_count_and_total(spark, data_root, dataset):
    orders = latest(data_root, dataset)
    typed = jobs.orders_with_customer_type(spark, f"{data_root}/{dataset}")
    count, total = typed.agg(F.count(F.lit(1)), F.sum("total_due")).first()
    assert count == len(orders)
    assert total == sum((v for v in orders["total_due"] if v is not None and not pd.isna(v)), Decimal(0))


@pytest.mark.parametrize("dataset", DATASETS)
def test_product_dimension_keeps_every_product(spark, data_root, dataset):
    dim = jobs.product_dimension(spark, f"{data_root}/{dataset}")
    assert dim.count() == len(raw(data_root, dataset, "product"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_vendor_account_sales_cover_exactly_the_shared_accounts(spark, data_root, dataset):
    shared = set(latest(data_root, dataset)["account_number"].dropna()) & set(
        raw(data_root, dataset, "vendor")["account_number"].dropna()
    )
    out = {r[0] for r in jobs.vendor_account_sales(spark, f"{data_root}/{dataset}").select("account_number").collect()}
    assert out == shared


@pytest.mark.parametrize("dataset", ("sf0.001", "sf0.01", "odd"))
def test_days_sales_outstanding_is_null_or_within_the_period(spark, data_root, dataset):
    rows = jobs.days_sales_outstanding(spark, f"{data_root}/{dataset}").collect()
    assert len(rows) == 1
    value = rows[0][0]
    assert value is None or 0.0 <= value <= 365.0


def _split_one_line(spark, base):
    """The order lines with one line of two or more units split into two lines."""
    detail = read_table(spark, base, "order_detail")
    orders = read_table(spark, base, "order_header").select("order_id").distinct()
    categorised = read_table(spark, base, "product").where(F.col("subcategory_id").isNotNull()).select("product_id")
    candidate = (
        detail.where(F.col("order_qty") >= 2)
        .join(orders, "order_id", "left_semi")
        .join(categorised, "product_id", "left_semi")
        .orderBy("detail_id")
        .first()
    )
    new_id = detail.agg(F.max("detail_id")).first()[0] + 1
    rest = detail.where(F.col("detail_id") != candidate["detail_id"])
    one = candidate.asDict()
    one["order_qty"] = 1
    other = dict(one, detail_id=new_id, order_qty=candidate["order_qty"] - 1)
    pieces = spark.createDataFrame([tuple(r[c] for c in detail.columns) for r in (one, other)], detail.schema)
    return detail, rest.unionByName(pieces)


def _rows(df):
    """Collected rows in a stable order, NULLs after values in each column."""
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, "" if v is None else v) for v in row])


def test_splitting_a_line_moves_only_the_header_based_margin(spark, data_root):
    base = f"{data_root}/sf0.001"
    header = read_table(spark, base, "order_header")
    product = read_table(spark, base, "product")
    subcategory = read_table(spark, base, "product_subcategory")
    history = read_table(spark, base, "cost_history")
    before, after = _split_one_line(spark, base)

    def order_margin(lines):
        return _rows(margins.order_margin(header, lines, product))

    def line_margin(lines):
        return _rows(costs.category_margin(header, lines, history, product, subcategory))

    def header_margin(lines):
        return _rows(margins.category_margin_header_based(header, lines, product, subcategory))

    assert order_margin(after) == order_margin(before)
    assert line_margin(after) == line_margin(before)
    assert header_margin(after) != header_margin(before)


def _row(schema, **values):
    """A made-up row of ``schema``; unnamed fields stay NULL."""
    full = dict.fromkeys(schema.fieldNames())
    full.update(values)
    return tuple(full[name] for name in schema.fieldNames())


def test_safety_level_below_at_and_above(spark):
    when = datetime(2024, 1, 1)
    product_rows = [
        _row(SCHEMAS["product"], product_id=p, safety_stock_level=10, standard_cost=Decimal("1"), modified_ts=when)
        for p in (1, 2, 3, 4)
    ]
    # Product 1 below, 2 at and 3 above the level; product 4 has no stock record.
    stock_rows = [
        _row(SCHEMAS["stock_level"], product_id=1, location_id=1, quantity=4, modified_ts=when),
        _row(SCHEMAS["stock_level"], product_id=1, location_id=2, quantity=5, modified_ts=when),
        _row(SCHEMAS["stock_level"], product_id=2, location_id=1, quantity=10, modified_ts=when),
        _row(SCHEMAS["stock_level"], product_id=3, location_id=1, quantity=11, modified_ts=when),
    ]
    product = spark.createDataFrame(product_rows, SCHEMAS["product"])
    stock = spark.createDataFrame(stock_rows, SCHEMAS["stock_level"])

    above = [r[0] for r in products.stock_above_safety_level(product, stock).collect()]
    assert above == [3]
    share = products.low_stock_share(product, stock).first()
    assert (share["products"], share["low_stock_products"], share["low_stock_pct"]) == (4, 2, 50.0)
