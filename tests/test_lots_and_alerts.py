"""Running totals, first-in-first-out costs and unpaid-order alerts on small built tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators.running import running_total
from tallyspark.plans.lots import fifo_cost_of_sales
from tallyspark.sources.schemas import ORDER_HEADER, ORDER_SETTLEMENT
from tallyspark.streaming import read_unpaid_alerts, start_unpaid_orders_stream

DAY = dt.datetime(2024, 1, 1)


def row(schema, **values):
    """A made-up row; all other fields stay NULL."""
    return tuple(values.get(name) for name in schema.fieldNames())


def test_running_total_equals_plain_sum(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice("aab"), rng.randrange(9), rng.randrange(-5, 50)) for n in range(500)]
    df = spark.createDataFrame(rows, "id long, key string, day int, value long")
    got = {r.id: r.before for r in running_total(df, "key", F.col("day"), ["day", "id"], "value", "before").collect()}
    for n, key, day, _ in rows:
        assert got[n] == sum(v for i, k, d, v in rows if k == key and (d, i) < (day, n))


def test_fifo_costs_unit_by_unit(spark):
    """Lots and sales of up to thousands of units, so that ranges cross several bins."""
    rng = random.Random(2)
    lots = [(n, n % 3, DAY + dt.timedelta(hours=rng.randrange(2_000)), rng.choice([1, 40, 2_500]), rng.choice([None, 0, 1]), Decimal(rng.randrange(1, 999)) / 7) for n in range(60)]
    lots = [(*lot[:5], round(lot[5], 4)) for lot in lots]
    purchases = spark.createDataFrame(
        lots + lots[:5] + [(99, 1, None, None, None, Decimal(1))],
        "purchase_detail_id long, product_id long, received_ts timestamp_ntz, received_qty int, rejected_qty int, unit_price decimal(19,4)",
    )
    orders = [(n, 1, DAY + dt.timedelta(hours=rng.randrange(2_000)), 6 if n % 10 == 0 else 5, DAY) for n in range(80)]
    headers = spark.createDataFrame(orders, "order_id long, revision_number int, order_ts timestamp_ntz, status int, modified_ts timestamp_ntz")
    lines = [(n, n % 80, n % 4, rng.choice([-1, 0, 1, 3, 900])) for n in range(200)]
    details = spark.createDataFrame(lines + lines[:9], "detail_id long, order_id long, product_id long, order_qty int")

    stock = defaultdict(list)
    for _, product, _, received, rejected, price in sorted(lots, key=lambda lot: (lot[2], lot[0])):
        stock[product] += [price] * (received - (rejected or 0))
    expected = {}
    for detail, order, product, qty in sorted(lines, key=lambda line: (orders[line[1]][2], line[0])):
        if qty > 0 and orders[order][3] != 6:
            units, stock[product] = stock[product][:qty], stock[product][qty:]
            expected[detail] = (order, product, qty, sum(units, Decimal(0)), qty - len(units))
    got = {r.detail_id: tuple(r)[1:] for r in fifo_cost_of_sales(purchases, headers, details).collect()}
    assert got == expected
    assert any(e[4] for e in expected.values()) and any(e[3] for e in expected.values())


def test_alerts_don_t_depend_on_arrival(spark, scratch_dir):
    def order(key, day, revision=1, status=5, total=100):
        return row(ORDER_HEADER, order_id=key, revision_number=revision, customer_id=key, order_ts=DAY + dt.timedelta(days=day), status=status, total_due=Decimal(total), modified_ts=DAY)

    def payment(key, day, amount=100):
        return row(ORDER_SETTLEMENT, settlement_id=key, order_id=key, settled_ts=DAY + dt.timedelta(days=day), amount=Decimal(amount), modified_ts=DAY)

    headers = [order(1, 0), order(2, 0), order(3, 0), order(3, 0, revision=2, status=6), order(4, 0), order(5, 100), order(6, 0), order(6, 0, revision=2, total=0)]
    # 1 is unpaid, 2 paid in time, 3 cancelled, 4 paid too late, 5 too young, 6 owes nothing any more.
    payments = [payment(2, 60), payment(4, 61), payment(1, 10, amount=-5), payment(9, 130)]
    for n, (first, second) in enumerate(itertools.product([headers, headers[::-1]], [payments, payments[::-1]])):
        paths = [f"{scratch_dir}/{n}/{name}" for name in ("orders", "payments", "table", "progress")]
        for half in (slice(0, 3), slice(3, None)):
            spark.createDataFrame(first[half], ORDER_HEADER).coalesce(1).write.mode("append").parquet(paths[0])
            spark.createDataFrame(second[half], ORDER_SETTLEMENT).coalesce(1).write.mode("append").parquet(paths[1])
            start_unpaid_orders_stream(spark, *paths, files_per_batch=1).awaitTermination()
        alerts = read_unpaid_alerts(spark, paths[2]).collect()
        assert sorted((a.order_id, a.alert_ts) for a in alerts) == [(1, DAY + dt.timedelta(days=60)), (4, DAY + dt.timedelta(days=60))]
