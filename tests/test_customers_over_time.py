"""Incremental sales, customer sets, visits and purchase sequences on small built tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.plans.baskets import purchase_sequences
from tallyspark.plans.reach import count_customers, read_customer_sets, write_customer_sets
from tallyspark.plans.revenue import monthly_revenue
from tallyspark.plans.visits import visit_sessions
from tallyspark.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from tallyspark.streaming import read_monthly_sales, start_monthly_sales_stream

DAY = dt.datetime(2024, 1, 1)


def row(schema, **values):
    """A made-up row; all other fields stay NULL."""
    return tuple(values.get(name) for name in schema.fieldNames())


def test_incremental_sales_equal_full_recomputation_after_every_batch(spark, scratch_dir):
    rng = random.Random(3)
    revisions = [
        row(
            ORDER_HEADER, order_id=order * 97, revision_number=revision, order_ts=DAY + dt.timedelta(days=rng.randrange(90)),
            total_due=rng.choice([None, Decimal("10.5000"), Decimal("-3.0001"), Decimal(10**9)]), modified_ts=DAY + dt.timedelta(days=revision),
        )
        for order in range(40) for revision in range(1, rng.randrange(2, 5))
    ]
    # Lower revisions may arrive after higher ones, and rows may arrive twice.
    rng.shuffle(revisions)
    revisions += revisions[:10]
    for part in range(0, len(revisions), 25):
        spark.createDataFrame(revisions[part : part + 25], ORDER_HEADER).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/orders")
        start_monthly_sales_stream(spark, f"{scratch_dir}/orders", f"{scratch_dir}/changes", f"{scratch_dir}/progress").awaitTermination()
        so_far = spark.read.schema(ORDER_HEADER).parquet(f"{scratch_dir}/orders")
        assert read_monthly_sales(spark, f"{scratch_dir}/changes").collect() == monthly_revenue(so_far).collect()


def test_stored_customer_sets_answer_further_questions(spark, scratch_dir):
    rng = random.Random(4)
    orders = [(n, rng.choice([1, 2, None]), rng.choice([0, -5, 7, 32_768, 32_769, 10**12 + rng.randrange(9)]), rng.randrange(12)) for n in range(300)]
    rows = [row(ORDER_HEADER, order_id=n, revision_number=1, territory_id=t, customer_id=c, order_ts=dt.datetime(2024, m + 1, 9), modified_ts=DAY) for n, t, c, m in orders]
    write_customer_sets(spark.createDataFrame(rows, ORDER_HEADER), f"{scratch_dir}/sets")
    chosen = read_customer_sets(spark, f"{scratch_dir}/sets").where(F.month("order_month").isin(2, 5) & (F.col("territory_id") == 1))
    assert count_customers(chosen, []).collect()[0].customers == len({c for _, t, c, m in orders if m in (1, 4) and t == 1})


def test_visits_end_at_a_full_pause(spark):
    half_hour, instant = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    start = dt.datetime(2024, 1, 1, 23, 50)
    times = [start, start + half_hour - instant, start + 2 * half_hour - instant, start + 2 * half_hour]
    events = [(n, t, 1, "purchase", 2.5) for n, t in enumerate(times)]
    events += [(9, None, 1, "view", 1.0), (10, start, None, "view", 1.0), (11, start, 2, "Purchase", 1.0), (12, start, 3, "purchase", None)]
    df = spark.createDataFrame(events + events[:2], "event_id long, ts timestamp_ntz, user_id long, event_type string, value double")
    got = sorted(tuple(r) for r in visit_sessions(df).collect())
    assert got == [(1, times[0], times[1], 2, 2, 5.0), (1, times[2], times[3], 2, 2, 5.0), (2, start, start, 1, 0, 0.0), (3, start, start, 1, 1, 0.0)]


def test_purchase_sequences_equal_enumeration(spark):
    rng = random.Random(5)
    orders = [(n, rng.randrange(12), rng.randrange(5)) for n in range(50)]  # several orders may share a moment
    lines = [(n, rng.randrange(50), rng.randrange(4)) for n in range(110)]
    headers = [row(ORDER_HEADER, order_id=n, revision_number=1, customer_id=c, order_ts=DAY + dt.timedelta(days=d), modified_ts=DAY) for n, c, d in orders]
    details = [row(ORDER_DETAIL, detail_id=n, order_id=o, product_id=p) for n, o, p in lines]
    histories: dict[int, dict[int, set[int]]] = {}
    for _, order, product in lines:
        histories.setdefault(orders[order][1], {}).setdefault(orders[order][2], set()).add(product)
    followed: dict[tuple[int, ...], int] = {}
    for history in histories.values():
        moments = [history[d] for d in sorted(history)]
        found = {s for k in range(2, 6) for chosen in itertools.combinations(moments, k) for s in itertools.product(*chosen)}
        for s in found:
            followed[s] = followed.get(s, 0) + 1
    expected = {s: n for s, n in followed.items() if n * 4 >= len(histories)}
    got = purchase_sequences(spark.createDataFrame(headers, ORDER_HEADER), spark.createDataFrame(details, ORDER_DETAIL), min_support=0.25).collect()
    assert {tuple(r["items"]): r.customers for r in got} == expected and len(got) == len(expected) > 5
    assert purchase_sequences(spark.createDataFrame([], ORDER_HEADER), spark.createDataFrame([], ORDER_DETAIL)).count() == 0
