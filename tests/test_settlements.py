"""The receivables ledger's laws, and the cash forecast against what came in."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans.settlements import cash_receipts_forecast
from tallyspark.sources.tables import Tables


def test_ledger_and_quarantine_hold_every_payment_and_reruns_agree(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.01"
    first = sorted(map(str, jobs.receivables_ledger(spark, base, scratch_dir).collect()))
    ledger = jobs.receivables_ledger(spark, base, scratch_dir)
    assert sorted(map(str, ledger.collect())) == first
    strays = spark.read.parquet(f"{scratch_dir}/quarantine")
    payments = Tables(spark, base).order_settlement.where("amount is not null").dropDuplicates(["settlement_id"])
    total = payments.agg(F.sum("amount")).first()[0]
    assert strays.count() > 0
    assert ledger.agg(F.sum("paid")).first()[0] + strays.agg(F.sum("amount")).first()[0] == total
    assert ledger.agg(F.sum("payments")).first()[0] + strays.count() == payments.count()


def test_cash_forecast_meets_what_came_in(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    cutoff = F.lit("2025-04-01").cast("timestamp_ntz")
    headers = t.order_header.where((F.col("order_ts") < cutoff) & (F.col("modified_ts") < cutoff))
    known = t.order_settlement.where(F.col("settled_ts") < cutoff)
    rows = cash_receipts_forecast(headers, known).collect()
    assert [r.week_start for r in rows] == [dt.datetime(2025, 4, 1) + dt.timedelta(weeks=n) for n in range(13)]
    assert all(r.expected_cash >= 0 for r in rows)

    orders = headers.where((F.col("status") != 6) & F.col("total_due").isNotNull()).select("order_id").distinct()
    later = t.order_settlement.where((F.col("settled_ts") >= cutoff) & F.col("amount").isNotNull()).dropDuplicates(["settlement_id"])
    came_in = float(later.join(orders, "order_id").agg(F.sum("amount")).first()[0])
    assert abs(sum(r.expected_cash for r in rows) / came_in - 1) < 0.15


def test_cash_forecast_never_exceeds_what_is_owed(spark):
    """Made-up orders: one customer pays after ten days, another never does."""
    day = dt.datetime(2025, 1, 1)
    headers = [(n, 1, day + dt.timedelta(days=n), 5, False, Decimal(100), day) for n in range(40)]
    orders = spark.createDataFrame(
        headers, "order_id long, revision_number int, order_ts timestamp_ntz, status int, online_order boolean, total_due decimal(19,4), modified_ts timestamp_ntz"
    )
    paid = [(n, n, day + dt.timedelta(days=n + 10), Decimal(100)) for n in range(30) if n % 2 == 0]
    schema = "settlement_id long, order_id long, settled_ts timestamp_ntz, amount decimal(19,4)"
    weeks = [r.expected_cash for r in cash_receipts_forecast(orders, spark.createDataFrame(paid, schema)).collect()]
    # Ten orders of the last ten days are open on 8 February; about half of them pay.
    assert len(weeks) == 13 and 400 < sum(weeks) < 700
    assert sum(weeks[2:]) == 0
    assert cash_receipts_forecast(orders, spark.createDataFrame([], schema)).count() == 0
