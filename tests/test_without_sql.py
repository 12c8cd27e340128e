"""Analyses whose result SQL cannot state exactly: approximate sketches,
frequent itemsets, identity groups, forecasts and anomalies. Each is checked
against an exact brute-force computation or a constructed series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest
from compare import duck_connection
from test_operators import _union_find

from tallyspark import jobs
from tallyspark.plans import forecasting, receivables, revenue
from tallyspark.sources.schemas import ORDER_DETAIL, ORDER_HEADER, TERRITORY

DATASETS = ("sf0.001", "odd")

CURRENT_ORDERS = """
WITH current_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_ts DESC) AS rn
                 FROM order_header) WHERE rn = 1),
unique_lines AS (SELECT DISTINCT * FROM order_detail)
"""


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_are_actual_totals_near_exact_rank(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    got = {r.order_month: r for r in jobs.approx_order_value_quantiles(spark, base).collect()}
    con = duck_connection(base)
    rows = con.execute(
        CURRENT_ORDERS
        + "SELECT strftime(order_ts, '%Y-%m'), list(CAST(total_due AS DOUBLE) ORDER BY total_due) FROM current_orders "
        "WHERE total_due IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        n = len(values)
        assert got[month].orders == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = getattr(got[month], name)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{month} {name}={v} is not an order total"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_distinct_counts_within_five_percent(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    con = duck_connection(base)
    reach = {(r.product_id, r.order_year): (r.lines, r.customers) for r in jobs.approx_product_reach(spark, base).collect()}
    exact = con.execute(
        CURRENT_ORDERS
        + "SELECT l.product_id, year(o.order_ts), count(*), count(DISTINCT o.customer_id) FROM current_orders o "
        "JOIN unique_lines l USING (order_id) GROUP BY 1, 2"
    ).fetchall()
    assert set(reach) == {(p, y) for p, y, _, _ in exact}
    for p, y, lines, customers in exact:
        assert reach[(p, y)][0] == lines
        assert abs(reach[(p, y)][1] - customers) <= 0.05 * customers
    monthly = {r.order_month: r for r in jobs.approx_distinct_customers_monthly(spark, base).collect()}
    exact = con.execute(
        "SELECT strftime(order_ts, '%Y-%m'), count(DISTINCT customer_id), count(DISTINCT contact_id) FROM order_header GROUP BY 1"
    ).fetchall()
    assert set(monthly) == {m for m, _, _ in exact}
    for m, customers, contacts in exact:
        assert abs(monthly[m].customers - customers) <= 0.05 * customers
        assert abs(monthly[m].contacts - contacts) <= 0.05 * contacts


def _frequent_sets_brute_force(baskets: list[frozenset], min_support: float):
    n = len(baskets)
    min_count = math.ceil(round(min_support * n, 9))
    counts: dict[frozenset, int] = {}
    size = 1
    current = {frozenset([i]) for b in baskets for i in b}
    while current:
        level = {s: sum(1 for b in baskets if s <= b) for s in current}
        frequent = {s: c for s, c in level.items() if c >= min_count}
        counts.update(frequent)
        size += 1
        items = sorted({i for s in frequent for i in s})
        current = {
            frozenset(c)
            for c in itertools.combinations(items, size)
            if all(frozenset(sub) in frequent for sub in itertools.combinations(c, size - 1))
        }
    return {tuple(sorted(s)): c for s, c in counts.items()}, n


@pytest.mark.parametrize("dataset", DATASETS)
def test_frequent_product_sets_equal_brute_force(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    con = duck_connection(base)
    baskets = [
        frozenset(items)
        for (items,) in con.execute(
            CURRENT_ORDERS
            + "SELECT list(DISTINCT l.product_id) FROM current_orders o JOIN unique_lines l USING (order_id) GROUP BY o.order_id"
        ).fetchall()
    ]
    expected, n = _frequent_sets_brute_force(baskets, 0.002)
    got = {tuple(r.items): (r.baskets, r.size, r.support) for r in jobs.frequent_product_sets(spark, base).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    for items, (count, size, support) in got.items():
        assert size == len(items) and support == pytest.approx(count / n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_identity_groups_equal_union_find(spark, data_root, dataset):
    base = f"{data_root}/{dataset}"
    con = duck_connection(base)
    edges = con.execute(
        CURRENT_ORDERS
        + """SELECT customer_id, 'c:' || contact_id FROM individual
             UNION ALL SELECT customer_id, 'c:' || contact_id FROM store_contact
             UNION ALL SELECT customer_id, 'c:' || contact_id FROM current_orders
             UNION ALL SELECT customer_id, 'a:' || account_number FROM current_orders"""
    ).fetchall()
    nodes = [
        r[0]
        for r in con.execute(
            "SELECT customer_id FROM order_header UNION SELECT customer_id FROM individual UNION SELECT customer_id FROM store_contact"
        ).fetchall()
    ]
    edges = [(n, t) for n, t in edges if n is not None and t is not None]
    expected = _union_find(nodes, edges)
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.customer_identity_groups(spark, base).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    sizes: dict[int, int] = {}
    for g in expected.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert all(size == sizes[g] for g, size in got.values())


def _orders_frame(spark, rows):
    header = [
        dict(order_id=i, revision_number=1, order_ts=ts, due_ts=ts, status=5, customer_id=1, contact_id=1,
             territory_id=terr, total_due=None if total is None else Decimal(str(total)), modified_ts=ts)
        for i, (ts, terr, total) in enumerate(rows, start=1)
    ]
    full = [tuple(h.get(f.name) for f in ORDER_HEADER.fields) for h in header]
    return spark.createDataFrame(full, ORDER_HEADER)


def test_demand_forecast_extends_a_linear_series(spark):
    # Made up for the test: units of product 5 grow by 2 a month, 10 in the first month.
    months = [dt.datetime(2024, 7, 1) + dt.timedelta(days=31 * k) for k in range(12)]
    orders = _orders_frame(spark, [(m.replace(day=3), 1, 100) for m in months])
    lines = spark.createDataFrame(
        [tuple({"detail_id": i, "order_id": i, "order_qty": 10 + 2 * (i - 1), "product_id": 5,
                "special_offer_id": 1, "unit_price_discount": Decimal("0"), "modified_ts": months[0]}.get(f.name)
               for f in ORDER_DETAIL.fields) for i in range(1, 13)],
        ORDER_DETAIL,
    )
    got = {r.forecast_month: r.forecast_units for r in forecasting.demand_forecast(orders, lines).collect()}
    assert got == pytest.approx({"2025-07": 34.0, "2025-08": 36.0, "2025-09": 38.0})


def test_demand_forecast_follows_the_season_and_ends_for_products_no_longer_sold(spark):
    # Made up for the test: four years in which product 5 sells 100 units a month and 300
    # each December; product 6 sells in the first year only.
    months = [dt.datetime(2021 + k // 12, k % 12 + 1, 5) for k in range(47)]
    orders = _orders_frame(spark, [(m, 1, 100) for m in months])

    def line(i: int, order: int, product: int, units: int) -> tuple:
        values = {"detail_id": i, "order_id": order, "order_qty": units, "product_id": product, "special_offer_id": 1,
                  "unit_price_discount": Decimal("0"), "modified_ts": months[0]}
        return tuple(values.get(f.name) for f in ORDER_DETAIL.fields)

    sold = [line(i, i + 1, 5, 300 if m.month == 12 else 100) for i, m in enumerate(months)]
    sold += [line(100 + i, i + 1, 6, 1) for i in range(6)]
    got = forecasting.demand_forecast(orders, spark.createDataFrame(sold, ORDER_DETAIL)).collect()
    units = {(r.product_id, r.forecast_month): r.forecast_units for r in got}
    assert units[5, "2024-12"] == pytest.approx(300, rel=0.1)
    assert units[5, "2025-01"] == pytest.approx(100, rel=0.1)
    assert [units[6, m] for m in ("2024-12", "2025-01", "2025-02")] == [0, 0, 0]


def test_groups_of_missing_totals_stay(spark):
    # Made up for the test: all totals of February are missing.
    orders = _orders_frame(spark, [(dt.datetime(2024, 1, 5), 1, 100), (dt.datetime(2024, 2, 5), 1, None)])
    assert [r.order_month for r in receivables.dso_by_month(orders).collect()] == ["2024-01", "2024-02"]
    assert [(r.order_month, r.amount) for r in revenue.channel_mix_share(orders).collect()] == [("2024-01", 100.0), ("2024-02", None)]


def test_revenue_anomaly_flags_a_spike(spark):
    # Made up for the test: flat revenue of 1000 a month with one month at 9000.
    rows = []
    for k in range(36):
        month = dt.datetime(2022 + k // 12, k % 12 + 1, 10)
        rows.append((month, 1, 9000 if k == 20 else 1000))
    territory = spark.createDataFrame([(1, "North", "US", "NA", dt.datetime(2020, 1, 1))], TERRITORY)
    got = forecasting.revenue_anomaly_months(_orders_frame(spark, rows), territory).collect()
    flagged = [r.order_month for r in got if r.is_anomaly]
    assert flagged == ["2023-09"]
    spike = next(r for r in got if r.is_anomaly)
    assert (spike.trend, spike.seasonal_index, spike.residual) == (1000.0, 1.0, 8000.0)
