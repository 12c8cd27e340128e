"""Operators on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators.cleaning import latest_orders, unique_lines
from tallyspark.operators.graph import connected_components
from tallyspark.operators.joins import asof_join, asof_join_by_month, effective_join
from tallyspark.operators.periods import growth_against_previous
from tallyspark.operators.ranking import global_positions


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_latest_orders_keeps_top_revision_once(spark):
    rows = [
        (1, 1, ts("2024-01-01"), Decimal("10.0000")),
        (1, 2, ts("2024-02-01"), Decimal("12.0000")),
        (1, 2, ts("2024-02-01"), Decimal("12.0000")),
        (2, 1, ts("2024-01-05"), None),
        (2, 1, ts("2024-01-05"), None),
        (3, 1, ts("2024-03-01"), Decimal("5.0000")),
    ]
    df = spark.createDataFrame(rows, "order_id long, revision_number int, modified_ts timestamp_ntz, total_due decimal(19,4)")
    got = sorted((r.order_id, r.revision_number, r.total_due) for r in latest_orders(df).collect())
    assert got == [(1, 2, Decimal("12.0000")), (2, 1, None), (3, 1, Decimal("5.0000"))]


def test_unique_lines_counts_repeats_once(spark):
    rows = [(10, 1, 2), (10, 1, 2), (11, 1, 3), (12, 2, 1), (12, 2, 1), (12, 2, 1)]
    df = spark.createDataFrame(rows, "detail_id long, order_id long, order_qty int")
    for by_order in (True, False):
        got = sorted(tuple(r) for r in unique_lines(df, by_order).collect())
        assert got == [(10, 1, 2), (11, 1, 3), (12, 2, 1)]


def _history(spark):
    rows = [
        (7, ts("2024-01-01"), ts("2024-01-31"), Decimal("1.0000")),
        (7, ts("2024-01-31"), ts("2024-02-29 23:59:59"), Decimal("2.0000")),
        (7, ts("2024-04-01"), None, Decimal("3.0000")),
        (8, ts("2024-01-01"), None, Decimal("9.0000")),
    ]
    return spark.createDataFrame(rows, "product_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, standard_cost decimal(19,4)")


def test_effective_join_inclusive_overlap_gap_and_open_end(spark):
    facts = spark.createDataFrame(
        [
            (1, 7, ts("2024-01-31 00:00:00")),  # on both the end of one row and the start of the next
            (2, 7, ts("2024-01-31 10:00:00")),  # after the midnight end: only the second row
            (3, 7, ts("2024-03-15 00:00:00")),  # in the gap: no cost
            (4, 7, ts("2030-01-01 00:00:00")),  # open end
            (5, 9, ts("2024-01-01 00:00:00")),  # unknown product
            (6, None, ts("2024-01-01 00:00:00")),  # no product at all
        ],
        "line long, product_id long, order_ts timestamp_ntz",
    )
    j = effective_join(facts, _history(spark), "product_id", "order_ts")
    got = sorted((r[0], r[1]) for r in j.select(F.col("_f.line"), F.col("_h.standard_cost")).collect())
    assert got == [
        (1, Decimal("1.0000")),
        (1, Decimal("2.0000")),
        (2, Decimal("2.0000")),
        (3, None),
        (4, Decimal("3.0000")),
        (5, None),
        (6, None),
    ]


def test_asof_join_takes_latest_start_and_ignores_end(spark):
    facts = spark.createDataFrame(
        [(1, 7, ts("2023-12-31")), (2, 7, ts("2024-01-31")), (3, 7, ts("2024-03-15")), (4, 7, ts("2024-05-01"))],
        "line long, product_id long, order_ts timestamp_ntz",
    )
    j = asof_join(facts, _history(spark).drop("end_ts"), "product_id", "order_ts")
    got = sorted((r[0], r[1]) for r in j.select(F.col("_f.line"), F.col("_h.standard_cost")).collect())
    assert got == [(1, None), (2, Decimal("2.0000")), (3, Decimal("2.0000")), (4, Decimal("3.0000"))]


def test_growth_keeps_rows_after_null_and_skips_first(spark):
    totals = spark.createDataFrame(
        [("2024-01", 100.0), ("2024-02", None), ("2024-04", 50.0), ("2024-05", 0.0), ("2024-06", 10.0)],
        "m string, v double",
    )
    got = {r.m: (r.prev, r.g) for r in growth_against_previous(totals, "m", "v", "prev", "g").collect()}
    assert set(got) == {"2024-02", "2024-04", "2024-05", "2024-06"}
    assert got["2024-04"] == (None, None)
    assert got["2024-05"] == (50.0, -100.0)
    assert got["2024-06"] == (0.0, None)


def test_global_positions_match_sorted_order(spark):
    values = [(i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(values, "id long, v long")
    got = global_positions(df, [F.col("v").desc(), F.col("id")], "pos", "n", partitions=7).collect()
    expected = sorted(values, key=lambda r: (-r[1], r[0]))
    assert {r.id: r.pos for r in got} == {row[0]: i + 1 for i, row in enumerate(expected)}
    assert {r.n for r in got} == {200}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for node, token in edges:
        parent.setdefault(node, node)
        if token in by_token:
            a, b = find(node), find(by_token[token])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_token[token] = node
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_match_union_find(spark):
    # A chain linked by alternating tokens, a hot token shared by many nodes, and singletons.
    edges = [(i, f"t{i // 2}") for i in range(1, 20)] + [(i, "hot") for i in range(100, 160)] + [(19, "hot")]
    nodes = list(range(1, 20)) + list(range(100, 160)) + [500, 501]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, token string"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_connected_components_follow_long_chains(spark):
    # Two chains with the smallest id at one end: moving labels one link per round
    # would take hundreds of rounds.
    forward = [(i, f"f{i}") for i in range(400)] + [(i + 1, f"f{i}") for i in range(399)]
    backward = [(1000 + i, f"b{i}") for i in range(300)] + [(1000 + i + 1, f"b{i}") for i in range(299)]
    edges = forward + backward
    nodes = sorted({n for n, _ in edges})
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "node long, token string"),
    )
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, edges)


def test_asof_join_by_month_equals_the_plain_asof_join(spark):
    """Rates with gaps of months, a fact at a rate's own time, one before any rate, and no key."""
    rates = spark.sql(
        "select * from values ('A', timestamp_ntz'2024-01-31 00:00:00', 1), ('A', timestamp_ntz'2024-02-01 00:00:00', 2), "
        "('A', timestamp_ntz'2024-06-15 12:00:00', 3), ('B', timestamp_ntz'2024-03-01 00:00:00', 4) as t(code, start_ts, rate)"
    )
    facts = spark.sql(
        "select code, ts from values ('A'), ('B'), ('C'), (null) as c(code) "
        "lateral view explode(sequence(timestamp_ntz'2024-01-30 00:00:00', timestamp_ntz'2024-08-01 00:00:00', interval 12 hours)) as ts"
    )
    plain = asof_join(facts, rates, "code", "ts", history_key="code").selectExpr("_f.code", "_f.ts", "_h.rate")
    by_month = asof_join_by_month(facts, rates, "code", "ts", "code", "start_ts", "rate")
    assert by_month.count() == facts.count()
    assert sorted(map(str, by_month.collect())) == sorted(map(str, plain.collect()))
