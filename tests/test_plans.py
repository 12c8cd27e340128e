"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from tallyspark import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_cogs", "lines_with_cost_at_purchase", "lines_below_cost", "gross_margin_monthly"])
def test_cost_joins_are_keyed_not_nested_loops(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "lines_below_cost",
        "offer_performance",
        "discontinued_product_sales",
        "price_realization_monthly",
        "revenue_bridge_quarterly",
        "revenue_rollup_cube",
        "budget_variance",
        "category_growth_yoy",
        "category_year_pivot",
        "gross_margin_monthly",
        "product_profitability",
        "top_products_by_category",
    ],
)
def test_repeated_lines_are_found_without_hash_tables(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "REPARTITION_BY_COL" in plan and "detail_id" in plan
    assert not re.search(r"Aggregate\(keys=\[[^\]]*detail_id", plan)


@pytest.mark.parametrize(
    "name", ["monthly_revenue", "category_revenue", "monthly_cogs", "customer_type_summary", "dso_by_month", "basket_pair_counts"]
)
def test_no_python_in_the_plan(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_stays_above_the_revision_reduction(spark, data_root):
    plan = plan_text(jobs.days_sales_outstanding(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" not in plan
    assert (
        "ReadSchema: struct<order_id:bigint,revision_number:int,order_ts:timestamp_ntz,due_ts:timestamp_ntz,"
        "credit_card_id:bigint,total_due:decimal(19,4),modified_ts:timestamp_ntz>" in plan
    )


def test_scan_reads_only_used_columns(spark, data_root):
    plan = plan_text(jobs.monthly_revenue(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint,revision_number:int,order_ts:timestamp_ntz,total_due:decimal(19,4),modified_ts:timestamp_ntz>" in plan
