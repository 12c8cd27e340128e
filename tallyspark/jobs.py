"""Runnable jobs: each takes a session and the folder holding the raw
extracts (``<base_dir>/<table>.parquet``) and returns the result DataFrame.

Jobs that write tables take an optional output folder; by default they write
under ``<spark.sql.warehouse.dir>/tallyspark/<job>``, the session's shared
table location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import (
    audits,
    baskets,
    costs,
    customers,
    extracts,
    forecasting,
    growth,
    history,
    ingest,
    lots,
    margins,
    products,
    purchasing,
    reach,
    receivables,
    revenue,
    settlements,
    targets,
    visits,
)
from tallyspark.sources.tables import Tables, table_path
from tallyspark.streaming import (
    read_monthly_sales,
    read_unpaid_alerts,
    start_monthly_sales_stream,
    start_unpaid_orders_stream,
)


def output_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of a writing job, under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/tallyspark/{job}"


# Revenue and growth


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_revenue(Tables(spark, base_dir).order_header)


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.category_revenue(t.order_header, t.order_detail, t.product, t.product_subcategory)


def channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.channel_sales(Tables(spark, base_dir).order_header)


def country_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.country_revenue(t.order_header, t.territory)


def line_revenue_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.line_revenue_monthly(t.order_header, t.order_detail)


def price_realization_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.price_realization_monthly(t.order_header, t.order_detail, t.product, t.product_subcategory)


def average_order_value_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.average_order_value_monthly(Tables(spark, base_dir).order_header)


def channel_mix_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.channel_mix_share(Tables(spark, base_dir).order_header)


def revenue_rolling_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_rolling_12m(Tables(spark, base_dir).order_header)


def revenue_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_ytd(Tables(spark, base_dir).order_header)


def revenue_rollup_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.revenue_rollup_cube(t.order_header, t.order_detail, t.product, t.product_subcategory, t.territory)


def category_year_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.category_year_pivot(t.order_header, t.order_detail, t.product, t.product_subcategory)


def country_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.country_growth_yoy(t.order_header, t.territory)


def category_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.category_growth_yoy(t.order_header, t.order_detail, t.product, t.product_subcategory)


def top_products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.top_products_by_category(t.order_header, t.order_detail, t.product, t.product_subcategory)


def discontinued_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.discontinued_product_sales(t.order_header, t.order_detail, t.product)


def offer_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.offer_performance(t.order_header, t.order_detail, t.special_offer)


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(Tables(spark, base_dir).order_header)


def sales_growth_mom(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.sales_growth_mom(Tables(spark, base_dir).order_header)


def sales_growth_qoq(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.sales_growth_qoq(Tables(spark, base_dir).order_header)


def sales_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth.sales_growth_yoy(Tables(spark, base_dir).order_header)


# Costs and margins


def monthly_cogs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.monthly_cogs(t.order_header, t.order_detail, t.product, t.cost_history)


def lines_with_cost_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.lines_with_cost_at_purchase(t.order_header, t.order_detail, t.cost_history)


def category_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.category_margin(t.order_header, t.order_detail, t.cost_history, t.product, t.product_subcategory)


def country_margin_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.country_margin_yearly(t.order_header, t.order_detail, t.cost_history, t.territory)


def gmroi(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.gmroi(t.order_header, t.order_detail, t.cost_history, t.product, t.product_subcategory, t.stock_level)


def inventory_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.inventory_turnover(
        t.order_header, t.order_detail, t.cost_history, t.product, t.product_subcategory, t.stock_level
    )


def lines_with_asof_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.lines_with_asof_cost(t.order_header, t.order_detail, t.cost_history)


def gross_margin_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.gross_margin_monthly(t.order_header, t.order_detail, t.cost_history)


def product_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.product_profitability(t.order_header, t.order_detail, t.cost_history, t.product)


def lines_below_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return costs.lines_below_cost(t.order_header, t.order_detail, t.cost_history)


def cost_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return costs.cost_history_audit(Tables(spark, base_dir).cost_history)


def category_margin_header_based(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return margins.category_margin_header_based(t.order_header, t.order_detail, t.product, t.product_subcategory)


def order_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return margins.order_margin(t.order_header, t.order_detail, t.product)


# Products, offers and stock


def product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.product_dimension(t.product, t.product_subcategory)


def product_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_offers(Tables(spark, base_dir).special_offer)


def inventory_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.inventory_extract(Tables(spark, base_dir).stock_level)


def stock_above_safety_level(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.stock_above_safety_level(t.product, t.stock_level)


def low_stock_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.low_stock_share(t.product, t.stock_level)


def inventory_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.inventory_valuation(t.stock_level, t.product, t.product_subcategory)


def reorder_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.reorder_candidates(t.product, t.stock_level)


def stock_coverage_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.stock_coverage_days(t.product, t.stock_level, t.order_header, t.order_detail)


def discount_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return products.discount_rate(t.order_detail, t.special_offer)


# Customers


def individual_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.individual_coverage(t.order_header, t.individual)


def individual_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.individual_sales(t.order_header, t.individual)


def vendor_contact_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.vendor_contact_coverage(t.order_header, t.vendor)


def vendor_contact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.vendor_contact_sales(t.order_header, t.vendor)


def non_individual_vendor_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.non_individual_vendor_sales(t.order_header, t.individual, t.contact, t.vendor)


def vendor_account_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.vendor_account_sales(t.order_header, t.vendor)


def store_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.store_coverage(t.order_header, t.store_contact)


def store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.store_sales(t.order_header, t.store_contact)


def customer_join_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.customer_join_duplicates(t.order_header, t.individual, t.store_contact)


def orders_with_customer_type(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.orders_with_customer_type(t.order_header, t.individual, t.store_contact)


def customer_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.customer_type_summary(t.order_header, t.individual, t.store_contact)


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(Tables(spark, base_dir).order_header)


def customer_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_rfm_segments(Tables(spark, base_dir).order_header)


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(Tables(spark, base_dir).order_header)


def new_vs_returning_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.new_vs_returning_revenue(Tables(spark, base_dir).order_header)


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(Tables(spark, base_dir).order_header)


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.customer_identity_groups(t.order_header, t.individual, t.store_contact)


def salesperson_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.salesperson_performance(Tables(spark, base_dir).order_header)


def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.approx_distinct_customers_monthly(Tables(spark, base_dir).order_header)


def approx_product_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return customers.approx_product_reach(t.order_header, t.order_detail)


# Receivables and shipping


def days_sales_outstanding(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables.days_sales_outstanding(Tables(spark, base_dir).order_header)


def ar_aging_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables.ar_aging_buckets(Tables(spark, base_dir).order_header)


def dso_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables.dso_by_month(Tables(spark, base_dir).order_header)


def freight_tax_share(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return receivables.freight_tax_share(t.order_header, t.territory)


def shipping_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables.shipping_lead_time(Tables(spark, base_dir).order_header)


def late_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return receivables.late_shipments(Tables(spark, base_dir).order_header)


# Audits


def order_line_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audits.order_line_reconciliation(t.order_header, t.order_detail)


def orphan_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audits.orphan_line_audit(t.order_header, t.order_detail, t.product)


def header_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return audits.header_validation_report(t.order_header, t.territory)


def late_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.late_revision_report(Tables(spark, base_dir).order_header)


# Baskets, forecasting and anomalies


def basket_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return baskets.basket_pair_counts(t.order_header, t.order_detail)


def frequent_product_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return baskets.frequent_product_sets(t.order_header, t.order_detail)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forecasting.demand_forecast(t.order_header, t.order_detail)


def revenue_anomaly_months(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forecasting.revenue_anomaly_months(t.order_header, t.territory)


# Payments, returns and purchases


def receivables_ledger(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "receivables_ledger")
    t = Tables(spark, base_dir)
    return settlements.write_receivables_ledger(
        spark, t.order_header, t.order_settlement, f"{out}/ledger", f"{out}/quarantine"
    )


def cash_collection_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.cash_collection_curve(t.order_header, t.order_settlement)


def cash_receipts_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.cash_receipts_forecast(t.order_header, t.order_settlement)


def return_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.return_rate_by_product(t.order_header, t.order_detail, t.order_settlement, t.cost_history)


def payment_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.payment_time_curve(t.order_header, t.order_settlement)


def double_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.double_payments(t.order_header, t.order_settlement)


def unpaid_order_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consumes both tables as streams; a given ``out_dir`` goes on where its last run stopped."""
    out = out_dir or f"{output_dir(spark, 'unpaid_order_alerts')}/{uuid.uuid4().hex}"
    start_unpaid_orders_stream(
        spark, table_path(base_dir, "order_header"), table_path(base_dir, "order_settlement"), f"{out}/orders", f"{out}/progress"
    ).awaitTermination()
    return read_unpaid_alerts(spark, f"{out}/orders")


def fifo_cost_of_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lots.fifo_cost_of_sales(t.purchase_order, t.order_header, t.order_detail)


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.order_history(Tables(spark, base_dir).order_header)


def purchase_spend_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return purchasing.purchase_spend_by_vendor(t.purchase_order, t.vendor)


def purchase_price_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return purchasing.purchase_price_variance(t.purchase_order, t.cost_history)


def product_cost_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return purchasing.product_cost_drift(t.purchase_order, t.cost_history)


def return_reasons_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return settlements.return_reasons_by_category(t.order_settlement, t.order_detail, t.order_header, t.product, t.product_subcategory)


# Customers over time


def incremental_monthly_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consumes the headers as a stream; a given ``out_dir`` goes on where its last run stopped."""
    out = out_dir or f"{output_dir(spark, 'incremental_monthly_sales')}/{uuid.uuid4().hex}"
    start_monthly_sales_stream(spark, table_path(base_dir, "order_header"), f"{out}/changes", f"{out}/progress").awaitTermination()
    return read_monthly_sales(spark, f"{out}/changes")


def distinct_customers_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the customer sets of each month and territory to ``out_dir`` and counts from them."""
    out = out_dir or output_dir(spark, "distinct_customers_rollup")
    t = Tables(spark, base_dir)
    reach.write_customer_sets(t.order_header, f"{out}/customer_sets")
    return reach.distinct_customers_rollup(reach.read_customer_sets(spark, f"{out}/customer_sets"), t.territory)


def purchase_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return baskets.purchase_sequences(t.order_header, t.order_detail)


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.visit_sessions(Tables(spark, base_dir).events)


# Targets and comparisons


def budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return targets.budget_variance(t.order_header, t.order_detail, t.product, t.product_subcategory, t.cost_history, t.sales_target)


def quota_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return targets.quota_attainment(t.order_header, t.sales_target)


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return targets.month_close_restatement(Tables(spark, base_dir).order_header)


def revenue_bridge_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return targets.revenue_bridge_quarterly(t.order_header, t.order_detail, t.product, t.product_subcategory)


def currency_normalized_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue.currency_normalized_revenue(t.order_header, t.territory, t.currency_rate)


# Loading and extracts


def order_header_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "order_header_ingest")
    return ingest.ingest_order_headers(
        spark, table_path(base_dir, "order_header"), f"{out}/current_orders", f"{out}/quarantine"
    )


def order_detail_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "order_detail_ingest")
    t = Tables(spark, base_dir)
    return ingest.ingest_order_lines(
        spark, table_path(base_dir, "order_detail"), t.order_header, t.product, f"{out}/lines", f"{out}/quarantine"
    )


def reference_data_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.load_reference_data(spark, base_dir, out_dir or output_dir(spark, "reference_data_load"))


def dashboard_extract_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return extracts.refresh_dashboard_extracts(spark, base_dir, out_dir or output_dir(spark, "dashboard_extracts"))
