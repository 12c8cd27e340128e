"""Streaming jobs over the feeds of order headers and payments."""

from tallyspark.streaming.alerts import read_unpaid_alerts, start_unpaid_orders_stream
from tallyspark.streaming.sales import read_monthly_sales, start_monthly_sales_stream

__all__ = [
    "read_monthly_sales",
    "read_unpaid_alerts",
    "start_monthly_sales_stream",
    "start_unpaid_orders_stream",
]
