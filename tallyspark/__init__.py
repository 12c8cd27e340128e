"""tallyspark: financial analytics of sales, cost, stock and partner extracts on Spark."""

from tallyspark.session import build_session

__all__ = ["build_session"]
