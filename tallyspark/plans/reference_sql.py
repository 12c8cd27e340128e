"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each ``sql/<analysis>.sql`` file is written directly from the analysis'
definition, independently of the Spark plan, and is used by the tests as an
oracle. The files may name two prepared relations, ``current_orders`` (the
latest revision of each order) and ``unique_lines`` (order lines with repeated
deliveries once); ``reference_sql`` prepends their definitions so the result
runs against the raw tables alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

PREPARED_RELATIONS = """WITH current_orders AS (
  SELECT * EXCLUDE (revision_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision_number DESC, modified_ts DESC) AS revision_rank
    FROM order_header)
  WHERE revision_rank = 1),
unique_lines AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY modified_ts) AS copy_rank FROM order_detail)
  WHERE copy_rank = 1)
"""


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for analysis ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"{PREPARED_RELATIONS}SELECT * FROM (\n{body}\n)"
