"""Column expressions shared by the plans: period labels, money and ratios.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from tallyspark.functions.dates import (
    days_between,
    month_label,
    quarter_label,
    year_of,
)
from tallyspark.functions.money import (
    as_double,
    line_amount,
    net_amount,
    net_unit_price,
    percent,
    ratio,
    round_whole,
)
from tallyspark.functions.sketches import approx_distinct

__all__ = [
    "approx_distinct",
    "as_double",
    "days_between",
    "line_amount",
    "month_label",
    "net_amount",
    "net_unit_price",
    "percent",
    "quarter_label",
    "ratio",
    "round_whole",
    "year_of",
]
