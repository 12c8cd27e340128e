"""Money arithmetic.

Amounts stay decimal until the final projection so sums are exact and do not
depend on the order in which partitions are combined; ratios are computed on
doubles and return NULL instead of failing on a zero or NULL divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Widths chosen so that quantity x price x (1 - discount) keeps all eight
# decimal places without Spark reducing the scale of the product.
_QTY = "decimal(10,0)"
_AMOUNT = "decimal(24,4)"
_FRACTION = "decimal(6,4)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(qty: ColumnOrName = "order_qty", price: ColumnOrName = "unit_price") -> Column:
    """Gross line amount: quantity x unit price, exact decimal."""
    return (_col(qty).cast(_QTY) * _col(price)).cast(_AMOUNT)


def net_amount(
    qty: ColumnOrName = "order_qty",
    price: ColumnOrName = "unit_price",
    discount: ColumnOrName = "unit_price_discount",
) -> Column:
    """Net line amount: quantity x unit price x (1 - discount), exact decimal."""
    return line_amount(qty, price) * (F.lit(1) - _col(discount)).cast(_FRACTION)


def net_unit_price(
    price: ColumnOrName = "unit_price", discount: ColumnOrName = "unit_price_discount"
) -> Column:
    """Unit price after the line discount, exact decimal."""
    return _col(price) * (F.lit(1) - _col(discount)).cast(_FRACTION)


def round_whole(amount: ColumnOrName) -> Column:
    """Round to whole units, halves away from zero (decimal HALF_UP)."""
    return F.round(_col(amount), 0)


def as_double(amount: ColumnOrName) -> Column:
    return _col(amount).cast("double")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 x numerator / denominator as double; NULL on a 0 or NULL divisor."""
    return ratio(numerator, denominator) * F.lit(100.0)
