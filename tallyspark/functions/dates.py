"""Period labels and day arithmetic on zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts: ColumnOrName) -> Column:
    """Calendar month as a sortable ``yyyy-MM`` string."""
    return F.date_format(_col(ts), "yyyy-MM")


def quarter_label(ts: ColumnOrName) -> Column:
    """Calendar quarter as ``yyyy-Qn``, e.g. ``2023-Q3``."""
    return F.date_format(_col(ts), "yyyy-'Q'Q")


def year_of(ts: ColumnOrName) -> Column:
    return F.year(_col(ts))


def days_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole days between the calendar dates of two timestamps."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))
