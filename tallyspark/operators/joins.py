"""Joins Spark has no single operator for: valid-time, as-of and array links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def effective_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    fact_ts: str,
    history_key: str = "product_id",
    start: str = "start_ts",
    end: str = "end_ts",
    how: str = "left",
) -> DataFrame:
    """Join each fact to every history row valid at its timestamp.

    A history row applies when keys are equal and ``start <= ts <= end``, both
    ends inclusive and a NULL end open. Overlapping rows all match, so a fact
    repeats once per applying row; with ``how="left"`` a fact with none keeps
    NULL history columns. The key equality stays a top-level conjunct, so Spark
    plans a hash join on the key with the range as a residual filter: broadcast
    while the history is under the broadcast threshold, sort-merge (with
    adaptive skew splitting of hot keys) beyond it. Intervals are never
    expanded into days.
    """
    f = facts.alias("_f")
    h = history.alias("_h")
    ts = F.col(f"_f.{fact_ts}")
    cond = (
        (F.col(f"_f.{fact_key}") == F.col(f"_h.{history_key}"))
        & (ts >= F.col(f"_h.{start}"))
        & (F.col(f"_h.{end}").isNull() | (ts <= F.col(f"_h.{end}")))
    )
    return f.join(h, cond, how)


def with_next_start(history: DataFrame, key: str = "product_id", start: str = "start_ts") -> DataFrame:
    """Add ``_next_start``: the start of the key's following history row.

    The window is partitioned by key over the history only, a handful of rows
    per key.
    """
    w = Window.partitionBy(key).orderBy(start)
    return history.withColumn("_next_start", F.lead(start).over(w))


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key: str,
    fact_ts: str,
    history_key: str = "product_id",
    start: str = "start_ts",
    how: str = "left",
) -> DataFrame:
    """Join each fact to the history row with the latest ``start <= ts``.

    End dates are ignored: each history row is read as valid from its start
    until the next row's start, which turns the as-of lookup into an equi-join
    with a half-open range and at most one match per fact.
    """
    spans = with_next_start(history, history_key, start).alias("_h")
    f = facts.alias("_f")
    ts = F.col(f"_f.{fact_ts}")
    cond = (
        (F.col(f"_f.{fact_key}") == F.col(f"_h.{history_key}"))
        & (ts >= F.col(f"_h.{start}"))
        & (F.col("_h._next_start").isNull() | (ts < F.col("_h._next_start")))
    )
    return f.join(spans, cond, how)


def asof_join_by_month(
    facts: DataFrame, history: DataFrame, fact_key: str, fact_ts: str, history_key: str, start: str, value: str
) -> DataFrame:
    """Add ``value`` of the history row with the latest ``start <= ts``, however old.

    For histories with many rows per key, such as daily rates: each row is listed
    under every month it holds in and facts look up their own month, so a fact meets
    some thirty rows instead of the key's whole history. A key's newest row, which has
    no end, is joined by itself.
    """
    spans = with_next_start(history.select(history_key, start, value), history_key, start)
    months = F.sequence(F.trunc(start, "month"), F.trunc("_next_start", "month"), F.expr("interval 1 month"))
    ended = spans.where(F.col("_next_start").isNotNull()).withColumn("_month", F.explode(months)).alias("_e")
    newest = spans.where(F.col("_next_start").isNull()).alias("_n")
    f = facts.alias("_f")
    ts, key = F.col(f"_f.{fact_ts}"), F.col(f"_f.{fact_key}")
    in_span = (ts >= F.col(f"_e.{start}")) & (ts < F.col("_e._next_start"))
    return (
        f.join(ended, (key == F.col(f"_e.{history_key}")) & (F.trunc(ts, "month") == F.col("_e._month")) & in_span, "left")
        .join(newest, (key == F.col(f"_n.{history_key}")) & (ts >= F.col(f"_n.{start}")), "left")
        .select("_f.*", F.coalesce(f"_e.{value}", f"_n.{value}").alias(value))
    )


def explode_links(df: DataFrame, array_col: str, element_name: str, *keep: str) -> DataFrame:
    """One row per element of an array column; repeated elements repeat.

    NULL or empty arrays give no rows.
    """
    return df.select(*keep, F.explode(array_col).alias(element_name))


def vendor_contact_pairs(vendor: DataFrame) -> DataFrame:
    """(vendor_id, contact_id) per element of ``vendor.contact_ids``."""
    return explode_links(vendor, "contact_ids", "contact_id", "vendor_id")


def offer_products(special_offer: DataFrame) -> DataFrame:
    """(offer_id, product_id) per element of ``special_offer.product_ids``."""
    return explode_links(special_offer, "product_ids", "product_id", "offer_id")
