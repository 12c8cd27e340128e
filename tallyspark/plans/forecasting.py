"""Demand forecasting and revenue anomaly detection.

Both work on series already aggregated to one row per product or country and
month, so the per-series windows and regressions see at most one row per
month of the span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyspark.functions import as_double, month_label
from tallyspark.operators.cleaning import latest_orders, not_cancelled
from tallyspark.operators.lineage import cut_lineage
from tallyspark.operators.periods import month_index
from tallyspark.plans.common import order_lines


def demand_forecast(
    order_header: DataFrame, order_detail: DataFrame, horizon_months: int = 3, idle_months: int = 12
) -> DataFrame:
    """Forecast monthly units per product for the months after the last order.

    The whole history counts. The share of each calendar month in a year's units,
    over all products, is the season. A product's units, freed from the season, are
    fitted by a least-squares line from its first sale to the last month, with 0 for months
    without sales; the line is extended and the season put back. Forecasts
    are never negative, and a product without sales in the last ``idle_months`` gets 0.
    """
    rows = order_lines(
        not_cancelled(latest_orders(order_header)), order_detail, ["order_ts"], ["product_id", "order_qty"], orders_are_current=True
    )
    monthly = cut_lineage(rows.groupBy("product_id", month_index("order_ts").alias("month")).agg(F.sum("order_qty").cast("double").alias("units")))
    # One row per month of the history: its total against the mean of the year around it.
    near = Window.orderBy("month").rangeBetween(-6, 6)
    totals = monthly.groupBy("month").agg(F.sum("units").alias("total")).withColumn("usual", _centred_year(near))
    season = totals.groupBy((F.col("month") % 12).alias("calendar")).agg(F.avg(F.try_divide("total", "usual")).alias("factor"))
    season = season.select("calendar", F.when(F.col("factor") > 0, F.col("factor")).otherwise(1.0).alias("factor"))
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        last = 0
    first = F.min("month").over(Window.partitionBy("product_id"))
    freed = monthly.join(season, F.col("month") % 12 == F.col("calendar")).select(
        "product_id", "month", (F.col("month") - first + 1).alias("t"), (F.col("units") / F.col("factor")).alias("y")
    )
    fit = freed.groupBy("product_id").agg(
        (F.lit(last) - F.min("month") + 1).cast("double").alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("month").alias("latest"),
        F.count(F.lit(1)).cast("int").alias("months_with_sales"),
    )
    n = F.col("n")
    sx, sxx = n * (n + 1) / 2, n * (n + 1) * (2 * n + 1) / 6
    slope = F.coalesce(F.try_divide(n * F.col("sty") - sx * F.col("sy"), n * sxx - sx * sx), F.lit(0.0))
    fitted = fit.withColumn("slope", slope).withColumn("level", (F.col("sy") - F.col("slope") * sx) / n)
    ahead = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon_months)))).withColumn("month", F.lit(last) + F.col("step"))
    line = (F.col("level") + F.col("slope") * (n + F.col("step"))) * F.coalesce("factor", F.lit(1.0))
    month_start = F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"), F.lit(1))
    return (
        ahead.join(season, F.col("month") % 12 == F.col("calendar"), "left")
        .select(
            "product_id",
            F.date_format(month_start, "yyyy-MM").alias("forecast_month"),
            F.when(F.col("latest") > last - idle_months, F.greatest(line, F.lit(0.0))).otherwise(0.0).alias("forecast_units"),
            F.col("slope").alias("trend_per_month"),
            "months_with_sales",
        )
        .orderBy("product_id", "forecast_month")
    )


def _centred_year(near: WindowSpec) -> Column:
    """Mean of the thirteen months around each, the outer two at half weight;
    null near the ends of the history, where a year isn't complete."""
    months = F.collect_list(F.struct("month", "total")).over(near)
    weighted = F.aggregate(
        months, F.lit(0.0), lambda done, m: done + m["total"] * F.when(F.abs(m["month"] - F.col("month")) == 6, 0.5).otherwise(1.0)
    )
    return F.when(F.size(months) == 13, weighted / 12)


def revenue_anomaly_months(order_header: DataFrame, territory: DataFrame, z_threshold: float = 2.5) -> DataFrame:
    """Flag country-months whose order totals depart from trend and season.

    trend: mean of the country's other monthly totals within six months either
    side (calendar distance, so gaps shrink the window); seasonal index: the
    country's mean ratio of total to trend for that calendar month in other
    years; expected = trend x seasonal index. A month has no part in its own
    expectation, so it can't hide its own departure. It is flagged when its
    residual is more than ``z_threshold`` standard deviations of the country's
    residuals.
    """
    orders = latest_orders(order_header)
    per_territory = orders.groupBy("territory_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start")).agg(
        F.sum("total_due").alias("_t")
    )
    monthly = (
        per_territory.join(territory.select("territory_id", "country_code"), "territory_id", "left")
        .groupBy("country_code", "month_start")
        .agg(as_double(F.sum("_t")).alias("revenue"))
        .withColumn("_mi", month_index("month_start"))
    )
    by_country = Window.partitionBy("country_code")
    months = by_country.orderBy("_mi")
    sides = [months.rangeBetween(-6, -1), months.rangeBetween(1, 6)]
    near_total = sum(F.coalesce(F.sum("revenue").over(w), F.lit(0.0)) for w in sides)
    near_months = sum(F.count("revenue").over(w) for w in sides)
    with_trend = monthly.withColumn("trend", F.try_divide(near_total, near_months)).withColumn(
        "_ratio", F.try_divide(F.col("revenue"), F.col("trend"))
    )
    same_month = Window.partitionBy("country_code", F.month("month_start"))
    other_ratios = F.sum("_ratio").over(same_month) - F.coalesce("_ratio", F.lit(0.0))
    other_years = F.count("_ratio").over(same_month) - F.col("_ratio").isNotNull().cast("int")
    with_season = with_trend.withColumn("seasonal_index", F.try_divide(other_ratios, other_years))
    expected = F.col("trend") * F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    resid = with_season.withColumn("expected", expected).withColumn("residual", F.col("revenue") - F.col("expected"))
    scored = resid.withColumn("_sd", F.stddev_samp("residual").over(by_country)).withColumn(
        "z_score", F.try_divide(F.col("residual"), F.col("_sd"))
    )
    return scored.select(
        "country_code",
        month_label(F.col("month_start")).alias("order_month"),
        "revenue",
        "trend",
        "seasonal_index",
        "expected",
        "residual",
        "z_score",
        F.coalesce(F.abs(F.col("z_score")) > F.lit(z_threshold), F.lit(False)).alias("is_anomaly"),
    ).orderBy("country_code", "order_month")
