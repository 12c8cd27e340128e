"""Visits to the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visit_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into visits, with length, events and value bought.

    A visit ends before a pause of ``pause_minutes`` or more. Events of one user within one
    clock interval of that length always share a visit, so they are summed first; what is
    then put in order is at most one row per user and interval, however busy a user is.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros(F.col("ts").cast("timestamp"))
    bought = F.col("event_type") == "purchase"
    intervals = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .distinct()
        .groupBy("user_id", F.floor(at / pause).alias("_interval"))
        .agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.min(at).alias("_from"), F.max(at).alias("_to"),
            F.count(F.lit(1)).alias("_events"), F.count_if(bought).alias("_purchases"), F.sum(F.when(bought, F.col("value"))).alias("_value"),
        )
    )
    by_time = Window.partitionBy("user_id").orderBy("_interval")
    starts = F.coalesce(F.col("_from") - F.lag("_to").over(by_time) >= pause, F.lit(True))
    return (
        intervals.withColumn("_starts", starts.cast("int"))
        .withColumn("_visit", F.sum("_starts").over(by_time))
        .groupBy("user_id", "_visit")
        .agg(
            F.min("_first").alias("visit_start"), F.max("_last").alias("visit_end"), F.sum("_events").alias("events"),
            F.sum("_purchases").alias("purchases"), F.coalesce(F.sum("_value"), F.lit(0.0)).alias("purchase_value"),
        )
        .drop("_visit")
    )
