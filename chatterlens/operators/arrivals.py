"""Delivery health of the landing pipeline: how relays deliver log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_DATE = r"^[^-]*-(\d{4}-\d{2}-\d{2})"


def log_date(file_name) -> F.Column:
    """The log date in ``<channel>-<yyyy-mm-dd>-<segment>.txt``; NULL if absent
    or not a real day."""
    text = F.regexp_extract(file_name, LOG_DATE, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def arrival_delays(arrivals: DataFrame, late_days: int = 10) -> DataFrame:
    """Per relay: deliveries, first deliveries (the earliest delivery of a file
    name, ties by relay name), redeliveries, first deliveries arriving
    ``late_days`` or more days after the log date, and the median of those
    delays in days.  The first-delivery window groups the deliveries of one
    file name, a handful of rows."""
    first = Window.partitionBy("file_name").orderBy(F.asc("arrived_at"), F.asc("collector"))
    tagged = arrivals.select(
        "collector",
        (F.row_number().over(first) == 1).alias("is_first"),
        F.datediff(F.to_date("arrived_at"), log_date(F.col("file_name"))).alias("delay_days"),
    )
    first_delay = F.when(F.col("is_first"), F.col("delay_days"))
    agg = tagged.groupBy("collector").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("is_first"), 1)).alias("first_deliveries"),
        F.count(F.when(F.col("is_first") & (F.col("delay_days") >= late_days), 1)).alias("late_files"),
        F.percentile(first_delay, F.lit(0.5)).alias("median_delay_days"),
    )
    return agg.select(
        "collector",
        "deliveries",
        "first_deliveries",
        (F.col("deliveries") - F.col("first_deliveries")).alias("redeliveries"),
        "late_files",
        "median_delay_days",
    )
