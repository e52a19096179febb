"""Jobs over the delivery log of the landing pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import arrivals
from chatterlens.sources import tables


def log_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per relay: deliveries, redeliveries, late files and median delay."""
    return arrivals.arrival_delays(tables.log_file_arrivals(spark, tables_dir))
