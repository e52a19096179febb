"""Declared schemas and readers for the chat-log archive tables (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHAT_LOG_LINES = "file_name string, line_no bigint, value string"
LOG_FILE_ARRIVALS = "file_name string, collector string, arrived_at timestamp_ntz"
CHANNEL_METADATA = (
    "channel string, watch_time_minutes string, stream_time_minutes string, "
    "peak_viewers string, average_viewers string, followers string, "
    "followers_gained string, partnered string, mature string, language string, "
    "snapshot_date date"
)
EMOTE_LISTS = "channel string, emotelist string, fetched_at timestamp_ntz"

#: Scans of fewer splits than this are spread over all cores.
NARROW_SPLITS = 8

SCHEMAS = {
    "chat_log_lines": CHAT_LOG_LINES,
    "log_file_arrivals": LOG_FILE_ARRIVALS,
    "channel_metadata": CHANNEL_METADATA,
    "emote_lists": EMOTE_LISTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one archive table with its declared schema, so a drifted file fails
    loudly instead of silently changing types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan of a few splits (one Parquet row group, say), so parsing
    is not left to a handful of tasks.  Only scans of fewer than NARROW_SPLITS
    are shuffled, about a gigabyte, however many cores the cluster has."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, NARROW_SPLITS):
        return df
    return df.repartition(cores)


def chat_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_narrow_scan(read_table(spark, tables_dir, "chat_log_lines"))


def log_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_file_arrivals")


def channel_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_metadata")


def emote_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emote_lists")
