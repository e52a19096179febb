"""Jobs over raw log lines: parsing, validation and ingestion, quarantine,
pseudonyms, the baseline scorer, the stub-style file cap and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions import baseline_score
from chatterlens.operators import compaction, lines, parse
from chatterlens.plans import inputs
from chatterlens.session import scratch_path
from chatterlens.sources import tables

MESSAGES_SCHEMA = (
    "file_name string, line_no bigint, ts timestamp_ntz, channel string, user string, "
    "message string, sentiment double"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string"


def parse_chat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with date, time, channel, pseudonymised user, text and baseline
    sentiment; nothing validated."""
    return inputs.messages(spark, tables_dir)


def parse_chat_lines_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``parse_chat_lines`` but the message is only its first word."""
    return inputs.messages(spark, tables_dir, first_word_only=True)


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.validate_chat_lines(tables.chat_log_lines(spark, tables_dir))


def write_ingest(classified: DataFrame, out_dir: str) -> None:
    """Write valid rows and invalid lines to ``out_dir``, each to a folder of its
    own, in one pass over the lines.

    A row fills the columns of its kind only; see ``read_messages`` and
    ``read_quarantine``."""
    valid = F.col("is_valid")
    own = [F.when(valid, F.col(c)).alias(c) for c in parse.MESSAGE_COLUMNS[2:]]
    rows = classified.select("file_name", "line_no", *own, F.when(~valid, F.col("value")).alias("value"), F.when(valid, "messages").otherwise("quarantine").alias("kind"))
    rows.write.mode("errorifexists").partitionBy("kind").parquet(out_dir)


def _read_kind(spark: SparkSession, out_dir: str, kind: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, kind string").parquet(out_dir).where(F.col("kind") == kind).drop("kind")


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages table that ``write_ingest`` wrote; empty if no line was valid."""
    return _read_kind(spark, out_dir, "messages", MESSAGES_SCHEMA)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid lines that ``write_ingest`` wrote, for review."""
    return _read_kind(spark, out_dir, "quarantine", QUARANTINE_SCHEMA)


def ingest_chat_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every line, write the typed messages table and the quarantine
    table, and return the messages table as written."""
    out_dir = scratch_path(spark, "ingest")
    write_ingest(classify_lines(spark, tables_dir), out_dir)
    return read_messages(spark, out_dir)


def quarantined_chat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines that are not well-formed log lines, for review."""
    return parse.quarantined_lines(classify_lines(spark, tables_dir))


def read_first_log_files(spark: SparkSession, tables_dir: str, max_files: int = 25) -> DataFrame:
    """All lines (blank ones too, first CR removed) of the first ``max_files``
    file names by code point."""
    capped = lines.first_files(tables.chat_log_lines(spark, tables_dir), max_files)
    return lines.clean_lines(capped).select("file_name", "line_no", "value")


def pseudonymize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct user name of the logs with its SHA-224 pseudonym."""
    return parse.user_names(tables.chat_log_lines(spark, tables_dir))


def baseline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline score of each distinct message text."""
    texts = inputs.messages(spark, tables_dir).select("message").where(F.col("message").isNotNull())
    return texts.distinct().select("message", baseline_score(F.col("message")).alias("sentiment"))


def compact_channel_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily files of each channel into one ordered channel log,
    write it as text per channel, and return ``channel, seq, value``."""
    lines = tables.chat_log_lines(spark, tables_dir)
    return compaction.compact_channel_logs(lines, scratch_path(spark, "channel-logs"))
