"""Does sentiment follow activity, repetition, audience or emote count?
Pearson correlations where each user or channel (or channel-lookup pair)
weighs one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import stats
from chatterlens.plans import channels, inputs


def corr_uniqueness_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pearson(inputs.user_stats(spark, tables_dir), "uniqueness", "avg_sentiment")


def corr_activity_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pearson(inputs.user_stats(spark, tables_dir), "total_messages", "avg_sentiment")


def corr_viewers_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pearson(channels.attach_metadata(spark, tables_dir), "average_viewers", "avg_sentiment")


def corr_watchtime_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pearson(channels.attach_metadata(spark, tables_dir), "watch_time", "avg_sentiment")


def corr_emote_count_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over channels with metadata and a usable list, as the report joins them."""
    return stats.pearson(channels.channel_audience_profile(spark, tables_dir), "length", "avg_sentiment")


def corr_emote_count_sentiment_lists_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pearson(channels.attach_emote_counts(spark, tables_dir), "length", "avg_sentiment")
