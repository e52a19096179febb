"""Channel jobs: profiles, rankings, audience joins and their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import audiences, bursts, parse, profiles, ranking, sessions, stats
from chatterlens.plans import inputs
from chatterlens.sources import tables


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment, distinct chatters and messages per channel."""
    return inputs.channel_stats(spark, tables_dir)


def most_positive_channels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k(channel_stats(spark, tables_dir), ranking.sentiment_order("channel", True), k)


def most_negative_channels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k(channel_stats(spark, tables_dir), ranking.sentiment_order("channel", False), k)


def channel_sentiment_extremes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top and bottom channels side by side, from one channel profile."""
    channels = channel_stats(spark, tables_dir)
    pos = ranking.top_k(channels, ranking.sentiment_order("channel", True), k)
    neg = ranking.top_k(channels, ranking.sentiment_order("channel", False), k)
    return pos.select(F.lit("positive").alias("side"), "*").unionByName(
        neg.select(F.lit("negative").alias("side"), "*")
    )


def rank_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_sentiment(channel_stats(spark, tables_dir), "channel")


def channel_sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.histogram(channel_stats(spark, tables_dir), "avg_sentiment")


def attach_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.attach_metadata(channel_stats(spark, tables_dir), inputs.metadata(spark, tables_dir))


def attach_emote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.attach_emote_counts(channel_stats(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def channel_audience_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mood beside audience size, watch time and emote count, for channels with
    metadata and a usable list (m metadata rows x k list rows per channel)."""
    return profiles.attach_emote_counts(attach_metadata(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def channel_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.join_coverage(
        channel_stats(spark, tables_dir), inputs.metadata(spark, tables_dir), inputs.emote_lists(spark, tables_dir)
    )


def approx_channel_chatters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_channel_stats(inputs.messages(spark, tables_dir))


def channel_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day: messages, mean sentiment and its trailing 7-day mean."""
    return profiles.daily_channel_sentiment(inputs.messages(spark, tables_dir))


def channel_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and hour of day: messages, distinct chatters, mean sentiment."""
    return profiles.hourly_channel_activity(inputs.messages(spark, tables_dir))


def repeated_text_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: how much of its chat is repeated text, and its mood."""
    return profiles.repeated_text_share(inputs.messages(spark, tables_dir))


def _typed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.valid_messages(parse.validate_chat_lines(tables.chat_log_lines(spark, tables_dir)))


def chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's live sessions: how long, how busy and how positive."""
    return sessions.chat_sessions(_typed_messages(spark, tables_dir))


def chat_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moments when a live chat suddenly speeds up, such as raids and highlights."""
    return bursts.chat_bursts(_typed_messages(spark, tables_dir))


def shared_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of channels with ten or more chatters in common."""
    return audiences.shared_audiences(_typed_messages(spark, tables_dir))


def channel_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels grouped by shared audience, and how positive each group's chat is."""
    return audiences.channel_communities(_typed_messages(spark, tables_dir))


def channel_mood_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How audience size, watch time and emote count each relate to a channel's
    mood when the other two are held equal."""
    profile = channel_audience_profile(spark, tables_dir)
    return stats.standardised_slopes(profile, "avg_sentiment", ("average_viewers", "watch_time", "length"))
