"""Emote jobs: matching messages to their channel's emotes and inferring what
each emote means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import emote_meaning, emotes, ranking, stats
from chatterlens.plans import inputs


def attach_emote_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emotes.attach_emote_lists(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def match_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emotes.find_emotes(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def explode_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.emote_pairs(spark, tables_dir)


def emote_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment and use count per emote, pooled across channels."""
    return inputs.emote_sentiment(spark, tables_dir)


def emote_sentiment_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emote meaning when only each message's first word can match."""
    return inputs.emote_sentiment(spark, tables_dir, first_word_only=True)


def emote_usage_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emotes.count_emote_use(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir), ["channel", "emote"])


def most_positive_emotes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k(emote_sentiment(spark, tables_dir), ranking.sentiment_order("emote", True), k)


def most_negative_emotes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ranking.top_k(emote_sentiment(spark, tables_dir), ranking.sentiment_order("emote", False), k)


def rank_emotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_by_sentiment(emote_sentiment(spark, tables_dir), "emote")


def emote_sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotes per bin of mean sentiment: 50 bins on [-0.2, 0.2]."""
    return stats.histogram(emote_sentiment(spark, tables_dir), "avg_sentiment")


def unlisted_emote_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotes that a channel's chat uses though its own list lacks them."""
    return emotes.unlisted_emote_use(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def emote_meaning_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each emote's mean sentiment with the interval that its meaning lies in."""
    return emote_meaning.meaning_certainty(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def emote_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of emotes that are often used together, and the mood of their messages."""
    return emote_meaning.emote_combinations(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))


def emote_own_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mood that each emote adds by itself, whatever emotes are used beside it."""
    return emote_meaning.own_effects(inputs.messages(spark, tables_dir), inputs.emote_lists(spark, tables_dir))
