"""Shared building blocks of the jobs: parsed messages, lists and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import emotes, parse, profiles
from chatterlens.sources import tables


def messages(spark: SparkSession, tables_dir: str, first_word_only: bool = False) -> DataFrame:
    return parse.parse_chat_lines(tables.chat_log_lines(spark, tables_dir), first_word_only=first_word_only)


def emote_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emotes.parse_emote_lists(tables.emote_lists(spark, tables_dir))


def metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.normalize_metadata(tables.channel_metadata(spark, tables_dir))


def emote_pairs(spark: SparkSession, tables_dir: str, first_word_only: bool = False) -> DataFrame:
    return emotes.emote_pairs(messages(spark, tables_dir, first_word_only), emote_lists(spark, tables_dir))


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.channel_stats(messages(spark, tables_dir))


def user_stats(spark: SparkSession, tables_dir: str, first_word_only: bool = False) -> DataFrame:
    return profiles.user_stats(messages(spark, tables_dir, first_word_only))


def emote_sentiment(spark: SparkSession, tables_dir: str, first_word_only: bool = False) -> DataFrame:
    return emotes.count_emote_use(messages(spark, tables_dir, first_word_only), emote_lists(spark, tables_dir), ["emote"])
