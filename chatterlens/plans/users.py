"""User jobs: profiles, activity, repeatable samples and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import profiles, ranking, stats
from chatterlens.plans import inputs

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 7


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment, activity and repetition per pseudonymised user."""
    return inputs.user_stats(spark, tables_dir)


def user_stats_first_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.user_stats(spark, tables_dir, first_word_only=True)


def most_active_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    order = [F.desc_nulls_last("total_messages"), F.asc("user")]
    return ranking.top_k(user_stats(spark, tables_dir), order, k)


def sample_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 10% user sample for charts."""
    return stats.sample_by_hash(user_stats(spark, tables_dir), "user", SAMPLE_FRACTION, SAMPLE_SEED)


def sample_users_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly round(n / 10) users with the smallest seeded hashes."""
    return stats.sample_exact(user_stats(spark, tables_dir), "user", SAMPLE_FRACTION, SAMPLE_SEED)


def uniqueness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.trend_line(sample_users(spark, tables_dir), "avg_sentiment", "uniqueness")


def activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.trend_line(sample_users(spark, tables_dir), "avg_sentiment", "total_messages")


def activity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_stats(sample_users(spark, tables_dir), "total_messages")


def activity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.outliers(sample_users(spark, tables_dir), "total_messages")


def approx_activity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched quartiles of messages per user over all users."""
    return stats.approx_quartiles(user_stats(spark, tables_dir), "total_messages")


def approx_user_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_user_stats(inputs.messages(spark, tables_dir))
