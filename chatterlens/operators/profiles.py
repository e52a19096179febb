"""Channel and user profiles and their joins with audience metadata and emote
lists.

Distinct counts are exact by default.  Spark plans a single distinct
aggregate as partial aggregation on (group, value) before the first shuffle,
so a hot channel or a bot posting fixed texts is collapsed map-side and the
shuffle stays balanced.  ``approx_*`` variants use HyperLogLog++ sketches for
logs too large for exact distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions import to_number

CHANNEL_COLUMNS = ["channel", "avg_sentiment", "total_chatters", "total_messages"]
USER_COLUMNS = ["user", "avg_sentiment", "total_messages", "uniq_messages", "uniqueness"]


def channel_stats(messages: DataFrame) -> DataFrame:
    """Per non-NULL channel: mean non-NULL sentiment, distinct non-NULL users
    (``total_chatters``) and rows with a user (``total_messages``)."""
    return (
        messages.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.avg("sentiment").alias("avg_sentiment"),
            F.count_distinct("user").alias("total_chatters"),
            F.count("user").alias("total_messages"),
        )
    )


def user_stats(messages: DataFrame) -> DataFrame:
    """Per non-NULL user across channels: mean sentiment, messages, distinct
    message texts and ``uniqueness`` = distinct / total (low means the user
    repeats themselves)."""
    stats = (
        messages.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.avg("sentiment").alias("avg_sentiment"),
            F.count(F.lit(1)).alias("total_messages"),
            F.count_distinct("message").alias("uniq_messages"),
        )
    )
    return stats.withColumn("uniqueness", F.col("uniq_messages").cast("double") / F.col("total_messages"))


def approx_channel_stats(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``channel_stats`` with ``est_chatters`` from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``) instead of an exact distinct count."""
    stats = (
        messages.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.avg("sentiment").alias("avg_sentiment"),
            F.approx_count_distinct("user", rsd).alias("est_chatters"),
            F.count("user").alias("total_messages"),
        )
    )
    est = F.when(F.col("total_messages") > 0, F.greatest(F.col("est_chatters"), F.lit(1))).otherwise(0)
    return stats.select("channel", "avg_sentiment", F.least(est, F.col("total_messages")).alias("est_chatters"), "total_messages")


def approx_user_stats(messages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``user_stats`` with a sketched distinct-message estimate, clamped to
    [0, total_messages]."""
    stats = (
        messages.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.avg("sentiment").alias("avg_sentiment"),
            F.count(F.lit(1)).alias("total_messages"),
            F.approx_count_distinct("message", rsd).alias("est"),
        )
    )
    est = F.least(F.col("est"), F.col("total_messages"))
    return stats.select(
        "user",
        "avg_sentiment",
        "total_messages",
        est.alias("est_uniq_messages"),
        F.least(F.lit(1.0), est.cast("double") / F.col("total_messages")).alias("est_uniqueness"),
    )


def normalize_metadata(metadata: DataFrame) -> DataFrame:
    """A join key (channel lower-cased, no trimming) and numeric audience
    figures; text that is not a number gives NULL.  Every row is kept."""
    return metadata.select(
        F.lower(F.col("channel")).alias("channel"),
        to_number(F.col("average_viewers")).alias("average_viewers"),
        to_number(F.col("watch_time_minutes")).alias("watch_time"),
        "snapshot_date",
    )


def attach_metadata(channels: DataFrame, metadata: DataFrame) -> DataFrame:
    """Channel profiles paired with every metadata row of exactly the same
    channel.  Both sides hold one row per channel (or a few), so Spark picks the
    strategy from runtime sizes."""
    return channels.join(metadata, "channel", "inner").select(
        *CHANNEL_COLUMNS, "average_viewers", "watch_time", "snapshot_date"
    )


def attach_emote_counts(channels: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """Channel rows paired with every usable list row of the same channel,
    adding the list's ``length``."""
    return channels.join(emote_lists.select("channel", "length"), "channel", "inner")


def join_coverage(channels: DataFrame, metadata: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """Per log channel: how many metadata and list rows its joins would match
    (0 = dropped, above 1 = multiplied).  Lookups are counted per key before
    joining, so nothing is multiplied here."""
    meta_counts = metadata.groupBy("channel").agg(F.count(F.lit(1)).alias("metadata_rows"))
    list_counts = emote_lists.groupBy("channel").agg(F.count(F.lit(1)).alias("list_rows"))
    return (
        channels.select("channel", "total_messages")
        .join(meta_counts, "channel", "left")
        .join(list_counts, "channel", "left")
        .select(
            "channel",
            "total_messages",
            F.coalesce("metadata_rows", F.lit(0)).alias("metadata_rows"),
            F.coalesce("list_rows", F.lit(0)).alias("list_rows"),
        )
    )


def daily_channel_sentiment(messages: DataFrame, window_days: int = 7) -> DataFrame:
    """Per channel and calendar day (rows whose date is a real ``yyyy-MM-dd``
    day): messages, mean sentiment, and the mean over the trailing
    ``window_days`` days ending that day.  The window runs over one row per
    channel and day, so a hot channel's window holds at most a year of rows."""
    day = F.when(
        F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")).cast("date"),
    )
    daily = (
        messages.where(F.col("channel").isNotNull())
        .withColumn("day", day)
        .where(F.col("day").isNotNull())
        .groupBy("channel", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("sentiment").alias("_sum"),
            F.count("sentiment").alias("_n"),
        )
    )
    ordinal = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("channel").orderBy(ordinal).rangeBetween(-(window_days - 1), 0)
    n_window = F.sum("_n").over(trailing)
    return daily.select(
        "channel",
        "day",
        "messages",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_sentiment"),
        F.when(n_window > 0, F.sum("_sum").over(trailing) / n_window).alias("avg_sentiment_7d"),
    )


VALID_CLOCK = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def hourly_channel_activity(messages: DataFrame) -> DataFrame:
    """Per channel and hour of day (rows whose time is a real ``HH:mm:ss``):
    rows, distinct non-NULL users and mean sentiment."""
    hour = F.when(F.col("time").rlike(VALID_CLOCK), F.substring("time", 1, 2).cast("int"))
    return (
        messages.where(F.col("channel").isNotNull())
        .withColumn("hour", hour)
        .where(F.col("hour").isNotNull())
        .groupBy("channel", "hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user").alias("chatters"),
            F.avg("sentiment").alias("avg_sentiment"),
        )
    )


def repeated_text_share(messages: DataFrame, min_repeats: int = 5) -> DataFrame:
    """Per channel: messages with text, those whose exact text occurs at least
    ``min_repeats`` times in the channel (chants, copied walls, bot notices),
    their share, and mean sentiment of all and of the repeated messages.

    Texts are counted per (channel, text) first; a chant repeated by a third
    of all rows collapses to one row per map task before the shuffle."""
    texts = (
        messages.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        .groupBy("channel", "message")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("sentiment").alias("_s"))
    )
    rep = F.col("_n") >= min_repeats
    per = texts.groupBy("channel").agg(
        F.sum("_n").alias("messages"),
        F.coalesce(F.sum(F.when(rep, F.col("_n"))), F.lit(0)).alias("repeated_messages"),
        F.sum("_s").alias("_s_all"),
        F.sum(F.when(rep, F.col("_s"))).alias("_s_rep"),
    )
    return per.select(
        "channel",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("repeated_messages").cast("bigint").alias("repeated_messages"),
        (F.col("repeated_messages") / F.col("messages")).alias("repeated_share"),
        (F.col("_s_all") / F.col("messages")).alias("avg_sentiment"),
        F.when(F.col("repeated_messages") > 0, F.col("_s_rep") / F.col("repeated_messages")).alias(
            "avg_sentiment_repeated"
        ),
    )
