"""Live sessions: stretches of a channel's chat without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chat_sessions(messages: DataFrame) -> DataFrame:
    """One row per channel and session of typed messages (``ts, channel, user,
    sentiment``): first and last ``ts``, rows, distinct users, mean sentiment.

    A session ends where more than 30 minutes pass without a message.  Messages
    of the same half hour of the clock are never that far apart, so they are
    summed up first and pauses are looked for between half hours only: a
    channel's window holds at most 17,568 rows a year, however busy its chat."""
    day, half_hour = F.to_date("ts"), F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)
    parts = (
        messages.groupBy("channel", day.alias("_day"), half_hour.alias("_half"), "user")
        .agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_rows"),
            F.sum("sentiment").alias("_sum"), F.count("sentiment").alias("_scored"),
        )
    )
    slot = ["channel", "_day", "_half"]
    slots = parts.groupBy(*slot).agg(F.min("_first").alias("_begin"), F.max("_last").alias("_end"))
    in_order = Window.partitionBy("channel").orderBy("_begin")
    pause = F.col("_begin") > F.lag("_end").over(in_order) + F.expr("INTERVAL 30 MINUTES")
    slots = slots.withColumn("_starts", F.when(F.coalesce(pause, F.lit(True)), F.col("_begin")))
    slots = slots.select(*slot, F.max("_starts").over(in_order).alias("session_start"))
    return (
        parts.join(slots, slot)
        .groupBy("channel", "session_start")
        .agg(
            F.max("_last").alias("session_end"), F.sum("_rows").alias("total_messages"),
            F.count_distinct("user").alias("total_chatters"),
            (F.sum("_sum") / F.nullif(F.sum("_scored"), F.lit(0))).alias("avg_sentiment"),
        )
        .select("channel", "session_start", "session_end", "total_messages", "total_chatters", "avg_sentiment")
    )
