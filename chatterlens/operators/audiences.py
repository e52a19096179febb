"""Which channels share their audience, and the communities that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import checkpoint_root

#: Bits of a number that doubles can tell apart.
_MOST_MARKS = 50


def shared_audiences(messages: DataFrame, least: int = 10) -> DataFrame:
    """Pairs of channels with ``least`` or more chatters in common:
    ``channel_a, channel_b, shared_chatters, jaccard``.

    A chatter counts once per channel.  Rows without channel or user are left out.

    Pairs are found through their common chatters, which for a bot that writes
    everywhere would be all pairs of channels.  But a pair with ``least`` common
    chatters has at least one outside any ``least - 1`` of them, so the ones seen in
    most channels form no pairs: each channel keeps a bit for each of them, and
    pairs found through others compare these."""
    checkpoint_root(messages.sparkSession)
    seen = messages.where(F.col("channel").isNotNull() & F.col("user").isNotNull()).select("channel", "user").distinct().checkpoint()
    common = seen.groupBy("user").count().orderBy(F.desc("count"), "user").limit(min(least - 1, _MOST_MARKS)).select("user")
    marks = common.select("user", F.pow(F.lit(2), F.row_number().over(Window.orderBy("user")) - 1).cast("long").alias("_mark"))
    marked = seen.join(F.broadcast(marks), "user", "left")
    sizes = marked.groupBy("channel").agg(F.count(F.lit(1)).alias("size"), F.coalesce(F.sum("_mark"), F.lit(0)).alias("marks")).where(F.col("size") >= least)
    others = marked.where(F.col("_mark").isNull()).select("channel", "user")
    a, b = (others.withColumnRenamed("channel", f"channel_{x}") for x in "ab")
    pairs = a.join(b, "user").where("channel_a < channel_b").groupBy("channel_a", "channel_b").agg(F.count(F.lit(1)).alias("_others"))
    for x in "ab":
        own = sizes.select(F.col("channel").alias(f"channel_{x}"), F.col("size").alias(f"_size_{x}"), F.col("marks").alias(f"_marks_{x}"))
        pairs = pairs.join(own, f"channel_{x}")
    both = F.bit_count(F.col("_marks_a").bitwiseAND(F.col("_marks_b"))) + F.col("_others")
    found = pairs.withColumn("shared_chatters", both.cast("long")).where(F.col("shared_chatters") >= least)
    return found.select("channel_a", "channel_b", "shared_chatters", (F.col("shared_chatters") / (F.col("_size_a") + F.col("_size_b") - F.col("shared_chatters"))).alias("jaccard"))


def channel_communities(messages: DataFrame, least: int = 10) -> DataFrame:
    """The community of every channel, ``channel, community, n_channels, avg_sentiment``.

    A channel is linked to its partner, the one whose audience is most like its own
    (``shared_audiences``, the lowest name of equals).  Linked channels form a
    community, named after its lowest channel; the mean is over all its messages.

    Following partners always ends at two channels that are each other's partner:
    similarity never falls on the way, and the lowest name settles ties.  So every
    channel looks twice as far along its path in each round until all see the end."""
    both = shared_audiences(messages, least).checkpoint()
    beside = both.select(F.col("channel_a").alias("channel"), F.col("channel_b").alias("other"), "jaccard").unionByName(
        both.select(F.col("channel_b").alias("channel"), F.col("channel_a").alias("other"), "jaccard"))
    partners = beside.groupBy("channel").agg(F.min(F.struct(-F.col("jaccard"), F.col("other").alias("other"))).alias("_best")).select("channel", F.col("_best.other").alias("ahead"))
    back = partners.select(F.col("channel").alias("ahead"), F.col("ahead").alias("_back"))
    end = (F.col("_back") == F.col("channel")) & (F.col("channel") < F.col("ahead"))
    paths = partners.join(back, "ahead").select("channel", F.when(end, F.col("channel")).otherwise(F.col("ahead")).alias("ahead")).checkpoint()
    while True:
        further = paths.join(paths.select(F.col("channel").alias("ahead"), F.col("ahead").alias("_next")), "ahead")
        further = further.select("channel", F.col("_next").alias("ahead"), (F.col("_next") != F.col("ahead")).alias("_moved")).checkpoint()
        paths = further.select("channel", "ahead")
        if further.where("_moved").isEmpty():
            break
    sums = messages.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.sum("sentiment").alias("_sum"), F.count("sentiment").alias("_n"))
    placed = sums.join(paths, "channel", "left").withColumn("ahead", F.coalesce("ahead", "channel"))
    groups = placed.groupBy("ahead").agg(
        F.min("channel").alias("community"), F.count(F.lit(1)).alias("n_channels"), F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_sentiment"))
    return placed.select("channel", "ahead").join(groups, "ahead").select("channel", "community", "n_channels", "avg_sentiment")
