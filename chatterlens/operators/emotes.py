"""Emote lists and what emotes mean in context.

An emote's meaning is the mean sentiment of the messages that use it, pooled
across channels.  A message is matched only against its own channel's list;
a repeated emote counts once per message; a message with two emotes gives its
full score to both; a channel with k list rows counts each message k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions import matched_emotes, parse_emote_list
from chatterlens.functions.emotes import message_tokens
from chatterlens.operators.joins import DEFAULT_BROADCAST_BYTES, estimated_bytes, lookup_join

#: Searching lists of more names than this, on average, takes longer than looking up each word.
LONG_LIST = 400


def parse_emote_lists(lists: DataFrame) -> DataFrame:
    """``channel, emotes, length`` for every row with a well-formed, non-empty
    list (names in order, duplicates kept).  NULL, '[]' and malformed text are
    dropped; channel case is kept; repeated rows and several rows per channel
    all stay."""
    parsed = lists.select("channel", parse_emote_list(F.col("emotelist")).alias("emotes"))
    return parsed.where(F.col("emotes").isNotNull()).withColumn("length", F.size("emotes"))


def attach_emote_lists(messages: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """Pair each message that has text with every list row of its own channel
    (exact, case-sensitive).  Messages of channels without a list drop out.

    The list table is broadcast after a size check; beyond the limit the join
    is salted so a hot channel does not land in one task."""
    msgs = messages.where(F.col("message").isNotNull()).select(
        "file_name", "line_no", "channel", "message", "sentiment"
    )
    joined = lookup_join(msgs, emote_lists.select("channel", "emotes", "length"), ["channel"],
                         salt_from=["file_name", "line_no"])
    return joined.select("file_name", "line_no", "channel", "message", "sentiment", "emotes", "length")


def _listed_names(emote_lists: DataFrame) -> DataFrame:
    """``channel, emote, list_no, lists``: the names on each different list of a channel,
    and how often that list occurs."""
    by_content = Window.partitionBy("channel").orderBy("emotes")
    lists = emote_lists.groupBy("channel", "emotes").agg(F.count(F.lit(1)).alias("lists"))
    lists = lists.withColumn("list_no", F.row_number().over(by_content))
    return lists.select("channel", F.explode(F.array_distinct("emotes")).alias("emote"), "list_no", "lists").where("emote is not null")


def _find_in_lists(said: DataFrame, emote_lists: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Messages with ``emotes_in_msg``, once for each different list of their channel, and
    ``lists``, how often that list occurs.  For names too many to broadcast: a message
    meets whole lists, so it is shuffled at most once and not once for each of its words."""
    lists = emote_lists.groupBy("channel", "emotes").agg(F.count(F.lit(1)).alias("lists"))
    joined = lookup_join(said, lists, ["channel"], max_broadcast_bytes=max_broadcast_bytes)
    return joined.withColumn("emotes_in_msg", matched_emotes(F.col("message"), F.col("emotes"))).drop("emotes")


def emote_uses(messages: DataFrame, emote_lists: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """One row per distinct word of a message and list of its channel that names
    it, with the message's columns.

    ``emote`` is the word and ``lists`` says how often that list occurs.  Words look
    their emote up in a hash table of all names, so the cost of a message depends on
    its words, however long the lists are; ``list_no`` then tells the channel's lists
    apart.  Names too many to broadcast are searched list by list instead."""
    names = _listed_names(emote_lists)
    said = messages.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
    if estimated_bytes(names) > max_broadcast_bytes:
        return _find_in_lists(said, emote_lists, max_broadcast_bytes).withColumn("emote", F.explode("emotes_in_msg")).drop("emotes_in_msg")
    tokens = said.withColumn("emote", F.explode(F.array_distinct(message_tokens(F.col("message")))))
    return tokens.join(F.broadcast(names), ["channel", "emote"])


def find_emotes(messages: DataFrame, emote_lists: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Messages that use an emote of their channel, once per list row naming one,
    with the distinct names used sorted by code point in ``emotes_in_msg``.

    The same rows as ``match_emotes(attach_emote_lists(...))``; each message is
    shuffled at most once."""
    cols = ["file_name", "line_no", "channel", "message", "sentiment"]
    said = messages.select(*cols)
    if estimated_bytes(_listed_names(emote_lists)) > max_broadcast_bytes:
        said = said.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        found, times = _find_in_lists(said, emote_lists, max_broadcast_bytes).where(F.size("emotes_in_msg") > 0), F.col("lists").cast("int")
    else:
        uses = emote_uses(said, emote_lists, max_broadcast_bytes)
        # Copies of a message have the same emotes, so each name counts the copies.
        found = uses.groupBy(*cols, "list_no", "lists").agg(F.sort_array(F.collect_set("emote")).alias("emotes_in_msg"), F.count(F.lit(1)).alias("_n"))
        times = (F.col("_n") / F.size("emotes_in_msg") * F.col("lists")).cast("int")
    return found.withColumn("_k", F.explode(F.sequence(F.lit(1), times))).select(*cols, "emotes_in_msg")


def emote_sets(messages: DataFrame, emote_lists: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``emotes_in_msg, sentiment, lists``: the rows of ``find_emotes`` without their message,
    equal lists of a channel as one row with their number.

    Messages are searched where they are.  Only lists too large to broadcast, or long ones,
    shuffle them."""
    if emote_lists.agg(F.avg(F.size("emotes")) > LONG_LIST).first()[0]:
        return find_emotes(messages, emote_lists, max_broadcast_bytes).select("emotes_in_msg", "sentiment", F.lit(1).cast("bigint").alias("lists"))
    said = messages.where(F.col("channel").isNotNull() & F.col("message").isNotNull()).select("channel", "message", "sentiment")
    return _find_in_lists(said, emote_lists, max_broadcast_bytes).where(F.size("emotes_in_msg") > 0).select("emotes_in_msg", "sentiment", "lists")


def match_emotes(attached: DataFrame) -> DataFrame:
    """Keep rows whose message uses at least one of the row's emotes, with the
    distinct matched names sorted by code point in ``emotes_in_msg``."""
    matched = attached.select(
        "file_name",
        "line_no",
        "channel",
        "message",
        "sentiment",
        matched_emotes(F.col("message"), F.col("emotes")).alias("emotes_in_msg"),
    )
    return matched.where(F.size("emotes_in_msg") > 0)


def explode_emotes(matches: DataFrame) -> DataFrame:
    """One row per matched emote of a message, carrying its sentiment."""
    pairs = matches.select(
        "file_name", "line_no", "channel", F.explode("emotes_in_msg").alias("emote"), "sentiment"
    )
    return pairs.where(F.col("emote") != "")


def emote_pairs(messages: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """One row per use of an emote in a message, as ``explode_emotes`` gives for
    matched messages, straight from the words of the messages."""
    uses = emote_uses(messages.select("file_name", "line_no", "channel", "message", "sentiment"), emote_lists)
    each = uses.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("lists").cast("int"))))
    return each.select("file_name", "line_no", "channel", "emote", "sentiment")


def emote_sentiment(pairs: DataFrame) -> DataFrame:
    """Per emote (case-sensitive, pooled across channels): mean sentiment of its
    uses and their number.  Partial aggregation runs before the shuffle, so a
    hot emote costs one row per map task."""
    return pairs.groupBy("emote").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("n_messages")
    )


def emote_usage_by_channel(pairs: DataFrame) -> DataFrame:
    """Per (channel, emote): number of uses and their mean sentiment."""
    return pairs.groupBy("channel", "emote").agg(
        F.avg("sentiment").alias("avg_sentiment"), F.count(F.lit(1)).alias("n_messages")
    )


def sum_emote_use(messages: DataFrame, emote_lists: DataFrame, by: list[str]) -> DataFrame:
    """``n_messages, sum_sentiment, n_sentiment`` of emotes by ``channel`` and ``emote``, or ``emote`` alone.

    The same figures as from ``emote_pairs``: the distinct words of messages are counted per
    channel first, then joined with the names on the channel's lists."""
    names = (
        emote_lists.select("channel", F.explode(F.array_distinct("emotes")).alias("emote"))
        .groupBy("channel", "emote")
        .agg(F.count(F.lit(1)).alias("_lists"))
    )
    used = (
        messages.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        .select("channel", F.explode(F.array_distinct(message_tokens(F.col("message")))).alias("emote"), "sentiment")
        .groupBy("channel", "emote")
        .agg(F.count(F.lit(1)).alias("_n"), F.count("sentiment").alias("_scored"), F.sum("sentiment").alias("_sum"))
    )
    return used.join(names, ["channel", "emote"]).groupBy(*by).agg(
        F.sum(F.col("_n") * F.col("_lists")).alias("n_messages"),
        F.sum(F.col("_sum") * F.col("_lists")).alias("sum_sentiment"),
        F.sum(F.col("_scored") * F.col("_lists")).alias("n_sentiment"),
    )


def count_emote_use(messages: DataFrame, emote_lists: DataFrame, by: list[str]) -> DataFrame:
    """``avg_sentiment, n_messages`` of emotes by ``channel`` and ``emote``, or ``emote`` alone."""
    sums = sum_emote_use(messages, emote_lists, by)
    return sums.select(*by, F.try_divide("sum_sentiment", "n_sentiment").alias("avg_sentiment"), "n_messages")


def unlisted_emote_use(messages: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """Per channel and emote that some list names but none of the channel's own:
    messages with that token and their mean sentiment.

    Words are counted per channel before they meet the emote names, so a word
    that everybody uses is one row per channel in the join."""
    named = emote_lists.select("channel", F.explode("emotes").alias("emote")).where("emote <> ''").distinct()
    words = (
        messages.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        .select("channel", F.explode(F.array_distinct(message_tokens(F.col("message")))).alias("emote"), "sentiment")
        .groupBy("channel", "emote")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.avg("sentiment").alias("avg_sentiment"))
    )
    return words.join(named.select("emote").distinct(), "emote", "left_semi").join(named, ["channel", "emote"], "left_anti")
