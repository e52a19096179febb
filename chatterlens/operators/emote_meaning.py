"""What emotes mean: how certain it is, which are used together, and what each adds by itself."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.emotes import emote_sets, emote_uses, find_emotes
from chatterlens.operators.joins import lookup_join
from chatterlens.session import checkpoint_root

#: Standard errors on either side of a mean that hold the true one 95 times in 100.
SPREAD = 1.96


def meaning_certainty(messages: DataFrame, emote_lists: DataFrame) -> DataFrame:
    """Each emote's mean sentiment with the interval that its true meaning lies in.

    ``emote, avg_sentiment, n_messages, n_chatters, std_error, low, high``.  Uses by
    one chatter are alike, so the error is taken over chatters, not over uses: a few
    people who use an emote all day make it no more certain.  With a single chatter
    error and interval are null.  Uses without a user belong to one more chatter;
    messages without sentiment count as uses and for nothing else.

    Uses are summed up by chatter once and kept, as both the means and the errors read them."""
    checkpoint_root(messages.sparkSession)
    uses = emote_uses(messages.select("channel", "user", "message", "sentiment"), emote_lists)
    chatters = uses.groupBy("emote", "user").agg(
        F.sum("lists").alias("_n"), F.sum(F.when(F.col("sentiment").isNotNull(), F.col("lists"))).alias("_scored"), F.sum(F.col("sentiment") * F.col("lists")).alias("_sum")).drop("user").checkpoint()
    means = chatters.groupBy("emote").agg(
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("avg_sentiment"), F.sum("_n").alias("n_messages"), F.count(F.lit(1)).alias("n_chatters"))
    away = F.col("_sum") - F.col("avg_sentiment") * F.col("_scored")
    squares = lookup_join(chatters, means.select("emote", "avg_sentiment"), ["emote"]).groupBy("emote").agg(F.sum(away * away).alias("_squares"))
    n = F.col("n_chatters")
    error = F.when(n > 1, F.sqrt(n / F.nullif(n - 1, F.lit(0)) * F.col("_squares")) / F.col("n_messages"))
    found = means.join(squares, "emote").withColumn("std_error", error)
    mean, spread = F.col("avg_sentiment"), F.col("std_error") * SPREAD
    return found.select("emote", "avg_sentiment", "n_messages", "n_chatters", "std_error", (mean - spread).alias("low"), (mean + spread).alias("high"))


def emote_combinations(messages: DataFrame, emote_lists: DataFrame, least: int = 10, share: float = 0.001) -> DataFrame:
    """Sets of two or more emotes found together in ``least`` messages and in that
    share of all messages with emotes: ``emotes, n_messages, avg_sentiment, lift``.

    ``lift`` compares with chance: 1 means as often together as if used independently.

    Sets grow by one emote at a time, and only from frequent ones: a set is formed
    in a message when the two sets without its last or last but one emote are both
    frequent and in that message.  Messages with the same emotes are summed up
    first, so a chant of a hot channel is one row."""
    checkpoint_root(messages.sparkSession)
    found = emote_sets(messages, emote_lists)
    kinds = found.groupBy(F.col("emotes_in_msg").alias("all")).agg(
        F.sum("lists").alias("n"), F.sum(F.col("sentiment") * F.col("lists")).alias("total"), F.coalesce(F.sum(F.when(F.col("sentiment").isNotNull(), F.col("lists"))), F.lit(0)).alias("scored"))
    kinds = kinds.withColumn("kind", F.monotonically_increasing_id()).checkpoint()
    rows = kinds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    enough = F.sum("n") >= max(least, share * rows)
    single = kinds.select("kind", "n", "total", "scored", F.explode("all").alias("last"))
    chance = single.groupBy("last").agg((F.sum("n") / rows).alias("own"), enough.alias("_enough")).where("_enough").drop("_enough")
    # Frequent emotes are few: each is in a fixed share of all messages.
    sets = lookup_join(single, chance, ["last"]).select("kind", "n", "total", "scored", F.array().cast("array<string>").alias("others"), "last", F.lit(1.0).alias("before"), "own").checkpoint()
    levels = []
    while not sets.isEmpty():
        ahead = sets.select("kind", "others", F.col("last").alias("_last"), F.col("own").alias("_own"))
        grown = sets.join(ahead, ["kind", "others"]).where("last < _last").select(
            "kind", "n", "total", "scored", F.array_append("others", F.col("last")).alias("others"), F.col("_last").alias("last"), (F.col("before") * F.col("own")).alias("before"), F.col("_own").alias("own"))
        counts = grown.groupBy("others", "last").agg(
            F.sum("n").alias("n_messages"), F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_sentiment"), F.first(F.col("before") * F.col("own")).alias("_chance"), enough.alias("_enough"))
        counts = counts.where("_enough").drop("_enough").checkpoint()
        levels.append(counts)
        sets = lookup_join(grown, counts.select("others", "last"), ["others", "last"]).select(*sets.columns).checkpoint()
    result = levels[0] if levels else messages.sparkSession.createDataFrame([], "others array<string>, last string, n_messages long, avg_sentiment double, _chance double")
    for more in levels[1:]:
        result = result.unionByName(more)
    return result.select(F.array_join(F.array_append("others", F.col("last")), " ").alias("emotes"), "n_messages", "avg_sentiment", (F.col("n_messages") / rows / F.col("_chance")).alias("lift"))


def _solve(product: Callable[[np.ndarray], np.ndarray], counts: np.ndarray, r: np.ndarray, n: int, tolerance: float, most_rounds: int) -> np.ndarray:
    """The effects of ``own_effects`` by conjugate gradients; ``product`` multiplies the
    counts of emotes found together with a vector.

    The shared level is the mean less the mean of all effects, which leaves the equations
    (counts together - n_i * n_j / n + identity) * effects = sums.  Their matrix is at least the
    identity, so the effects are as near as what remains of the sums, r, is near zero."""
    scale, x = 1 / (counts * (1 - counts / n) + 1), np.zeros(len(counts))
    p, size = r * scale, r * r @ scale
    for _ in range(most_rounds):
        if r @ r <= tolerance**2:
            break
        q = product(p) - counts * (p @ counts / n) + p
        step = size / (p @ q)
        x, r = x + step * p, r - step * q
        size, before = r * r @ scale, size
        p = r * scale + size / before * p
    return x


def _local_product(uses: pd.DataFrame, names: pd.Index) -> Callable[[np.ndarray], np.ndarray]:
    """``product`` of few enough sets of emotes."""
    kind, emote, weights = pd.factorize(uses["kind"])[0], names.get_indexer(uses["emote"]), uses["n"].to_numpy()
    return lambda p: np.bincount(emote, weights * np.bincount(kind, p[emote])[kind], len(names))


def _numbered_sets(kinds: DataFrame, names: pd.Index) -> DataFrame:
    """``n, ids``: each set of emotes as positions in ``names``, similar sets in the same task."""
    shared = kinds.sparkSession.sparkContext.broadcast(pa.array(names, pa.string()))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("emotes_in_msg")
            ends = np.cumsum(np.r_[0, pc.list_value_length(sets).to_numpy(zero_copy_only=False)])
            ids = pc.index_in(sets.flatten().cast(pa.string()), value_set=shared.value)
            yield pa.record_batch({"n": batch.column("n"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)})

    return kinds.select("n", "emotes_in_msg").repartitionByRange("emotes_in_msg").mapInArrow(number, "n long, ids array<int>")


def _shared_product(sets: DataFrame, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """``product`` over the sets of ``_numbered_sets``: every task multiplies its own sets,
    and only one sum for each emote in them is exchanged."""

    def product(p: np.ndarray) -> np.ndarray:
        shared = sets.sparkSession.sparkContext.broadcast(p)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p, out, seen = shared.value, np.zeros(size), np.zeros(size, bool)
            for batch in batches:
                ids = batch.column("ids").flatten().to_numpy()
                kind = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False))
                sums = np.bincount(kind, p[ids], len(batch)) * batch.column("n").to_numpy()
                np.add.at(out, ids, sums[kind])
                seen[ids] = True
            at = np.flatnonzero(seen)
            yield pa.record_batch({"id": pa.array(at, pa.int32()), "q": pa.array(out[at])})

        found = sets.mapInArrow(multiply, "id int, q double").groupBy("id").agg(F.sum("q").alias("q")).toArrow()
        shared.destroy()
        q = np.zeros(size)
        q[found.column("id").to_numpy()] = found.column("q").to_numpy()
        return q

    return product


def own_effects(messages: DataFrame, emote_lists: DataFrame, tolerance: float = 1e-9, most_rounds: int = 500, most_local: int = 1 << 20) -> DataFrame:
    """What each emote adds to the sentiment of a message, told apart from the others
    beside it: ``emote, n_messages, own_effect``.

    A message of a channel with k lists counts k times, with the emotes that each
    list names in it; messages without emotes take part.  The effects and one level
    shared by all messages minimise the squared errors plus the squared effects.
    Rows without sentiment are left out of the fit.

    The solution is approached by conjugate gradients until every effect is within
    ``tolerance``.  Messages with the same emotes are summed up first; no matrix over all
    pairs of emotes is built.  The driver holds a few numbers for each emote, and the sets
    of emotes stay where they are: a round sends those numbers to the tasks and adds up
    what they find.  Up to ``most_local`` sums, one per emote and set, are solved for in
    the driver's memory, where a round takes no time."""
    spark = messages.sparkSession
    checkpoint_root(spark)
    scored = messages.where("sentiment is not null")
    lists = emote_lists.groupBy("channel").agg(F.count(F.lit(1)).alias("_lists"))
    points = lookup_join(scored.where("message is not null").groupBy("channel").agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("total")), lists, ["channel"])
    n, total = points.agg(F.sum(F.col("n") * F.col("_lists")), F.sum(F.col("total") * F.col("_lists"))).first()
    if not n:
        return spark.createDataFrame([], "emote string, n_messages long, own_effect double")
    mean = total / n
    kinds = find_emotes(scored, emote_lists).groupBy("emotes_in_msg").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sentiment") - mean).alias("total"))
    kinds = kinds.withColumn("kind", F.monotonically_increasing_id()).checkpoint()
    uses = kinds.select("kind", "n", "total", F.explode("emotes_in_msg").alias("emote"))
    each = uses.groupBy("emote").agg(F.sum("n").alias("n_messages"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("sets")).toArrow().to_pandas()
    names, counts, sums = pd.Index(each["emote"]), each["n_messages"].to_numpy(), each["total"].to_numpy()
    if each["sets"].sum() <= most_local:
        effects = _solve(_local_product(uses.select("kind", "n", "emote").toArrow().to_pandas(), names), counts, sums, n, tolerance, most_rounds)
    else:
        sets = _numbered_sets(kinds, names).persist()
        try:
            effects = _solve(_shared_product(sets, len(names)), counts, sums, n, tolerance, most_rounds)
        finally:
            sets.unpersist()
    return spark.createDataFrame(pa.table({"emote": pa.array(names, pa.string()), "n_messages": counts, "own_effect": effects}))
