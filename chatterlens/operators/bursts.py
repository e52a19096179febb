"""Bursts: stretches of minutes in which a live chat runs far above its usual rate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How much faster than usual a burst is.
TIMES = 3.0
#: Odds against a burst beginning at any moment; each one found must outweigh them.
AGAINST = 100.0
_PAUSE = 30 * 60
_BURSTS = "channel string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_messages long, avg_sentiment double"


def best_runs(minutes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each burst of one session, given its minutes with messages.

    A run of m minutes with c messages scores c * ln TIMES - (TIMES - 1) * r * m - ln AGAINST,
    where r is the session's messages per minute; the runs with the highest total are found in
    one pass that keeps the best total within a burst and outside of one."""
    usual = counts.sum() / (minutes[-1] - minutes[0] + 1)
    gain, cost, fee = math.log(TIMES), (TIMES - 1) * usual, math.log(AGAINST)
    outside, within = 0.0, -math.inf
    began, left = np.empty(len(minutes), dtype=bool), np.empty(len(minutes), dtype=bool)
    for k, (gap, count) in enumerate(zip(np.diff(minutes, prepend=minutes[0] - 1).tolist(), counts.tolist(), strict=True)):
        new, on = outside - fee, within - (gap - 1) * cost
        began[k] = new >= on
        within = max(new, on) + count * gain - cost
        left[k] = within > outside
        outside = max(outside, within)
    # Back from the end: the last minute at which leaving a burst raised the total ends one.
    runs, k = [], len(minutes) - 1
    while k >= 0:
        if left[k]:
            end = k
            while not began[k]:
                k -= 1
            runs.append((k, end))
        k -= 1
    return reversed(runs)


def chat_bursts(messages: DataFrame) -> DataFrame:
    """One row per burst of typed messages (``ts, channel, sentiment``): its first
    and last minute, messages and mean sentiment.

    Sessions end where over 30 minutes pass without a message.  Messages are summed
    up by minute first, so a channel has at most 527,040 rows a year in its task,
    however busy its chat."""
    minutes = messages.where(F.col("channel").isNotNull() & F.col("ts").isNotNull()).groupBy("channel", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("total"), F.count("sentiment").alias("scored"), F.second(F.min("ts")).alias("first"), F.second(F.max("ts")).alias("last"))

    def find(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("minute", ignore_index=True)
        at = own["minute"].to_numpy().astype("datetime64[m]").astype(np.int64)
        pause = (at[1:] * 60 + own["first"].to_numpy()[1:]) - (at[:-1] * 60 + own["last"].to_numpy()[:-1])
        edges = [0, *(np.flatnonzero(pause > _PAUSE) + 1).tolist(), len(own)]
        counts, rows = own["n"].to_numpy(), []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            for first, last in best_runs(at[a:b], counts[a:b]):
                burst = own.iloc[a + first : a + last + 1]
                scored = int(burst["scored"].sum())
                rows.append((own["channel"][0], burst["minute"].iloc[0], burst["minute"].iloc[-1], int(burst["n"].sum()), burst["total"].sum() / scored if scored else None))
        return pd.DataFrame(rows, columns=["channel", "burst_start", "burst_end", "n_messages", "avg_sentiment"])

    return minutes.groupBy("channel").applyInPandas(find, _BURSTS)
