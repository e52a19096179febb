"""Shared audiences, communities and bursts of chat, against direct computations.

All channels, users and messages here are made up for the test."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from chatterlens.operators import audiences, bursts

CHAT = "channel string, user string, sentiment double"


@pytest.fixture(scope="module")
def chat(spark):
    """Planted groups of channels with a common crowd, and bots that write everywhere."""
    rng, rows = random.Random(6), [(None, "u", 0.1), ("c0", None, 0.1), ("solo", "x", None)]
    for c in range(24):
        crowd = [f"g{c // 6}-{u}" for u in range(60)]
        rows += [(f"c{c}", u, rng.uniform(-1, 1)) for u in rng.sample(crowd, rng.randint(8, 40)) for _ in range(rng.randint(1, 3))]
        rows += [(f"c{c}", f"bot{b}", 0.0) for b in range(12 if c % 5 else 7)]
    return spark.createDataFrame(rows, CHAT).repartition(5), rows


def _audiences(rows):
    found = {}
    for channel, user, _ in rows:
        if channel and user:
            found.setdefault(channel, set()).add(user)
    return found


@pytest.mark.parametrize("least", [1, 10, 18])
def test_shared_audiences_match_set_intersections(chat, least):
    messages, rows = chat
    own = _audiences(rows)
    want = {(a, b): (len(own[a] & own[b]), len(own[a] & own[b]) / len(own[a] | own[b])) for a, b in combinations(sorted(own), 2) if len(own[a] & own[b]) >= least}
    got = [tuple(r) for r in audiences.shared_audiences(messages, least).collect()]
    assert len(got) == len(want) and {(a, b): (n, pytest.approx(j)) for a, b, n, j in got} == want


def test_communities_follow_best_partners(chat):
    messages, rows = chat
    own = _audiences(rows)
    channels = {c for c, *_ in rows if c}
    group = {c: {c} for c in channels}
    for c in own:
        like = [(-len(own[c] & own[o]) / len(own[c] | own[o]), o) for o in own if o != c and len(own[c] & own[o]) >= 13]
        if like:
            both = group[c] | group[min(like)[1]]
            group |= dict.fromkeys(both, both)
    got = {r.channel: r for r in audiences.channel_communities(messages, 13).collect()}
    assert got.keys() == channels and len({r.community for r in got.values()}) > 3
    for c, r in got.items():
        scores = [s for own_channel, _, s in rows if own_channel in group[c] and s is not None]
        assert (r.community, r.n_channels) == (min(group[c]), len(group[c]))
        assert r.avg_sentiment == (pytest.approx(np.mean(scores)) if scores else None)
    assert audiences.channel_communities(messages.limit(0)).isEmpty()


def _best_total(counts, rate):
    """Highest total score over all sets of disjoint runs, by trying every last run."""
    gains, best = np.array(counts) * math.log(3) - 2 * rate, [0.0]
    for end in range(1, len(counts) + 1):
        best.append(max([best[-1], *(best[begin] + gains[begin:end].sum() - math.log(100) for begin in range(end))]))
    return best[-1]


def test_bursts_have_the_highest_total_score(spark):
    rng, rows, sessions = random.Random(8), [], {}
    for channel in ("a", "b"):
        at = datetime(2024, 3, 30, 20)
        for _ in range(4):
            counts = [rng.choice([0, 1, 2, 3]) for _ in range(70)]
            for _ in range(rng.randint(0, 3)):
                k = rng.randrange(60)
                counts[k : k + 4] = [rng.randint(8, 20) for _ in range(4)]
            counts[0], counts[-1] = 1, 1
            sessions[channel, at] = counts
            rows += [(at + timedelta(minutes=k, seconds=rng.randrange(60)), channel, rng.random()) for k, n in enumerate(counts) for _ in range(n)]
            at += timedelta(minutes=len(counts) + 31)
    even = [(datetime(2024, 1, 1) + timedelta(seconds=20 * k), "even", 0.5) for k in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, *even, (None, "a", 0.5)], "ts timestamp_ntz, channel string, sentiment double").repartition(5)
    got = bursts.chat_bursts(df).collect()
    assert all(r.channel != "even" for r in got) and len(got) > 3
    for (channel, begin), counts in sessions.items():
        rate, total = sum(counts) / len(counts), 0.0
        own = sorted((r for r in got if r.channel == channel and begin <= r.burst_start < begin + timedelta(minutes=70)), key=lambda r: r.burst_start)
        for r in own:
            a, b = (int((x - begin).total_seconds() // 60) for x in (r.burst_start, r.burst_end))
            inside = [s for ts, c, s in rows if c == channel and r.burst_start <= ts < r.burst_end + timedelta(minutes=1)]
            assert counts[a] and counts[b] and r.n_messages == sum(counts[a : b + 1]) and r.avg_sentiment == pytest.approx(np.mean(inside))
            total += r.n_messages * math.log(3) - 2 * rate * (b - a + 1) - math.log(100)
        assert all(x.burst_end < y.burst_start for x, y in zip(own, own[1:]))
        assert total == pytest.approx(_best_total(counts, rate))
    assert bursts.chat_bursts(df.limit(0)).isEmpty()
