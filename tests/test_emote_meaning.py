"""Certainty of emote meanings, emote combinations and own effects, each against a direct computation.

All users, channels, emotes and messages here are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatterlens.operators import emote_meaning

MSG = "file_name string, line_no bigint, channel string, user string, message string, sentiment double"
LISTS = "channel string, emotes array<string>, length int"
NAMES = ["Kappa", "Pog", ":)", "é", "nameHype", "Sadge"]


@pytest.fixture(scope="module")
def chat(spark):
    """Messages, lists, and (user, sentiment, emotes) of each message and list of its channel."""
    rng = random.Random(4)
    lists = [("a", NAMES, 6), ("b", NAMES[:2], 2), ("b", NAMES[:2], 2), ("b", [*NAMES[1:4], "Pog"], 4), ("d", [""], 1)]
    rows = []
    for k in range(600):
        said = rng.sample([*NAMES, "hi", "pog", "Pog!"], rng.randint(0, 5))
        if "Kappa" in said and rng.random() < 0.7:
            said += ["Pog", "é", "Pog"]
        rows.append(("f", k, rng.choice("abcd"), f"u{int(rng.random() ** 3 * 30)}", " ".join(said), rng.uniform(-1, 1) + ("Sadge" in said) * -0.5))
    rows += [("f", 0, *rows[0][2:]), ("f", 900, "a", "u1", None, 0.5), ("f", 901, None, "u1", "Pog", 0.5)]
    points = [(u, s, sorted(set(m.split(" ")) & set(names) - {""})) for _, _, c, u, m, s in rows if m is not None for own, names, _ in lists if own == c]
    return spark.createDataFrame(rows, MSG).repartition(4), spark.createDataFrame(lists, LISTS), points


def test_intervals_are_over_chatters(chat):
    messages, lists, points = chat
    uses = defaultdict(list)
    for user, sentiment, emotes in points:
        for e in emotes:
            uses[e].append((user, sentiment))
    got = {r.emote: r for r in emote_meaning.meaning_certainty(messages, lists).collect()}
    assert got.keys() == uses.keys()
    for e, own in uses.items():
        mean, by_user = np.mean([s for _, s in own]), Counter()
        for user, s in own:
            by_user[user] += s - mean
        g, r = len(by_user), got[e]
        error = math.sqrt(g / (g - 1) * sum(d * d for d in by_user.values())) / len(own)
        assert (r.n_messages, r.n_chatters) == (len(own), g)
        assert (r.avg_sentiment, r.std_error, r.low, r.high) == pytest.approx((mean, error, mean - 1.96 * error, mean + 1.96 * error))


def test_intervals_cover_known_means(spark):
    rng, rows = np.random.default_rng(1), []
    for k in range(400):  # an emote of its own each; chatters differ more than their uses
        for u in range(40):
            mood = rng.normal(0.2, 0.3)
            rows += [("f", len(rows), "a", f"u{u}", f"e{k}", float(mood + rng.normal(0, 0.1))) for _ in range(3)]
    lists = spark.createDataFrame([("a", [f"e{k}" for k in range(400)], 400)], LISTS)
    got = emote_meaning.meaning_certainty(spark.createDataFrame(rows, MSG), lists).collect()
    assert 0.91 < np.mean([r.low <= 0.2 <= r.high for r in got]) < 0.98
    one = emote_meaning.meaning_certainty(spark.createDataFrame(rows[:3], MSG), lists).first()
    assert one.n_messages == 3 and (one.std_error, one.low, one.high) == (None, None, None)


def test_combinations_match_all_subsets(chat):
    messages, lists, points = chat
    with_emotes = [(s, e) for _, s, e in points if e]
    n, found = len(with_emotes), defaultdict(list)
    for s, emotes in with_emotes:
        for k in range(1, len(emotes) + 1):
            for own in combinations(emotes, k):
                found[own].append(s)
    for least, share in ((10, 0.001), (3, 0.05)):
        got = {r.emotes: r for r in emote_meaning.emote_combinations(messages, lists, least, share).collect()}
        want = {own: v for own, v in found.items() if len(own) > 1 and len(v) >= max(least, share * n)}
        assert got.keys() == {" ".join(own) for own in want} and max(map(len, want)) > 2
        for own, v in want.items():
            chance = math.prod(len(found[e,]) / n for e in own)
            r = got[" ".join(own)]
            assert (r.n_messages, r.avg_sentiment, r.lift) == pytest.approx((len(v), np.mean(v), len(v) / n / chance))
    assert emote_meaning.emote_combinations(messages.limit(0), lists).isEmpty()


@pytest.mark.parametrize("most_local", [1 << 20, 0])
def test_own_effects_solve_the_least_squares(chat, most_local):
    messages, lists, points = chat
    names = sorted({e for *_, emotes in points for e in emotes})
    x = np.array([[1.0, *(e in emotes for e in names)] for *_, emotes in points])
    penalty = np.diag([0.0, *np.ones(len(names))])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([s for _, s, _ in points]))[1:]
    got = {r.emote: r for r in emote_meaning.own_effects(messages, lists, most_local=most_local).collect()}
    assert [got[e].own_effect for e in names] == pytest.approx(effects.tolist(), abs=1e-8) and len(got) == len(names)
    assert [got[e].n_messages for e in names] == x[:, 1:].sum(axis=0).tolist()
    assert emote_meaning.own_effects(messages.limit(0), lists).isEmpty()
    assert emote_meaning.own_effects(messages.where("message = 'hi'"), lists).isEmpty()


def test_rounds_of_own_effects_exchange_one_sum_for_each_emote(chat):
    messages, lists, points = chat
    sets = Counter(tuple(e) for *_, e in points if e)
    kinds = messages.sparkSession.createDataFrame([(n, list(e)) for e, n in sets.items()], "n long, emotes_in_msg array<string>")
    names = pd.Index(sorted(NAMES))
    numbered = emote_meaning._numbered_sets(kinds, names)
    uses = pd.DataFrame([(k, n, e) for k, (own, n) in enumerate(sets.items()) for e in own], columns=["kind", "n", "emote"])
    p = np.arange(1.0, len(names) + 1)
    assert emote_meaning._shared_product(numbered, len(names))(p) == pytest.approx(emote_meaning._local_product(uses, names)(p))
    before = {*Path(messages.sparkSession.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()}
    emote_meaning.own_effects(messages, lists, most_local=0)
    after = {*Path(messages.sparkSession.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()}
    assert len(after - before) <= 1  # the sets alone are kept, and nothing for each round


def test_certainty_reads_the_messages_once(chat):
    messages, lists, _ = chat
    read = messages.sparkSession.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(sentiment):
        read.add(1)
        return sentiment

    once = messages.localCheckpoint().withColumn("sentiment", counted.asNondeterministic()("sentiment"))
    emote_meaning.meaning_certainty(once, lists).collect()
    assert 0 < read.value <= messages.count()
