"""Sessions, mood regression, unlisted emotes, sharing and conversion of results.

All channels, users, messages and figures here are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from chatterlens.operators import emotes, sessions, stats
from chatterlens.plans import reports


def test_sessions_match_a_walk_through_the_messages(spark):
    rng, rows = random.Random(3), []
    for channel in ("a", "b", "B "):
        at = datetime(2024, 3, 30, 22)
        for _ in range(300):
            at += timedelta(seconds=rng.choice([0, 1, 59, 600, 1799, 1800, 1801, 5000]))
            rows.append((at, channel, f"u{rng.randrange(4)}", rng.random()))
    want, last = {}, {}
    for at, channel, user, score in rows:
        if channel not in last or at - last[channel][1] > timedelta(minutes=30):
            last[channel] = (at, at)
        begin = last[channel][0]
        last[channel] = (begin, at)
        want.setdefault((channel, begin), []).append((at, user, score))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "ts timestamp_ntz, channel string, user string, sentiment double").repartition(5)
    got = {(r.channel, r.session_start): r for r in sessions.chat_sessions(df).collect()}
    assert got.keys() == want.keys()
    for key, own in want.items():
        assert (got[key].session_end, got[key].total_messages, got[key].total_chatters) == (own[-1][0], len(own), len({u for _, u, _ in own}))
        assert got[key].avg_sentiment == pytest.approx(np.mean([s for *_, s in own]))
    assert sessions.chat_sessions(df.limit(0)).count() == 0


def test_standardised_slopes_match_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3)) * [1, 1000, 1e-3]
    y = x @ [0.5, -0.001, 300] + rng.normal(size=40)
    rows = [(float(b), *map(float, a)) for a, b in zip(x, y, strict=True)]
    schema, factors = "y double, a double, b double, c double", ("a", "b", "c")
    z = [(v - v.mean(axis=0)) / v.std(axis=0) for v in (x, y)]
    slopes = np.linalg.lstsq(z[0], z[1], rcond=None)[0]
    got = stats.standardised_slopes(spark.createDataFrame([*rows, (None, 1.0, 2.0, 3.0)], schema), "y", factors).collect()
    assert [r.factor for r in got] == list(factors) and {r.n for r in got} == {40}
    assert [r.coefficient for r in got] == pytest.approx(slopes)
    assert got[0].r2 == pytest.approx(1 - np.mean((z[1] - z[0] @ slopes) ** 2))
    constant, dependent = [(r[0], r[1], 5.0, r[3]) for r in rows], [(r[0], r[1], 2 * r[1], r[3]) for r in rows]
    for odd in (rows[:3], [], constant, dependent):
        got = stats.standardised_slopes(spark.createDataFrame(odd, schema), "y", factors).collect()
        assert [(r.coefficient, r.r2, r.n) for r in got] == [(None, None, len(odd))] * 3


def test_unlisted_emotes_are_those_of_other_channels(spark):
    lists = spark.createDataFrame([("a", ["Kappa", ":)"], 2), ("a", ["Pog"], 1), ("b", ["Kappa", "Kappa"], 2)], "channel string, emotes array<string>, length int")
    said = [("a", "Kappa Pog", 1.0), ("b", "Pog  Pog Kappa", 0.5), ("b", "Pog", -0.5), ("b", "pog Pog,", 1.0), ("c", ":) Kappa", 0.25), (None, "Pog", 1.0), ("c", None, 1.0)]
    got = emotes.unlisted_emote_use(spark.createDataFrame(said, "channel string, message string, sentiment double"), lists)
    assert {(r.channel, r.emote, r.n_messages, r.avg_sentiment) for r in got.collect()} == {("b", "Pog", 2, 0.0), ("c", ":)", 1, 0.25), ("c", "Kappa", 1, 0.25)}


def test_shared_tables_hold_no_identifiers(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = ["[2024-01-01 10:00:00] #c1 ann: hi", "[2024-01-01 10:00:00] #c1 bob: hi", "[2024-01-01 10:00:01] #c1", ""]
    (tmp_path / "logs/c1-2024-01-01-0.txt").write_text("\n".join(lines))
    shared = reports.share_tables(spark, reports.ReportInputs(str(tmp_path / "logs"), "", ""), str(tmp_path / "out"))
    assert shared.columns == ["channel", "message", "sentiment"]
    assert sorted((r.channel, r.message or "") for r in shared.collect()) == [("c1", ""), ("c1", "hi"), ("c1", "hi")]
    users = spark.read.parquet(str(tmp_path / "out/users"))
    assert users.columns == ["avg_sentiment", "total_messages", "uniq_messages", "uniqueness"] and users.count() == 2
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"messages", "users"}


def test_saved_results_become_ranked_csv(spark, tmp_path):
    saved = {
        "emotes": '{"emote":"b","avg(sentiment)":0.5}\n{"emote":"","avg(sentiment)":0.5}\n{"emote":"None"}\n{"emote":" É","avg_sentiment":0.75}\n',
        "channels": '{"channel":"c1","avg_sentiment":-0.5,"total_chatters":1,"total_messages":2}\n',
        "users": '{"user":"x","avg_sentiment":0.5,"total_messages":2,"uniq_messages":1,"uniqueness":0.5}\n' * 2,
    }
    for name, text in saved.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text(text, encoding="utf-8")
    got = reports.convert_saved_results(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("channels", 1, "c1", -0.5), ("emotes", 1, " É", 0.75), ("emotes", 2, "", 0.5), ("emotes", 3, "b", 0.5), ("emotes", 4, "None", None)], key=str)
    users = spark.read.option("header", True).csv(str(tmp_path / "out/users"))
    assert "user" not in users.columns and users.count() == 2
