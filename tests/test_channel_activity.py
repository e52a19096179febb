"""Hourly channel activity and repeated-text share on small hand-built rows,
checked against plain Python counts over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from chatterlens.operators import profiles

SCHEMA = "channel string, user string, time string, message string, sentiment double"

# Made-up chat rows for the test, including odd ones: NULL channel, NULL user,
# NULL and empty text, malformed and out-of-range clock times, repeated rows.
ROWS = [
    ("a", "u1", "00:00:01", "hype", 0.5),
    ("a", "u1", "00:59:59", "hype", 0.5),
    ("a", "u2", "00:10:00", "hype", 0.5),
    ("a", None, "00:10:00", "hype", -0.5),
    ("a", "u3", "23:59:59", "hype", 0.0),
    ("a", "u3", "23:59:59", "hype", 0.0),
    ("a", "u4", "24:00:00", "late", 0.25),
    ("a", "u4", "7:05:00", "short hour", 0.25),
    ("a", "u5", None, None, 0.0),
    ("a", "u5", "12:00:00", "", 0.0),
    ("a", "u5", "12:00:00", "", 0.0),
    ("b", "u1", "12:30:00", "gg", -1.0),
    ("b", "u1", "12:30:00", "gg", -1.0),
    ("b", "u6", "12:60:00", "gg", 1.0),
    ("b", "u7", "13:00:00", "hype", 0.75),
    (None, "u8", "12:00:00", "hype", 0.5),
]

CLOCK = re.compile(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")


@pytest.fixture(scope="module")
def rows_df(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_hourly_channel_activity_matches_brute_force(rows_df):
    groups = defaultdict(list)
    for channel, user, time, _, sentiment in ROWS:
        if channel is not None and time is not None and CLOCK.match(time):
            groups[(channel, int(time[:2]))].append((user, sentiment))
    expected = {
        key: (len(v), len({u for u, _ in v if u is not None}), sum(s for _, s in v) / len(v))
        for key, v in groups.items()
    }
    got = {
        (r["channel"], r["hour"]): (r["messages"], r["chatters"], r["avg_sentiment"])
        for r in profiles.hourly_channel_activity(rows_df).collect()
    }
    assert got.keys() == expected.keys()
    for key, (n, users, avg) in expected.items():
        assert got[key][:2] == (n, users)
        assert got[key][2] == pytest.approx(avg)


def test_repeated_text_share_matches_brute_force(rows_df):
    min_repeats = 2
    texts = defaultdict(list)
    for channel, _, _, message, sentiment in ROWS:
        if channel is not None and message is not None:
            texts[(channel, message)].append(sentiment)
    per = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for (channel, _), sentiments in texts.items():
        acc = per[channel]
        acc[0] += len(sentiments)
        acc[2] += sum(sentiments)
        if len(sentiments) >= min_repeats:
            acc[1] += len(sentiments)
            acc[3] += sum(sentiments)
    got = {r["channel"]: r for r in profiles.repeated_text_share(rows_df, min_repeats).collect()}
    assert got.keys() == per.keys()
    for channel, (n, rep, s_all, s_rep) in per.items():
        row = got[channel]
        assert (row["messages"], row["repeated_messages"]) == (n, rep)
        assert row["repeated_share"] == pytest.approx(rep / n)
        assert row["avg_sentiment"] == pytest.approx(s_all / n)
        if rep:
            assert row["avg_sentiment_repeated"] == pytest.approx(s_rep / rep)
        else:
            assert row["avg_sentiment_repeated"] is None


def test_repeated_text_share_counts_hot_text_whole(spark):
    hot = [("hot", f"u{i % 7}", "10:00:00", "chant", 1.0) for i in range(3000)]
    cold = [("hot", "u1", "10:00:00", f"line {i}", -1.0) for i in range(1500)]
    df = spark.createDataFrame(hot + cold, SCHEMA).repartition(8)
    row = profiles.repeated_text_share(df).collect()[0]
    assert (row["messages"], row["repeated_messages"]) == (4500, 3000)
    assert row["avg_sentiment_repeated"] == pytest.approx(1.0)
    assert row["avg_sentiment"] == pytest.approx((3000 - 1500) / 4500)


DAILY_SCHEMA = "channel string, date string, sentiment double"

# Made-up dated rows: gaps longer than the window, an impossible day, a
# malformed date, a NULL sentiment and a NULL channel.
DAILY_ROWS = [
    ("a", "2021-01-01", 1.0),
    ("a", "2021-01-01", 0.0),
    ("a", "2021-01-03", -1.0),
    ("a", "2021-01-07", 0.5),
    ("a", "2021-01-08", None),
    ("a", "2021-01-20", 0.25),
    ("a", "2021-02-30", 1.0),
    ("a", "2021-1-05", 1.0),
    ("b", "2020-12-31", -0.5),
    ("b", "2021-01-06", 0.5),
    (None, "2021-01-01", 1.0),
]


def test_daily_channel_sentiment_matches_brute_force(spark):
    import datetime as dt

    def real_day(text):
        try:
            return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
        except ValueError:
            return None

    days = defaultdict(list)
    for channel, date, sentiment in DAILY_ROWS:
        day = real_day(date)
        if channel is not None and day is not None:
            days[(channel, day)].append(sentiment)

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    expected = {}
    for (channel, day), values in days.items():
        window = [
            v
            for (c, d), vs in days.items()
            if c == channel and 0 <= (day - d).days < 7
            for v in vs
        ]
        expected[(channel, day)] = (len(values), mean(values), mean(window))

    df = spark.createDataFrame(DAILY_ROWS, DAILY_SCHEMA).repartition(3)
    got = {
        (r["channel"], r["day"]): (r["messages"], r["avg_sentiment"], r["avg_sentiment_7d"])
        for r in profiles.daily_channel_sentiment(df).collect()
    }
    assert got.keys() == expected.keys()
    for key, (n, avg, avg7) in expected.items():
        assert got[key][0] == n
        for g, e in zip(got[key][1:], (avg, avg7)):
            if e is None:
                assert g is None
            else:
                assert g == pytest.approx(e)
