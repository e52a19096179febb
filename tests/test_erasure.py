"""Erasing users from stored tables.  All users, channels and lines here are made up for the test."""

from __future__ import annotations

from chatterlens.operators import erasure, parse, profiles

LINES = [
    "[2024-01-01 10:00:00] #one ann: hi", "[2024-01-01 10:00:00] #one ann: hi", "[2024-01-01 10:00:01] #one bob: ask ann", "[2024-01-01 10:00:02] #two cat: yo",
    "[2024-01-01 10:00:03] #lone a:nn: bye", "[2024-01-01T10:00:03Z] #one ann: iso", "[2024-01-01  10:00:03] #one bob: ann", "cut by ann", "cut by Ann", "cut by annie", " ", "::ann:",
]


def _tables(spark):
    lines = spark.createDataFrame([("f", k, v) for k, v in enumerate(LINES)], "file_name string, line_no bigint, value string")
    classified = parse.validate_chat_lines(lines)
    messages = parse.valid_messages(classified)
    return erasure.ChatTables(messages, parse.quarantined_lines(classified), profiles.channel_stats(messages), profiles.user_stats(messages))


def _rows(tables):
    return [sorted(map(tuple, df.collect()), key=str) for df in (tables.messages, tables.quarantine, tables.channels, tables.users)]


def test_nothing_of_a_user_is_left_and_the_rest_stays(spark, tmp_path):
    stored = _tables(spark)
    ann = stored.messages.where("line_no = 0").select("user")
    left = erasure.erase_users(stored, ann)
    assert sorted(r.line_no for r in left.messages.collect()) == [2, 3]
    assert sorted(r.value for r in left.quarantine.collect()) == [" ", "cut by Ann", "cut by annie"]
    assert _rows(left)[2:] == [sorted(map(tuple, f(left.messages).collect()), key=str) for f in (profiles.channel_stats, profiles.user_stats)]
    assert {r.channel for r in left.channels.collect()} == {"one", "two"}
    digest = ann.first().user
    assert not any(digest in str(rows) for rows in _rows(left))
    erasure.write_tables(left, str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"messages", "quarantine", "channels", "users"}


def test_repeated_and_unknown_requests_change_nothing(spark):
    stored = _tables(spark)
    ann = stored.messages.where("line_no = 0").select("user")
    once = erasure.erase_users(stored, ann)
    assert _rows(erasure.erase_users(once, ann.union(ann))) == _rows(once)
    unknown = spark.createDataFrame([("nobody",), (None,)], "user string")
    assert _rows(erasure.erase_users(stored, unknown)) == _rows(stored) == _rows(erasure.erase_users(stored, unknown.limit(0)))
