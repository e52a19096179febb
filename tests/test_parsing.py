"""Line parsing, validation, pseudonyms and the baseline scorer.

The log lines, user names, channels and lists here are made up for the test."""

from __future__ import annotations

import hashlib


from chatterlens.functions import strip_first_cr
from chatterlens.operators import parse

SCHEMA = "file_name string, line_no bigint, value string"


def baseline(text: str) -> float:
    return int(hashlib.md5(f"7:{text}".encode("utf-8")).hexdigest()[:6], 16) / 2**23 - 1


def sha(name: str) -> str:
    return hashlib.sha224(name.encode("utf-8")).hexdigest()


def frame(spark, values):
    return spark.createDataFrame([("f-1.txt", i + 1, v) for i, v in enumerate(values)], SCHEMA)


def test_short_line_keeps_row_with_null_message(spark):
    row = parse.parse_chat_lines(frame(spark, ["[2024-01-01 10:00:00] #c u:"])).first()
    assert (row["date"], row["time"], row["channel"], row["user"]) == ("2024-01-01", "10:00:00", "c", sha("u"))
    assert row["message"] is None and row["sentiment"] is None


def test_message_is_rest_of_line_or_first_word(spark):
    v = ["[2024-01-01 10:00:00] #c u: a  b: #x"]
    assert parse.parse_chat_lines(frame(spark, v)).first()["message"] == "a  b: #x"
    assert parse.parse_chat_lines(frame(spark, v), first_word_only=True).first()["message"] == "a"
    doubled = ["[2024-01-01 10:00:00] #c u:  lead"]
    assert parse.parse_chat_lines(frame(spark, doubled), first_word_only=True).first()["message"] == ""


def test_every_marker_character_is_deleted(spark):
    row = parse.parse_chat_lines(frame(spark, ["[[2024-01-01 10:00:00]] ##c u:v: hi"])).first()
    assert (row["date"], row["time"], row["channel"], row["user"]) == ("2024-01-01", "10:00:00", "c", sha("uv"))


def test_pseudonym_matches_hashlib_for_unicode(spark):
    rows = parse.parse_chat_lines(frame(spark, ["[d t] #c é: x", "[d t] #c Abc1: x", "[d t] #c abc1: x"])).collect()
    assert [r["user"] for r in rows] == [sha("é"), sha("Abc1"), sha("abc1")]


def test_baseline_score_is_seeded_md5(spark):
    texts = ["hello", "", "日本 wait", "x" * 5000]
    rows = parse.parse_chat_lines(frame(spark, [f"[d t] #c u: {t}" for t in texts])).collect()
    for r, t in zip(rows, texts):
        assert r["sentiment"] == baseline(t)
        assert -1 <= r["sentiment"] < 1


def test_equal_texts_score_equally_under_any_partitioning(spark):
    values = [f"[d t] #c u{i}: same text" for i in range(200)]
    df = frame(spark, values).repartition(7)
    assert parse.parse_chat_lines(df).select("sentiment").distinct().count() == 1


def test_carriage_returns_and_blank_lines(spark):
    df = spark.createDataFrame([("x\r",), ("a\rb\r",), ("\r",), ("",), (" ",)], "value string")
    got = [r[0] for r in df.select(strip_first_cr(df.value)).collect()]
    assert got == ["x", "ab\r", "", "", " "]
    parsed = parse.parse_chat_lines(frame(spark, ["x\r", "\r", "", " "]))
    assert parsed.count() == 2


def classify(spark, values):
    rows = parse.validate_chat_lines(frame(spark, values)).collect()
    by_line = {r["line_no"]: r["is_valid"] for r in rows}
    return {v: by_line[i + 1] for i, v in enumerate(values)}


def test_validation_accepts_only_well_formed_lines(spark):
    good = [
        "[2024-01-01 10:00:00] #c u: hello",
        "[2024-01-01 10:00:00] #c u: ",
        "[2024-02-29 23:59:59] #c name:x: colons inside",
        "[2024-01-01 10:00:00] #c u: stray\rinside\r",
    ]
    bad = [
        "[2024-01-01T10:00:00Z] #c u: iso stamp",
        "[2024-01-01 10:00:00]  #c u: two spaces",
        "[2024-01-01 10:00:00] #c u:",
        "[2024-01-01 10:00:00] #c name:x:: extra colon",
        "[2024-01-01 10:00:00] #c u no colon",
        "[2024-02-30 10:00:00] #c u: no such day",
        "[2024-01-01 10:00:60] #c u: second sixty",
        "[2024-01-01 24:00:00] #c u: hour 24",
        "[2024-03-11 21:1",
        "[2024-01-01 10:00:00] # u: empty channel",
        " ",
    ]
    got = classify(spark, good + bad)
    assert all(got[v] for v in good)
    assert not any(got[v] for v in bad)


def test_ingest_splits_rows_between_messages_and_quarantine(spark):
    values = ["[2024-01-01 10:00:00] #c u:v: hi\r", "", "garbage", "[2024-01-01 10:00:00] #c u: hi"]
    classified = parse.validate_chat_lines(frame(spark, values))
    msgs = parse.valid_messages(classified).collect()
    quarantined = parse.quarantined_lines(classified).collect()
    assert len(msgs) + len(quarantined) == 3
    assert msgs[0]["channel"] == "c" and msgs[0]["user"] == sha("uv") and msgs[0]["message"] == "hi"
    assert str(msgs[0]["ts"]) == "2024-01-01 10:00:00"
    assert [q["value"] for q in quarantined] == ["garbage"]


def test_user_names_are_distinct_and_case_sensitive(spark):
    values = ["[d t] #c Abc1: x", "[d t] #c abc1: y", "[d t] #c abc1: z", "short"]
    got = {r["user_name"]: r["user"] for r in parse.user_names(frame(spark, values)).collect()}
    assert got == {"Abc1": sha("Abc1"), "abc1": sha("abc1")}
