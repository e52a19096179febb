"""Emote-list parsing and matching rules.

The log lines, user names, channels and lists here are made up for the test."""

from __future__ import annotations

import pytest

from chatterlens.operators import emotes

MSG = "file_name string, line_no bigint, channel string, message string, sentiment double"


def parsed(spark, texts):
    df = spark.createDataFrame([("c", t) for t in texts], "channel string, emotelist string")
    return {r["emotes"] and tuple(r["emotes"]): r["length"] for r in emotes.parse_emote_lists(df).collect()}


def test_list_entries_keep_punctuation_quotes_and_duplicates(spark):
    got = parsed(spark, ["['a,b', 'c']", "[\"it's\", 'x']", "['A', 'A']", "[':)', '<3', 'Yes,Chef']"])
    assert got == {("a,b", "c"): 2, ("it's", "x"): 2, ("A", "A"): 2, (":)", "<3", "Yes,Chef"): 3}


@pytest.mark.parametrize("text", ["[]", None, "broken", "[unavailable]", "['Noodled', 'kupiSpin'",
                                  "['a', 'b',", "[\"plain\"]", "['a','b']", "[1, 2]"])
def test_unusable_lists_are_dropped(spark, text):
    assert parsed(spark, [text]) == {}


def matches(spark, message, emote_list, channel="c", list_channel="c"):
    msgs = spark.createDataFrame([("f", 1, channel, message, 0.5)], MSG)
    lists = emotes.parse_emote_lists(
        spark.createDataFrame([(list_channel, emote_list)], "channel string, emotelist string"))
    rows = emotes.match_emotes(emotes.attach_emote_lists(msgs, lists)).collect()
    return [list(r["emotes_in_msg"]) for r in rows]


def test_matching_is_whole_token_and_case_sensitive(spark):
    assert matches(spark, "Pog! pog Kappa Kappa  Sadge", "['Pog', 'Kappa', 'Sadge']") == [["Kappa", "Sadge"]]
    assert matches(spark, "Pog\tKappa", "['Pog', 'Kappa']") == []
    assert matches(spark, "Kappa", "['Kappa']", channel="c", list_channel="C") == []


def test_two_list_rows_multiply_messages(spark):
    msgs = spark.createDataFrame([("f", 1, "c", "Kappa hi", 0.25), ("f", 2, "c", "Kappa hi", 0.25)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame(
        [("c", "['Kappa']"), ("c", "['Kappa', 'hi']")], "channel string, emotelist string"))
    pairs = emotes.emote_pairs(msgs, lists)
    got = {r["emote"]: (r["n_messages"], r["avg_sentiment"]) for r in emotes.emote_sentiment(pairs).collect()}
    assert got == {"Kappa": (4, 0.25), "hi": (2, 0.25)}
    by_channel = emotes.emote_usage_by_channel(pairs).collect()
    assert sum(r["n_messages"] for r in by_channel) == 6


def test_counted_words_give_the_figures_of_matched_messages(spark):
    msgs = spark.createDataFrame([
        ("f", 1, "c", "Kappa hi Kappa", 0.25), ("f", 2, "c", "hi", None), ("f", 3, "d", "Kappa  Pog", -0.5),
        ("f", 4, "d", None, 0.5), ("f", 5, None, "Kappa", 0.5), ("f", 6, "d", "", 0.5), ("f", 7, "e", "Kappa", 0.5)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame(
        [("c", "['Kappa']"), ("c", "['Kappa', 'hi', 'hi']"), ("d", "['Pog', 'Kappa', '']")], "channel string, emotelist string"))
    pairs = emotes.emote_pairs(msgs, lists)
    for by, expected in ((["emote"], emotes.emote_sentiment(pairs)), (["channel", "emote"], emotes.emote_usage_by_channel(pairs))):
        got = emotes.count_emote_use(msgs, lists, by)
        assert got.columns == expected.columns
        assert sorted(got.collect()) == sorted(expected.collect())
    none = emotes.count_emote_use(msgs.limit(0), lists, ["emote"])
    assert none.isEmpty()


def test_salted_join_beyond_broadcast_limit_gives_same_rows(spark):
    from chatterlens.operators.joins import lookup_join

    msgs = spark.createDataFrame([("f", i, "hot" if i % 3 else f"c{i % 5}", "Kappa", 0.1) for i in range(300)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame(
        [("hot", "['Kappa']"), ("c0", "['Kappa']"), ("c1", "['x']")], "channel string, emotelist string"))
    small = lookup_join(msgs, lists, ["channel"], salt_from=["file_name", "line_no"])
    salted = lookup_join(msgs, lists, ["channel"], salt_from=["file_name", "line_no"], max_broadcast_bytes=0,
                         salt_buckets=7)
    assert "_salt" not in salted.columns
    assert sorted(small.collect()) == sorted(salted.select(*small.columns).collect())


def test_salted_join_on_real_messages_matches_broadcast(spark, sf001):
    from chatterlens.operators.joins import hot_keys, lookup_join
    from chatterlens.plans import inputs

    msgs = inputs.messages(spark, sf001).where("message is not null").select(
        "file_name", "line_no", "channel", "message", "sentiment")
    lists = inputs.emote_lists(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    # With 32 partitions the channel holding a tenth of all lines is hot.
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        assert hot_keys(msgs, ["channel"]).count() >= 1
        plain = lookup_join(msgs, lists, ["channel"], salt_from=["file_name", "line_no"])
        salted = lookup_join(msgs, lists, ["channel"], salt_from=["file_name", "line_no"], max_broadcast_bytes=0)
        assert plain.exceptAll(salted).isEmpty() and salted.exceptAll(plain).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_long_lists_and_backslashes_parse(spark):
    names = [f"emote{k}" for k in range(50_000)]
    long = "[" + ", ".join(f"'{n}'" for n in names) + "]"
    assert parsed(spark, [long, "['\\o/', 'Pog']"]) == {tuple(names): 50_000, ("\\o/", "Pog"): 2}


def test_emotes_found_by_word_are_those_searched_in_lists(spark, odd_dir):
    from chatterlens.plans import inputs

    made_up = spark.createDataFrame(
        [("f", 1, "c", "Kappa hi Kappa", 0.25)] * 3 + [("f", 2, "c", "hi", None), ("f", 3, "d", "Pog  \tKappa Pog", -0.5), ("f", 4, "d", None, 0.5), ("f", 5, None, "Kappa", 0.5)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame(
        [("c", "['Kappa']"), ("c", "['Kappa']"), ("c", "['hi', 'Kappa', 'hi']"), ("d", "['Pog', '']")], "channel string, emotelist string"))
    for msgs, own in ((made_up, lists), (inputs.messages(spark, odd_dir), inputs.emote_lists(spark, odd_dir)), (made_up.limit(0), lists)):
        expected = emotes.match_emotes(emotes.attach_emote_lists(msgs, own))
        found = emotes.find_emotes(msgs, own)
        assert found.columns == expected.columns
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
        pairs, searched = emotes.emote_pairs(msgs, own), emotes.explode_emotes(expected)
        assert pairs.columns == searched.columns and sorted(pairs.collect(), key=str) == sorted(searched.collect(), key=str)


def test_messages_are_not_searched_for_each_name_of_a_list(spark):
    msgs = spark.createDataFrame([("f", 1, "c", "Kappa", 0.25)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame([("c", "['Kappa']")], "channel string, emotelist string"))
    for found in (emotes.find_emotes(msgs, lists), emotes.emote_pairs(msgs, lists)):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "array_intersect" not in plan and "BroadcastHashJoin" in plan


def test_large_lists_meet_each_message_once_and_find_the_same(spark):
    made_up = spark.createDataFrame(
        [("f", k, "c", "Kappa hi Kappa a b c", 0.25) for k in range(40)] + [("f", 90, "c", "Pog", None)] * 2 + [("f", 91, "d", "Pog  \tKappa é Pog", -0.5), ("f", 92, "d", None, 0.5), ("f", 93, None, "Kappa", 0.5)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame(
        [("c", "['Kappa', 'Pog']"), ("c", "['Kappa', 'Pog']"), ("c", "['hi', 'Kappa', 'hi']"), ("d", "['é', 'Pog', '']")], "channel string, emotelist string"))
    for find in (emotes.find_emotes, emotes.emote_uses):
        small, large = find(made_up, lists), find(made_up, lists, max_broadcast_bytes=0)
        assert sorted(large.collect(), key=str) == sorted(small.select(*large.columns).collect(), key=str)
        assert "explode(array_distinct(array_remove(split(" not in large._jdf.queryExecution().optimizedPlan().toString()


def test_sets_of_emotes_are_found_without_shuffling_messages(spark, monkeypatch):
    msgs = spark.createDataFrame([("f", 1, "c", "Kappa hi Kappa", 0.25)] * 3 + [("f", 2, "c", "hi", None), ("f", 3, "d", "Pog Kappa", -0.5), ("f", 4, "d", None, 0.5), ("f", 5, None, "Kappa", 0.5)], MSG)
    lists = emotes.parse_emote_lists(spark.createDataFrame([("c", "['Kappa']"), ("c", "['Kappa']"), ("c", "['hi', 'Kappa', 'hi']"), ("d", "['Pog', '']")], "channel string, emotelist string"))
    want = sorted(((r.emotes_in_msg, r.sentiment) for r in emotes.find_emotes(msgs, lists).collect()), key=str)
    found = emotes.emote_sets(msgs, lists)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "message" in line for line in plan.splitlines()) and "BroadcastHashJoin" in plan
    large = emotes.emote_sets(msgs, lists, max_broadcast_bytes=0)
    monkeypatch.setattr(emotes, "LONG_LIST", 0)
    for rows in (found, large, emotes.emote_sets(msgs, lists)):
        assert sorted(((r.emotes_in_msg, r.sentiment) for r in rows.collect() for _ in range(r.lists)), key=str) == want
    assert emotes.emote_sets(msgs, lists.limit(0)).isEmpty()
