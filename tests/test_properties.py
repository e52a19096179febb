"""Properties over generated log lines: results ignore partitioning, counts
obey their laws, repeating an emote inside a message changes nothing.  The
users, channels and texts are made up for the tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatterlens.operators import emotes, parse, profiles, stats

WORDS = ["Kappa", "Pog", "hi", "gg", "Kappa!", "pog", "", "日本"]
line = st.builds(
    lambda ch, user, words: f"[2024-01-01 10:00:00] #{ch} {user}: {' '.join(words)}",
    st.sampled_from(["a", "b", "c", "A"]),
    st.sampled_from(["ann", "bob", "Cy", "é"]),
    st.lists(st.sampled_from(WORDS), min_size=0, max_size=5),
)
odd_line = st.sampled_from(["", " ", "[2024-01-01 10:00:00] #a ann:", "garbage", "[d t] #b"])
logs = st.lists(st.one_of(line, odd_line), min_size=1, max_size=40)
LISTS = [("a", "['Kappa', 'Pog']"), ("b", "['Kappa']"), ("b", "['gg', 'Kappa']"), ("c", "[]")]

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, values, partitions):
    rows = [("f-1.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(partitions)


@SETTINGS
@given(values=logs)
def test_profiles_ignore_partitioning_and_obey_count_laws(spark, values):
    one = parse.parse_chat_lines(frame(spark, values, 1))
    many = parse.parse_chat_lines(frame(spark, values, 5))
    ch1 = sorted(profiles.channel_stats(one).collect())
    assert ch1 == sorted(profiles.channel_stats(many).collect())
    assert sorted(profiles.user_stats(one).collect()) == sorted(profiles.user_stats(many).collect())
    with_user = one.where("channel is not null and user is not null").count()
    assert sum(r["total_messages"] for r in ch1) == with_user
    assert all(r["total_chatters"] <= r["total_messages"] for r in ch1)
    for r in profiles.user_stats(one).collect():
        assert 0 <= r["uniqueness"] <= 1


@SETTINGS
@given(values=logs)
def test_emote_counts_ignore_partitioning_and_repeats(spark, values):
    lists = emotes.parse_emote_lists(spark.createDataFrame(LISTS, "channel string, emotelist string"))
    base = emotes.emote_sentiment(emotes.emote_pairs(parse.parse_chat_lines(frame(spark, values, 1)), lists))
    split = emotes.emote_sentiment(emotes.emote_pairs(parse.parse_chat_lines(frame(spark, values, 4)), lists))
    assert sorted(base.collect()) == sorted(split.collect())
    doubled = [v.replace("Kappa ", "Kappa Kappa ") for v in values]
    msgs = parse.parse_chat_lines(frame(spark, doubled, 3))
    counts = {r["emote"]: r["n_messages"] for r in emotes.emote_sentiment(emotes.emote_pairs(msgs, lists)).collect()}
    assert counts == {r["emote"]: r["n_messages"] for r in base.collect()}


@SETTINGS
@given(vals=st.lists(st.one_of(st.none(), st.floats(-0.5, 0.5)), max_size=60))
def test_histogram_counts_sum_to_in_range_values(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = stats.histogram(df, "x").collect()
    assert len(rows) == 50
    assert sum(r["count"] for r in rows) == sum(1 for v in vals if v is not None and -0.2 <= v <= 0.2)
