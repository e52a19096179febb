"""Plan shape: column pruning at the scan, no Python in the baseline path,
top-k without a global sort, bounded broadcasts."""

from __future__ import annotations

from chatterlens.plans import channels, emotes, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_channel_stats_reads_only_the_line_text(spark, sf001):
    text = channels.channel_stats(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:string>" in text


def test_baseline_jobs_stay_in_the_jvm(spark, sf001):
    for df in (channels.channel_stats(spark, sf001), emotes.emote_sentiment(spark, sf001),
               users.user_stats(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_uses_a_bounded_top_k(spark, sf001):
    text = channels.most_positive_channels(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_emote_lists_are_broadcast_after_size_check(spark, sf001):
    text = emotes.match_emotes(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text
