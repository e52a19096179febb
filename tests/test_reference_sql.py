"""Each job whose result plain SQL can state is compared, row for row, with
its DuckDB reference statement on the sf0.01 tables and on the odd tables
(nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from chatterlens.plans import arrivals, channels, correlations, emotes, lookups, messages, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

JOBS = {
    "baseline_sentiment": messages.baseline_sentiment,
    "read_first_log_files": messages.read_first_log_files,
    "compact_channel_logs": messages.compact_channel_logs,
    "quarantined_chat_lines": messages.quarantined_chat_lines,
    "channel_stats": channels.channel_stats,
    "most_positive_channels": channels.most_positive_channels,
    "most_negative_channels": channels.most_negative_channels,
    "channel_sentiment_extremes": channels.channel_sentiment_extremes,
    "rank_channels": channels.rank_channels,
    "channel_sentiment_histogram": channels.channel_sentiment_histogram,
    "normalize_metadata": lookups.normalize_metadata,
    "parse_emote_lists": lookups.parse_emote_lists,
    "upsert_emote_lists": lookups.upsert_emote_lists,
    "upsert_channel_metadata": lookups.upsert_channel_metadata,
    "attach_metadata": channels.attach_metadata,
    "attach_emote_counts": channels.attach_emote_counts,
    "channel_audience_profile": channels.channel_audience_profile,
    "channel_join_coverage": channels.channel_join_coverage,
    "corr_uniqueness_sentiment": correlations.corr_uniqueness_sentiment,
    "corr_activity_sentiment": correlations.corr_activity_sentiment,
    "corr_viewers_sentiment": correlations.corr_viewers_sentiment,
    "corr_watchtime_sentiment": correlations.corr_watchtime_sentiment,
    "corr_emote_count_sentiment": correlations.corr_emote_count_sentiment,
    "corr_emote_count_sentiment_lists_only": correlations.corr_emote_count_sentiment_lists_only,
    "emote_sentiment": emotes.emote_sentiment,
    "emote_sentiment_first_word": emotes.emote_sentiment_first_word,
    "emote_usage_by_channel": emotes.emote_usage_by_channel,
    "explode_emotes": emotes.explode_emotes,
    "most_positive_emotes": emotes.most_positive_emotes,
    "most_negative_emotes": emotes.most_negative_emotes,
    "rank_emotes": emotes.rank_emotes,
    "emote_sentiment_histogram": emotes.emote_sentiment_histogram,
    "channel_daily_sentiment": channels.channel_daily_sentiment,
    "log_arrival_delays": arrivals.log_arrival_delays,
    "channel_hourly_activity": channels.channel_hourly_activity,
    "repeated_text_share": channels.repeated_text_share,
}


def test_every_statement_has_a_job():
    assert set(reference_sql.all_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    cols, expected = duckdb_rows(tables_dir, reference_sql.all_queries()[name])
    result = JOBS[name](spark, tables_dir)
    assert result.columns == cols
    assert_same_rows(result, cols, expected)
