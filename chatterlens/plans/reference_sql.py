"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the
tests to cross-check the Spark plans on real tables.

The tables are expected as views named ``chat_log_lines``, ``channel_metadata``
and ``emote_lists``.  DuckDB has no SHA-224, so statements group users by the
cleaned user name, which the digest maps one to one; jobs whose output holds
the digest itself have no statement here.
"""

from __future__ import annotations

# Parsed messages: first CR removed, blank rows dropped, split at single
# spaces into at most five parts, and the seeded baseline score.
PARSED_MESSAGES = r"""
cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(value, chr(13)) > 0
              THEN substr(value, 1, strpos(value, chr(13)) - 1) || substr(value, strpos(value, chr(13)) + 1)
              ELSE value END AS value
  FROM chat_log_lines
),
parts AS (
  SELECT file_name, line_no, value, string_split(value, ' ') AS p FROM cleaned WHERE value <> ''
),
msg AS (
  SELECT file_name, line_no,
         replace(p[1], '[', '') AS date,
         replace(p[2], ']', '') AS time,
         replace(p[3], '#', '') AS channel,
         replace(p[4], ':', '') AS user_name,
         CASE WHEN len(p) >= 5 THEN array_to_string(p[5:], ' ') END AS message,
         CASE WHEN len(p) >= 5 THEN p[5] END AS first_word
  FROM parts
),
scored AS (
  SELECT *,
         ('0x' || substr(md5('7:' || message), 1, 6))::BIGINT::DOUBLE / 8388608::DOUBLE - 1::DOUBLE AS sentiment,
         ('0x' || substr(md5('7:' || first_word), 1, 6))::BIGINT::DOUBLE / 8388608::DOUBLE - 1::DOUBLE AS first_word_sentiment
  FROM msg
)"""

# Well-formed emote lists: quoted names, double quotes only around a name
# holding a single quote, separated by ", ".
PARSED_EMOTE_LISTS = r"""
lists AS (
  SELECT channel,
         list_transform(regexp_extract_all(emotelist, '''[^'']*''|"[^"]*"'),
                        lambda q: substr(q, 2, length(q) - 2)) AS emotes
  FROM emote_lists
  WHERE regexp_full_match(emotelist, '\[(?:''[^'']*''|"[^"'']*''[^"]*")(?:, (?:''[^'']*''|"[^"'']*''[^"]*"))*\]')
),
lists_n AS (SELECT channel, emotes, len(emotes)::INTEGER AS length FROM lists)"""

CHANNEL_STATS_CTE = r"""
channel_stats AS (
  SELECT channel, avg(sentiment) AS avg_sentiment,
         count(DISTINCT user_name) AS total_chatters, count(user_name) AS total_messages
  FROM scored WHERE channel IS NOT NULL GROUP BY channel
)"""

USER_STATS_CTE = r"""
user_stats AS (
  SELECT user_name, avg(sentiment) AS avg_sentiment, count(*) AS total_messages,
         count(DISTINCT message) AS uniq_messages,
         count(DISTINCT message)::DOUBLE / count(*) AS uniqueness
  FROM scored WHERE user_name IS NOT NULL GROUP BY user_name
)"""

METADATA_CTE = r"""
metadata AS (
  SELECT lower(channel) AS channel, TRY_CAST(average_viewers AS DOUBLE) AS average_viewers,
         TRY_CAST(watch_time_minutes AS DOUBLE) AS watch_time, snapshot_date
  FROM channel_metadata
)"""


def _emote_pairs(message: str, sentiment: str) -> str:
    return rf"""
attached AS (
  SELECT s.file_name, s.line_no, s.channel, s.{message} AS message, s.{sentiment} AS sentiment, l.emotes
  FROM scored s JOIN lists_n l ON s.channel = l.channel WHERE s.{message} IS NOT NULL
),
matched AS (
  SELECT file_name, line_no, channel, message, sentiment,
         list_sort(list_distinct(list_filter(string_split(message, ' '),
                   lambda t: t <> '' AND list_contains(emotes, t)))) AS emotes_in_msg
  FROM attached
),
pairs AS (
  SELECT file_name, line_no, channel, unnest(emotes_in_msg) AS emote, sentiment
  FROM matched WHERE len(emotes_in_msg) > 0
),
emote_stats AS (
  SELECT emote, avg(sentiment) AS avg_sentiment, count(*) AS n_messages FROM pairs GROUP BY emote
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _pearson(source: str, x: str, y: str) -> str:
    return rf"""
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS corr,
       count(*) AS n
FROM (SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y FROM {source}) t
WHERE x IS NOT NULL AND y IS NOT NULL"""


def _histogram(source: str) -> str:
    return rf"""
, edges AS (
  SELECT b::INTEGER AS bin, b * (0.4::DOUBLE / 50) - 0.2::DOUBLE AS lo, (b + 1) * (0.4::DOUBLE / 50) - 0.2::DOUBLE AS hi
  FROM range(50) t(b)
),
vals AS (SELECT avg_sentiment AS v FROM {source} WHERE avg_sentiment IS NOT NULL)
SELECT e.bin, e.lo, e.hi, count(v.v) AS count
FROM edges e LEFT JOIN vals v ON v.v >= e.lo AND (v.v < e.hi OR (e.bin = 49 AND v.v <= e.hi))
GROUP BY e.bin, e.lo, e.hi ORDER BY e.bin"""


def _top(source: str, key: str, direction: str, k: int) -> str:
    return rf"""
SELECT (row_number() OVER (ORDER BY avg_sentiment {direction} NULLS LAST, {key}))::INTEGER AS rank, *
FROM {source} ORDER BY avg_sentiment {direction} NULLS LAST, {key} LIMIT {k}"""


BASELINE_SENTIMENT = _with(PARSED_MESSAGES) + r"""
SELECT DISTINCT message, sentiment FROM scored WHERE message IS NOT NULL"""

CHANNEL_STATS = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + r"""
SELECT * FROM channel_stats"""

MOST_POSITIVE_CHANNELS = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + _top("channel_stats", "channel", "DESC", 10)
MOST_NEGATIVE_CHANNELS = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + _top("channel_stats", "channel", "ASC", 10)

CHANNEL_SENTIMENT_EXTREMES = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + rf"""
SELECT 'positive' AS side, * FROM ({_top("channel_stats", "channel", "DESC", 10)})
UNION ALL
SELECT 'negative' AS side, * FROM ({_top("channel_stats", "channel", "ASC", 10)})"""

RANK_CHANNELS = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + r"""
SELECT (row_number() OVER (ORDER BY avg_sentiment DESC NULLS LAST, channel))::INTEGER AS rank, *
FROM channel_stats"""

CHANNEL_SENTIMENT_HISTOGRAM = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE) + _histogram("channel_stats")

NORMALIZE_METADATA = _with(METADATA_CTE) + r"""
SELECT * FROM metadata"""

PARSE_EMOTE_LISTS = _with(PARSED_EMOTE_LISTS) + r"""
SELECT * FROM lists_n"""

ATTACH_METADATA = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE) + r"""
SELECT c.channel, c.avg_sentiment, c.total_chatters, c.total_messages, m.average_viewers, m.watch_time, m.snapshot_date
FROM channel_stats c JOIN metadata m ON c.channel = m.channel"""

ATTACH_EMOTE_COUNTS = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, PARSED_EMOTE_LISTS) + r"""
SELECT c.*, l.length FROM channel_stats c JOIN lists_n l ON c.channel = l.channel"""

CHANNEL_AUDIENCE_PROFILE = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE, PARSED_EMOTE_LISTS) + r"""
SELECT c.channel, c.avg_sentiment, c.total_chatters, c.total_messages, m.average_viewers, m.watch_time,
       m.snapshot_date, l.length
FROM channel_stats c JOIN metadata m ON c.channel = m.channel JOIN lists_n l ON c.channel = l.channel"""

CHANNEL_JOIN_COVERAGE = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE, PARSED_EMOTE_LISTS) + r"""
SELECT c.channel, c.total_messages,
       (SELECT count(*) FROM metadata m WHERE m.channel = c.channel) AS metadata_rows,
       (SELECT count(*) FROM lists_n l WHERE l.channel = c.channel) AS list_rows
FROM channel_stats c"""

CORR_UNIQUENESS_SENTIMENT = _with(PARSED_MESSAGES, USER_STATS_CTE) + _pearson("user_stats", "uniqueness", "avg_sentiment")
CORR_ACTIVITY_SENTIMENT = _with(PARSED_MESSAGES, USER_STATS_CTE) + _pearson("user_stats", "total_messages", "avg_sentiment")

_ATTACHED_METADATA = r"""
attached_metadata AS (
  SELECT c.*, m.average_viewers, m.watch_time FROM channel_stats c JOIN metadata m ON c.channel = m.channel
)"""

CORR_VIEWERS_SENTIMENT = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE, _ATTACHED_METADATA) + _pearson(
    "attached_metadata", "average_viewers", "avg_sentiment")
CORR_WATCHTIME_SENTIMENT = _with(PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE, _ATTACHED_METADATA) + _pearson(
    "attached_metadata", "watch_time", "avg_sentiment")
CORR_EMOTE_COUNT_SENTIMENT = _with(
    PARSED_MESSAGES, CHANNEL_STATS_CTE, METADATA_CTE, PARSED_EMOTE_LISTS, _ATTACHED_METADATA,
    r"""
profile AS (SELECT a.*, l.length FROM attached_metadata a JOIN lists_n l ON a.channel = l.channel)""",
) + _pearson("profile", "length", "avg_sentiment")
CORR_EMOTE_COUNT_SENTIMENT_LISTS_ONLY = _with(
    PARSED_MESSAGES, CHANNEL_STATS_CTE, PARSED_EMOTE_LISTS,
    r"""
counted AS (SELECT c.*, l.length FROM channel_stats c JOIN lists_n l ON c.channel = l.channel)""",
) + _pearson("counted", "length", "avg_sentiment")

_EMOTES = _with(PARSED_MESSAGES, PARSED_EMOTE_LISTS) + "," + _emote_pairs("message", "sentiment").lstrip()
_EMOTES_FIRST_WORD = _with(PARSED_MESSAGES, PARSED_EMOTE_LISTS) + "," + _emote_pairs(
    "first_word", "first_word_sentiment").lstrip()

EMOTE_SENTIMENT = _EMOTES + r"""
SELECT * FROM emote_stats"""

EMOTE_SENTIMENT_FIRST_WORD = _EMOTES_FIRST_WORD + r"""
SELECT * FROM emote_stats"""

EMOTE_USAGE_BY_CHANNEL = _EMOTES + r"""
SELECT channel, emote, avg(sentiment) AS avg_sentiment, count(*) AS n_messages FROM pairs GROUP BY channel, emote"""

EXPLODE_EMOTES = _EMOTES + r"""
SELECT * FROM pairs"""

MOST_POSITIVE_EMOTES = _EMOTES + _top("emote_stats", "emote", "DESC", 10)
MOST_NEGATIVE_EMOTES = _EMOTES + _top("emote_stats", "emote", "ASC", 10)

RANK_EMOTES = _EMOTES + r"""
SELECT (row_number() OVER (ORDER BY avg_sentiment DESC NULLS LAST, emote))::INTEGER AS rank, *
FROM emote_stats"""

EMOTE_SENTIMENT_HISTOGRAM = _EMOTES + _histogram("emote_stats")

READ_FIRST_LOG_FILES = r"""
WITH first_files AS (SELECT DISTINCT file_name FROM chat_log_lines ORDER BY file_name LIMIT 25)
SELECT file_name, line_no,
       CASE WHEN strpos(value, chr(13)) > 0
            THEN substr(value, 1, strpos(value, chr(13)) - 1) || substr(value, strpos(value, chr(13)) + 1)
            ELSE value END AS value
FROM chat_log_lines WHERE file_name IN (SELECT file_name FROM first_files)"""

COMPACT_CHANNEL_LOGS = r"""
SELECT split_part(file_name, '-', 1) AS channel,
       row_number() OVER (PARTITION BY split_part(file_name, '-', 1) ORDER BY file_name, line_no) AS seq,
       CASE WHEN strpos(value, chr(13)) > 0
            THEN substr(value, 1, strpos(value, chr(13)) - 1) || substr(value, strpos(value, chr(13)) + 1)
            ELSE value END AS value
FROM chat_log_lines"""

QUARANTINED_CHAT_LINES = _with(PARSED_MESSAGES) + r"""
SELECT file_name, line_no, value FROM cleaned
WHERE value <> '' AND NOT coalesce(
    regexp_full_match(value, '(?s)\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] #[^ ]+ [^ ]*[^ :]: .*')
    AND try_strptime(substr(value, 2, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND TRY_CAST(substr(value, 19, 2) AS INTEGER) < 60, false)"""

UPSERT_EMOTE_LISTS = r"""
SELECT channel, emotelist, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY fetched_at DESC, emotelist DESC NULLS LAST) AS r
  FROM emote_lists) WHERE r = 1"""

UPSERT_CHANNEL_METADATA = r"""
SELECT channel_key, channel, watch_time_minutes, stream_time_minutes, peak_viewers, average_viewers, followers,
       followers_gained, partnered, mature, language, snapshot_date
FROM (
  SELECT lower(channel) AS channel_key, *,
         row_number() OVER (PARTITION BY lower(channel) ORDER BY snapshot_date DESC, channel DESC NULLS LAST,
           watch_time_minutes DESC NULLS LAST, stream_time_minutes DESC NULLS LAST, peak_viewers DESC NULLS LAST,
           average_viewers DESC NULLS LAST, followers DESC NULLS LAST, followers_gained DESC NULLS LAST,
           partnered DESC NULLS LAST, mature DESC NULLS LAST, language DESC NULLS LAST) AS r
  FROM channel_metadata) WHERE r = 1"""


CHANNEL_DAILY_SENTIMENT = _with(PARSED_MESSAGES) + r""",
daily AS (
  SELECT channel, try_strptime(date, '%Y-%m-%d')::DATE AS day, count(*) AS messages,
         sum(sentiment) AS s, count(sentiment) AS c
  FROM scored
  WHERE channel IS NOT NULL AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2
)
SELECT channel, day, messages,
       CASE WHEN c > 0 THEN s / c END AS avg_sentiment,
       CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS avg_sentiment_7d
FROM daily
WINDOW w AS (PARTITION BY channel ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LOG_ARRIVAL_DELAYS = r"""
WITH tagged AS (
  SELECT collector,
         row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, collector) = 1 AS is_first,
         date_diff('day', try_strptime(regexp_extract(file_name, '^[^-]*-(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')::DATE,
                   arrived_at::DATE) AS delay_days
  FROM log_file_arrivals
)
SELECT collector, count(*) AS deliveries, count(*) FILTER (WHERE is_first) AS first_deliveries,
       count(*) - count(*) FILTER (WHERE is_first) AS redeliveries,
       count(*) FILTER (WHERE is_first AND delay_days >= 10) AS late_files,
       quantile_cont(delay_days, 0.5) FILTER (WHERE is_first) AS median_delay_days
FROM tagged GROUP BY collector"""


CHANNEL_HOURLY_ACTIVITY = _with(PARSED_MESSAGES) + r"""
SELECT channel, substr(time, 1, 2)::INTEGER AS hour, count(*) AS messages,
       count(DISTINCT user_name) AS chatters, avg(sentiment) AS avg_sentiment
FROM scored
WHERE channel IS NOT NULL AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
GROUP BY channel, hour"""

REPEATED_TEXT_SHARE = _with(PARSED_MESSAGES) + r""",
texts AS (
  SELECT channel, message, count(*) AS n, sum(sentiment) AS s
  FROM scored WHERE channel IS NOT NULL AND message IS NOT NULL GROUP BY channel, message
)
SELECT channel, sum(n)::BIGINT AS messages,
       coalesce(sum(n) FILTER (WHERE n >= 5), 0)::BIGINT AS repeated_messages,
       coalesce(sum(n) FILTER (WHERE n >= 5), 0)::DOUBLE / sum(n) AS repeated_share,
       sum(s) / sum(n) AS avg_sentiment,
       CASE WHEN coalesce(sum(n) FILTER (WHERE n >= 5), 0) > 0
            THEN sum(s) FILTER (WHERE n >= 5) / sum(n) FILTER (WHERE n >= 5) END AS avg_sentiment_repeated
FROM texts GROUP BY channel"""


def all_queries() -> dict[str, str]:
    """Statement per job name."""
    return {
        "baseline_sentiment": BASELINE_SENTIMENT,
        "channel_stats": CHANNEL_STATS,
        "most_positive_channels": MOST_POSITIVE_CHANNELS,
        "most_negative_channels": MOST_NEGATIVE_CHANNELS,
        "channel_sentiment_extremes": CHANNEL_SENTIMENT_EXTREMES,
        "rank_channels": RANK_CHANNELS,
        "channel_sentiment_histogram": CHANNEL_SENTIMENT_HISTOGRAM,
        "normalize_metadata": NORMALIZE_METADATA,
        "parse_emote_lists": PARSE_EMOTE_LISTS,
        "attach_metadata": ATTACH_METADATA,
        "attach_emote_counts": ATTACH_EMOTE_COUNTS,
        "channel_audience_profile": CHANNEL_AUDIENCE_PROFILE,
        "channel_join_coverage": CHANNEL_JOIN_COVERAGE,
        "corr_uniqueness_sentiment": CORR_UNIQUENESS_SENTIMENT,
        "corr_activity_sentiment": CORR_ACTIVITY_SENTIMENT,
        "corr_viewers_sentiment": CORR_VIEWERS_SENTIMENT,
        "corr_watchtime_sentiment": CORR_WATCHTIME_SENTIMENT,
        "corr_emote_count_sentiment": CORR_EMOTE_COUNT_SENTIMENT,
        "corr_emote_count_sentiment_lists_only": CORR_EMOTE_COUNT_SENTIMENT_LISTS_ONLY,
        "emote_sentiment": EMOTE_SENTIMENT,
        "emote_sentiment_first_word": EMOTE_SENTIMENT_FIRST_WORD,
        "emote_usage_by_channel": EMOTE_USAGE_BY_CHANNEL,
        "explode_emotes": EXPLODE_EMOTES,
        "most_positive_emotes": MOST_POSITIVE_EMOTES,
        "most_negative_emotes": MOST_NEGATIVE_EMOTES,
        "rank_emotes": RANK_EMOTES,
        "emote_sentiment_histogram": EMOTE_SENTIMENT_HISTOGRAM,
        "read_first_log_files": READ_FIRST_LOG_FILES,
        "compact_channel_logs": COMPACT_CHANNEL_LOGS,
        "quarantined_chat_lines": QUARANTINED_CHAT_LINES,
        "upsert_emote_lists": UPSERT_EMOTE_LISTS,
        "upsert_channel_metadata": UPSERT_CHANNEL_METADATA,
        "channel_daily_sentiment": CHANNEL_DAILY_SENTIMENT,
        "log_arrival_delays": LOG_ARRIVAL_DELAYS,
        "channel_hourly_activity": CHANNEL_HOURLY_ACTIVITY,
        "repeated_text_share": REPEATED_TEXT_SHARE,
    }
